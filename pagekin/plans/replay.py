"""Point-in-time replay of served recommendations, to assess how often to rebuild the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.operators.corpus import DOCUMENT_KEY, to_page_versions
from pagekin.operators.history import (
    as_of_join,
    point_in_time_matches,
    build_page_history,
)
from pagekin.operators.matching import as_candidates, neighbor_search
from pagekin.operators.skew import lookup, disable_broadcast
from pagekin.plans.inputs import load_pretrained_model
from pagekin.scratch import materialize
from pagekin.sources.wiki import BUILD_MESSAGE, WikiDataset


def served_recommendation_replay(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Reconstruct the recommendations served for each request and count the stale ones.

    Returns one row per page request. ``built_at`` is the time of the workspace's latest build
    message as of the request, ``neighbors`` is the page's published list in that build, and
    ``n_gone`` counts the neighbors that were deleted or blank at request time. The last two are
    null if that build did not include the page. Builds are not rerun: each page version included
    in a served build is embedded once, and neighbors are computed only for the requested pages.
    """
    wiki = WikiDataset(spark, data_dir)
    history = materialize(build_page_history(wiki.table("wiki_changes")))
    versions = history.selectExpr(
        *DOCUMENT_KEY, "since AS time", "struct(seq, is_live) AS value"
    )
    requests = as_of_join(
        _load_requests_with_last_build(wiki),
        "built_at",
        versions,
        DOCUMENT_KEY,
        "shown",
    )
    requests = materialize(requests)

    served = requests.filter("shown.is_live").withColumnRenamed("built_at", "time")
    neighbor_lists = _reconstruct_published_lists(
        wiki, history, served.select("workspace", "time", "shown.seq"), limit
    )
    entries = lookup(served, neighbor_lists, [*DOCUMENT_KEY, "time"]).selectExpr(
        "request_id", "requested_at", "workspace", "inline(entries)"
    )
    entries_with_status = as_of_join(
        materialize(entries), "requested_at", versions, DOCUMENT_KEY, "now"
    )
    recommendations = entries_with_status.groupBy("request_id").agg(
        F.expr(
            "concat_ws(',', sort_array(collect_list(struct(rank, entry))).entry) AS neighbors"
        ),
        F.expr("int(count_if(NOT now.is_live)) AS n_gone"),
    )
    return requests.join(recommendations, "request_id", "left").selectExpr(
        "request_id",
        "built_at",
        "if(shown.is_live, nvl(neighbors, ''), NULL) AS neighbors",
        "if(shown.is_live, nvl(n_gone, 0), NULL) AS n_gone",
    )


def _load_requests_with_last_build(wiki: WikiDataset) -> DataFrame:
    """Load deduplicated page requests with ``built_at``, the latest build as of each request."""
    requests = wiki.table("reader_requests").filter("id IS NOT NULL")
    requests = requests.selectExpr(
        "request_id", "requested_at", "workspace", "id AS doc_id"
    )
    messages = wiki.table("refresh_messages").filter(F.col("message") == BUILD_MESSAGE)
    builds = messages.selectExpr(
        "workspace", "sent_at AS time", "sent_at AS value"
    ).distinct()
    requests_with_build = as_of_join(
        requests.distinct(), "requested_at", builds, ["workspace"], "built_at"
    )
    return materialize(requests_with_build)


def _reconstruct_published_lists(
    wiki: WikiDataset, history: DataFrame, served: DataFrame, limit: int
) -> DataFrame:
    """Return the ranked ``entries`` of each served version (``seq``) as of its build ``time``."""
    served = materialize(served.distinct())
    builds = served.selectExpr("workspace", "time", "time AS value").distinct()
    valid_through_expr = "nvl(until - INTERVAL 1 MICROSECOND, TIMESTAMP '9999-01-01')"
    indexed_versions = as_of_join(
        history.filter("is_live"),
        valid_through_expr,
        builds,
        ["workspace"],
        "last_build",
    )
    indexed_versions = indexed_versions.filter("last_build >= since").select(
        "seq", "since", "until"
    )

    changes = lookup(
        wiki.table("wiki_changes"), indexed_versions, ["seq"]
    ).dropDuplicates(["seq"])
    vectors = load_pretrained_model(wiki).embed_once(
        to_page_versions(changes, "since", "until")
    )
    version_vectors = disable_broadcast(vectors.select("seq", "doc_id", "vector"))
    queries = materialize(lookup(served, version_vectors, ["seq"]).drop("seq"))
    matches = point_in_time_matches(
        neighbor_search(limit), queries, as_candidates(vectors.drop("seq"))
    )

    entry_expr = "format_string('%s:%.4f', neighbor_id, round(score, 4)) AS entry"
    entries = F.expr(
        f"collect_list(struct(neighbor_id AS doc_id, rank, {entry_expr})) AS entries"
    )
    return matches.groupBy(*DOCUMENT_KEY, "time").agg(entries)
