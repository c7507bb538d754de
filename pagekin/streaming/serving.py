"""Streaming jobs that look up page saves and reader requests against the indexed export."""

from pyspark.sql import DataFrame, SparkSession

from pagekin.operators.arrow import small_arrow_batches
from pagekin.operators.corpus import is_live, to_page_versions
from pagekin.operators.matching import SimilaritySearch, neighbor_lists
from pagekin.operators.skew import lookup
from pagekin.plans.inputs import (
    DEFAULT_MIN_SCORE,
    load_exported_documents,
    load_exported_vectors,
    load_pretrained_model,
)
from pagekin.scratch import materialize, resolve_output_folder
from pagekin.sources.tables import StateTable
from pagekin.sources.wiki import WikiDataset
from pagekin.streaming.schedule import Schedule

_ALERTS_SCHEMA = (
    "seq bigint, workspace string, id string, match_id string, score double"
)
_ANSWERS_SCHEMA = "request_id bigint, workspace string, id string, neighbors string"


def stream_similar_page_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_score: float = DEFAULT_MIN_SCORE,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Append a row to the ``alerts`` table for each page save similar to another exported page."""
    wiki = WikiDataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    model = load_pretrained_model(wiki)
    index_df = materialize(model.embed(load_exported_documents(wiki)))
    index_df = index_df.withColumnRenamed("doc_id", "match_id")
    search = SimilaritySearch(
        by=["workspace"], limit=1, min_score=min_score, differ={"id": "match_id"}
    )
    alerts_table = StateTable(
        spark, f"{output_path}/alerts", _ALERTS_SCHEMA, ["seq"], append_only=True
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        saves_df = to_page_versions(
            alerts_table.unseen(changes_df.filter(is_live()), before=batch_id)
        )
        saves_df = materialize(model.embed(saves_df.withColumnRenamed("doc_id", "id")))
        candidates_df = lookup(
            index_df,
            saves_df.select("workspace").distinct(),
            ["workspace"],
            "left_semi",
        )
        alerts_table.merge(search.matches(saves_df, candidates_df), batch_id)

    schedule.run(wiki, "wiki_changes", process_batch, output_path)
    return alerts_table.read()


def stream_related_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = 5,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Append each related-pages request to the ``answers`` table with the page's neighbors.

    ``neighbors`` is null if the document does not exist in the workspace.
    """
    wiki = WikiDataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    with small_arrow_batches(spark):
        index_df = materialize(neighbor_lists(load_exported_vectors(wiki), limit))
    index_df = index_df.withColumnRenamed("doc_id", "id")
    answers_table = StateTable(
        spark,
        f"{output_path}/answers",
        _ANSWERS_SCHEMA,
        ["request_id"],
        append_only=True,
    )

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        new_requests_df = answers_table.unseen(
            requests_df.filter("id IS NOT NULL"), before=batch_id
        )
        answers_table.merge(
            lookup(new_requests_df, index_df, ["workspace", "id"], "left"), batch_id
        )

    schedule.run(wiki, "reader_requests", process_batch, output_path)
    return answers_table.read()
