"""A table of each document's nearest neighbors, updated incrementally from page changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.scores import quantize_score
from pagekin.operators.corpus import DOCUMENT_KEY, get_newer_versions
from pagekin.operators.embedding import WordModel
from pagekin.operators.matching import as_candidates, neighbor_search
from pagekin.operators.skew import lookup
from pagekin.scratch import materialize
from pagekin.sources.tables import KeyedTable

_SCHEMA = (
    "workspace string, doc_id string, seq bigint, vector array<double>,"
    " matches array<struct<neighbor_id string, score double>>"
)
_VERSION_COLUMNS = [*DOCUMENT_KEY, "seq", "vector"]


class NeighborTable:
    """Stores each document's vector and neighbor list in one row so they update atomically."""

    def __init__(self, spark: SparkSession, path: str, model: WordModel, limit: int):
        self._table = KeyedTable(spark, path, _SCHEMA, DOCUMENT_KEY)
        self._model = model
        self._limit = limit

    def is_new(self) -> bool:
        """Return True if no changes have been applied yet."""
        return self._table.next_version() == 0

    def apply(self, changes: DataFrame) -> None:
        """Merge ``changes`` into the table, with the same result as a full rebuild.

        Only changed pages are embedded. Those pages, and the documents whose lists reference one of
        them, are searched against their entire workspace. Any other list can change only by gaining
        a changed page, so its document is compared with the changed pages only. Only rows that
        differ are written.
        """
        newer_versions = get_newer_versions(
            changes, self._table.read(with_removed=True)
        )
        changed = materialize(self._model.embed(newer_versions))
        live = changed.filter("NOT removed").select(*_VERSION_COLUMNS)
        upserts = (
            self._search(live, live)
            if self.is_new()
            else self._changed_lists(changed, live)
        )
        tombstones = changed.filter("removed").drop("vector")
        upserts = upserts.withColumn("removed", F.lit(False))
        self._table.merge(upserts.unionByName(tombstones, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """The stored neighbors as ``workspace, doc_id, neighbor_id, score, rank``."""
        exploded = self._table.read().selectExpr(
            *DOCUMENT_KEY, "posexplode(matches) AS (pos, match)"
        )
        return exploded.selectExpr(*DOCUMENT_KEY, "match.*", "pos + 1 AS rank")

    def _changed_lists(self, changed: DataFrame, live: DataFrame) -> DataFrame:
        unchanged = self._unchanged_beside(changed)
        stale = unchanged.filter("is_stale").drop("is_stale")
        all_documents = live.unionByName(unchanged.select(*_VERSION_COLUMNS))
        recomputed = self._search(
            stale.unionByName(live, allowMissingColumns=True), all_documents
        )

        non_stale = unchanged.filter("is_stale IS NULL").drop("is_stale")
        merged = self._search(non_stale, live).withColumn(
            "matches", self._best("stored", "matches")
        )
        match_lists = recomputed.unionByName(merged)
        return match_lists.filter("matches IS DISTINCT FROM stored").drop("stored")

    def _unchanged_beside(self, changed: DataFrame) -> DataFrame:
        """Return the unchanged documents in affected workspaces, with their lists as ``stored``.

        ``is_stale`` is true if the list references a changed page, and null otherwise.
        """
        stored = self._table.read(matching=changed.select("workspace"))
        neighbor_pairs = stored.selectExpr(
            *DOCUMENT_KEY, "explode(matches.neighbor_id) AS neighbor_id"
        )
        changed_ids = as_candidates(changed.select(*DOCUMENT_KEY))
        stale = lookup(neighbor_pairs, changed_ids, changed_ids.columns, "left_semi")
        stale = stale.selectExpr(*DOCUMENT_KEY, "true AS is_stale").distinct()
        unchanged = stored.join(changed, DOCUMENT_KEY, "left_anti")
        flagged = unchanged.join(stale, DOCUMENT_KEY, "left")
        return materialize(flagged.withColumnRenamed("matches", "stored"))

    def _search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        search = neighbor_search(self._limit, keep_vector=True)
        return search.lists(queries, as_candidates(candidates.drop("seq")))

    def _best(self, *match_cols: str) -> Column:
        """Merge several match arrays and keep the top matches by score."""
        with_sort_key = F.transform(
            F.concat(*match_cols),
            lambda match: F.struct(
                -quantize_score(match["score"]), match.alias("match")
            ),
        )
        return F.slice(F.sort_array(with_sort_key)["match"], 1, self._limit)
