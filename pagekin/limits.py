"""Size limits for a single task or broadcast.

Limits affect how work is partitioned, never which rows are processed: above a limit, the operator
falls back to a plan with more shuffles and returns the same result. Each limit is a Spark config.
"""

from enum import Enum

from pyspark.sql import DataFrame


class Limit(Enum):
    """The Spark config key and default value of each limit."""

    # Maximum row count for broadcasting a narrow table, such as counts per workspace.
    BROADCAST_ROWS = ("spark.pagekin.lookup.broadcastRows", 100_000)
    # Maximum rows per join key that are left in a single task to avoid a shuffle.
    HOT_KEY_ROWS = ("spark.pagekin.lookup.hotKeyRows", 5_000)
    # Maximum size for broadcasting a word model. Larger models are joined to the texts.
    MODEL_BROADCAST_BYTES = ("spark.pagekin.model.broadcastBytes", 128 << 20)
    # When a model is joined, this many bytes of its most common words are broadcast instead.
    COMMON_WORD_BYTES = ("spark.pagekin.model.commonWordBytes", 32 << 20)
    # Size of each text block when joining to a word table that is too large to broadcast.
    TEXT_BLOCK_BYTES = ("spark.pagekin.text.blockBytes", 16 << 20)
    # Number of vectors on each side of a search tile.
    SEARCH_BLOCK_ROWS = ("spark.pagekin.tile.searchRows", 32_768)
    # Number of candidates per tile for a search that returns all matches.
    FULL_LIST_ROWS = ("spark.pagekin.tile.fullListRows", 131_072)
    # Number of vectors on each side of a tile of unordered pairs.
    PAIR_BLOCK_ROWS = ("spark.pagekin.tile.pairRows", 8_192)
    # Maximum group size for hashing rows into blocks. Larger groups are split by vector direction.
    HASHED_GROUP_ROWS = ("spark.pagekin.tile.hashedRows", 100_000)
    # Blocks are not made smaller than this just to increase parallelism.
    MIN_BLOCK_ROWS = ("spark.pagekin.tile.minRows", 1_024)
    # Maximum documents per workspace for sorting its edges into its directory along with others.
    SORTED_EDGE_ROWS = ("spark.pagekin.edges.sortedRows", 1_024)
    # Size above which a stored table's number of workspace buckets is doubled.
    BUCKET_BYTES = ("spark.pagekin.table.bucketBytes", 64 << 20)
    # Maximum edges for processing a workspace graph in one task. Larger graphs use iterative joins.
    GRAPH_TASK_EDGES = ("spark.pagekin.graph.taskEdges", 1_000_000)

    def __init__(self, config_key: str, default: int):
        self.setting = config_key
        self.default = default

    def of(self, df: DataFrame) -> int:
        """Return the value of this limit in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))
