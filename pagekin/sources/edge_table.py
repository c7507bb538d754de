"""Edge table of all positive-score pairs. It is quadratic in workspace size, so is stored once.

For a partitioned write, Spark sorts each task's rows, and the sort spills several times the size of
the final table. Only small workspaces take that path. Large ones are written in small batches with
concurrent file writers, so each edge streams directly from its tile to its output file.
"""

import math

from pyspark.sql import DataFrame

from pagekin.filesystem import exists
from pagekin.limits import Limit
from pagekin.operators.matching import neighbors
from pagekin.operators.skew import LargeGroups
from pagekin.session import temporary_setting
from pagekin.sources.workspace_folders import (
    read_by_workspace,
    replace_folders,
    with_emptied,
)

_WORKSPACES_PER_WRITE = 4
# Workspaces are hashed into batches, so sizes vary. Above this limit, Spark falls back to sorting.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "16"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Each open file buffers a row group.
    "parquet.block.size": 32 << 20,
    # Skip dictionary encoding: ranks delta-encode to almost nothing, and scores do not repeat.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#rank": False,
    "parquet.enable.dictionary#score": False,
    # Parquet stops dictionary-encoding ids unless they already repeat within the first page.
    "parquet.page.size": 8 << 20,
    "parquet.page.row.count.limit": 1 << 19,
    "parquet.dictionary.page.size": 8 << 20,
}


def write_edges(
    vectors: DataFrame, path: str, rebuilt_workspaces: DataFrame
) -> DataFrame:
    """Overwrite the edge partitions of ``rebuilt_workspaces`` and return the full stored table."""
    spark = vectors.sparkSession
    large_workspaces = LargeGroups.of(
        vectors, ["workspace"], Limit.SORTED_EDGE_ROWS.of(vectors)
    )
    edges = neighbors(
        large_workspaces.outside(vectors) if large_workspaces else vectors
    )
    if exists(spark, path):
        edges = with_emptied(
            edges, rebuilt_workspaces, filled=neighbors(vectors, limit=1)
        )
    replace_folders(edges, path, **_PARQUET_OPTIONS)

    n_batches = (
        math.ceil(large_workspaces.keys.count() / _WORKSPACES_PER_WRITE)
        if large_workspaces
        else 0
    )
    for batch_index in range(n_batches):
        batch_keys = large_workspaces.keys.filter(
            f"pmod(xxhash64(workspace), {n_batches}) = {batch_index}"
        )
        batch_edges = neighbors(
            large_workspaces._replace(keys=batch_keys).inside(vectors)
        )
        with temporary_setting(spark, *_MAX_WRITERS_SETTING):
            replace_folders(batch_edges, path, **_PARQUET_OPTIONS)
    return read_by_workspace(spark, path, edges.schema)
