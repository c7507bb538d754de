"""Helpers for applying a kernel to batches or bounded groups of rows as Arrow tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagekin.kernels.arrays import Columns
from pagekin.operators.skew import repartition_round_robin
from pagekin.session import temporary_setting


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to 2 MB for DataFrames computed within the context.

    A worker's memory usage is many times its batch size, which can reach 64 MB by default.
    """
    return temporary_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def build_schema(frame: DataFrame, names: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema from the named columns of ``frame``, followed by ``extra_fields``."""
    types = dict(frame.dtypes)
    return ", ".join([*(f"{name} {types[name]}" for name in names), *extra_fields])


def columns_except(frame: DataFrame, *names: str) -> list[str]:
    """Return the column names of ``frame`` in order, excluding ``names``."""
    return [name for name in frame.columns if name not in names]


def map_partitions(
    frame: DataFrame,
    kernel: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to an iterator over each partition's non-empty batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (pa.Table.from_batches([batch]) for batch in batches if batch.num_rows)
        for columns in kernel(tables):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across tasks and would otherwise hold on to freed memory while idle.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(apply_kernel, spark_schema)


def map_batches(
    frame: DataFrame, kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each batch independently."""
    return map_partitions(frame, lambda tables: map(kernel, tables), schema)


def map_groups(
    frame: DataFrame,
    key: Sequence[str],
    kernel: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    chunked: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each group and stream its output. Groups must be bounded in size.

    If ``chunked`` is set, a group's batches are not combined, which avoids a copy.
    """

    def apply_to_group(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        group = pa.Table.from_batches(batches)
        return kernel(group if chunked else group.combine_chunks())

    return _map_group_batches(frame, key, apply_to_group, schema)


def _map_group_batches(
    frame: DataFrame,
    key: Sequence[str],
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return frame.groupBy(*key).applyInArrow(apply_kernel, spark_schema)


def map_parts(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    part_column: str,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each numbered part of ``left_df`` and the matching part of ``right_df``.

    This is a cogroup that distributes parts round-robin instead of hash partitioning them.
    """
    left_columns = left_df.columns
    right_columns = right_df.columns

    def split_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Split each batch on arrival to avoid holding both the whole part and its two sides.
        left, right = [], []
        for batch in batches:
            left.append(batch.select(left_columns).filter(pc.is_valid(batch["is_row"])))
            right.append(
                batch.select(right_columns).filter(pc.is_null(batch["is_row"]))
            )
        left = pa.Table.from_batches(left).combine_chunks()
        right = pa.Table.from_batches(right).combine_chunks()
        yield kernel(left, right)

    combined = left_df.selectExpr("*", "true AS is_row").unionByName(
        right_df, allowMissingColumns=True
    )
    repartitioned = repartition_round_robin(combined, by, part_column)
    return _map_group_batches(
        repartitioned, [*by, part_column, "task"], split_and_apply, schema
    )
