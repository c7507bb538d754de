"""Skew-resistant joins, rankings and running aggregates for data with hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekin.limits import Limit
from pagekin.scratch import materialize

# Maximum number of literals to inline in an IN filter.
_MAX_FILTER_VALUES = 64

# SQL templates that merge an aggregate over preceding slices with the one within a slice.
_COMBINE_EXPRS = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame) -> int:
    """Return an explicit partition count that keeps small, CPU-heavy stages from being coalesced."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, core_count(df))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input over all cores for costly per-row work. A large one is unchanged."""
    n_cores = core_count(df)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def repartition_round_robin(
    df: DataFrame, by: Sequence[str], index_column: str, n_tasks: int = 0
) -> DataFrame:
    """Assign each group's numbered, equal-cost parts to partitions in round-robin order.

    Hash partitioning a few parts would give some tasks several and others none. Grouping by a key
    that includes the added ``task`` column needs no further shuffle.
    """
    n_tasks = n_tasks or task_count(df)
    first_task = f"bigint(hash({', '.join(by)}))" if by else "0"
    assigned = df.selectExpr(
        "*", f"int(pmod({first_task} + {index_column}, {n_tasks})) AS task"
    )
    return assigned.repartitionById(n_tasks, "task")


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle,
    which a table just aggregated by the same key does not. Wrapping the join key in a struct
    forces a separate shuffle on each side. The lookup table's key must not be null.
    """
    key_expr = f"struct({', '.join(key)}) AS lookup_key"
    keyed_lookup = lookup_df.selectExpr("*", key_expr).drop(*key)
    return (
        df.selectExpr("*", key_expr)
        .join(keyed_lookup, "lookup_key", how)
        .drop("lookup_key")
    )


def lookup_prepartitioned(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, for a narrow ``df`` and a large ``lookup_df`` just aggregated by the key.

    The keys of ``df`` are counted first, and ``lookup_df`` is reshuffled only if one is hot.
    """
    if df.rdd.getNumPartitions() > 1:
        hot_keys = (
            df.groupBy(*key).count().filter(f"count > {Limit.HOT_KEY_ROWS.of(df)}")
        )
        if not hot_keys.isEmpty():
            return lookup(df, lookup_df, key, how)
    return df.join(lookup_df, list(key), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has few enough rows.

    AQE would detect its size only after shuffling the other side of the join.
    """
    limit = Limit.BROADCAST_ROWS.of(df)
    head = df.limit(limit + 1).toArrow()
    if head.num_rows == 0:
        return df.limit(0)
    if head.num_rows > limit:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_group_columns(
    df: DataFrame, group_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of a narrow table with one row per group, or one row if ``by`` is empty."""
    if by:
        return lookup(df, broadcast_if_small(group_df), by)
    return df.withColumns(
        {name: F.lit(value) for name, value in group_df.first().asDict().items()}
    )


def disable_broadcast(vectors: DataFrame) -> DataFrame:
    """Force a sort-merge join for checkpointed vectors.

    Spark estimates their size from the compressed source text and might broadcast far too much.
    """
    return vectors.hint("merge")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_literals: int = _MAX_FILTER_VALUES
) -> DataFrame:
    """Keep the rows matching the single-column ``keys_df``, before any shuffle if keys are few.

    Up to ``max_literals`` keys become a filter that is pushed down to the scan. More keys use a
    semi join, which is broadcast if they are few enough.
    """
    (key_column,) = keys_df.columns
    distinct_keys = broadcast_if_small(keys_df.dropna().distinct())
    head = distinct_keys.limit(max_literals + 1).toArrow()[key_column].to_pylist()
    if len(head) <= max_literals:
        return df.filter(F.col(key_column).isin(head))
    return lookup(df, distinct_keys, [key_column], "left_semi")


class LargeGroups(NamedTuple):
    """The keys of oversized groups, used to split any DataFrame that has the grouping columns."""

    by: list[str]
    keys: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], limit: int, row_weight: str = "1"
    ) -> "LargeGroups | None":
        """Return the groups whose summed SQL ``row_weight`` exceeds ``limit``, or None if none do."""
        sizes = df.groupBy(*by).agg(F.expr(f"sum({row_weight}) AS weight"))
        large_groups = broadcast_if_small(sizes.filter(f"weight > {int(limit)}"))
        return (
            None if large_groups.isEmpty() else cls(list(by), large_groups.select(*by))
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these groups."""
        return lookup(df, self.keys, self.by, "left_semi") if self.by else df

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to any other group."""
        return lookup(df, self.keys, self.by, "left_anti") if self.by else df.limit(0)


def split_by_group_size(
    df: DataFrame, by: Sequence[str], limit: int, row_weight: str = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups with total weight up to ``limit`` and larger groups (None if absent).

    ``row_weight`` is a SQL expression. The input is read several times.
    """
    large_groups = LargeGroups.of(df, by, limit, row_weight)
    return (
        (large_groups.outside(df), materialize(large_groups.inside(df)))
        if large_groups
        else (df, None)
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using map-side partial aggregation.

    Rows with the same key and order must be exact duplicates.
    """
    value_columns = [name for name in df.columns if name not in (*key, order)]
    latest_values = [
        F.expr(f"max_by({name}, {order}) AS {name}") for name in value_columns
    ]
    return df.groupBy(*key).agg(F.expr(f"max({order}) AS {order}"), *latest_values)


def rank_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group and keep the top ``limit`` rows.

    With a limit, Spark truncates each group map-side before the shuffle.
    """
    df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return df if limit is None else df.filter(f"rank <= {int(limit)}")


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_slices: int | None = None,
    **agg_specs: tuple[str, str],
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned on
    ``by`` and ``order`` into slices of about equal size. Each slice is windowed independently and
    combined with the totals of the preceding slices.

    Args:
        df: the input rows, which ``by`` and ``order`` together must uniquely identify.
        n_slices: the number of slices. Defaults to the number of shuffle partitions.
        agg_specs: maps each new column to ``sum``, ``min`` or ``max`` and the SQL expression to
            aggregate. For the first row of a group a sum is 0 and the others are null.
    """

    def preceding_rows(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    range_args = [n_slices, *by, *order] if n_slices else [*by, *order]
    sliced = materialize(
        df.repartitionByRange(*range_args).withColumn("slice", F.spark_partition_id())
    )
    aggregates = {
        name: F.expr(f"{func}({expr})") for name, (func, expr) in agg_specs.items()
    }
    cross_slice_window = preceding_rows(Window.partitionBy(*by).orderBy("slice"))
    prefix_totals = (
        sliced.groupBy(*by, "slice")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns(
            {
                name: F.expr(f"{func}({name})").over(cross_slice_window)
                for name, (func, _) in agg_specs.items()
            }
        )
    )

    in_slice_window = preceding_rows(Window.partitionBy(*by, "slice").orderBy(*order))
    in_slice_aggs = {
        f"{name}_in_slice": agg.over(in_slice_window)
        for name, agg in aggregates.items()
    }
    combined_aggs = {
        name: F.expr(_COMBINE_EXPRS[func].format(name, f"{name}_in_slice"))
        for name, (func, _) in agg_specs.items()
    }
    partitioned = sliced.repartition(n_slices, *by, "slice") if n_slices else sliced
    prefix_totals = broadcast_if_small(prefix_totals) if n_slices else prefix_totals
    joined = partitioned.withColumns(in_slice_aggs).join(prefix_totals, [*by, "slice"])
    return joined.withColumns(combined_aggs).select(*df.columns, *agg_specs)
