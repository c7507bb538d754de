"""Skew-tolerant ranking of the rows within each class in a seeded random order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekin.operators.skew import task_count
from pagekin.scratch import stage


class SeededShuffle:
    """Order the rows of each class by a seeded hash of ``id_columns`` (the ``ticket`` column).

    The hash range is split into buckets that are counted and sorted independently, so no task holds
    an entire class and the order does not depend on the partitioning. The input is read twice.

    Attributes:
        buckets: ``class``, ``bucket`` and ``n_rows`` for each non-empty bucket.
    """

    def __init__(
        self, df: DataFrame, by: Column, id_columns: Sequence[Column | str], seed: int
    ):
        sort_key = F.xxhash64(F.lit(seed), *id_columns)
        bucket = F.shiftright(
            F.shiftrightunsigned(sort_key, 32) * 2 * task_count(df), 32
        )
        df = df.withColumns({"class": by, "ticket": sort_key, "bucket": bucket})
        self.buckets = stage(
            df.groupBy("class", "bucket").agg(F.expr("count(*) AS n_rows"))
        )
        # Staging makes struct fields nullable, so cast up front. A cast on the join key would make
        # the downstream window shuffle the rows a second time.
        staged_type = self.buckets.schema["class"].dataType
        self._rows = df.withColumn("class", F.col("class").cast(staged_type))

    def class_sizes(self) -> DataFrame:
        """Return the row count (``n_rows``) of each ``class``."""
        return self.buckets.groupBy("class").agg(F.expr("sum(n_rows) AS n_rows"))

    def draw(self, per_class: DataFrame | None = None) -> DataFrame:
        """Return the rows with their 0-based ``rank`` within their class.

        If given, ``per_class`` must have one row per class and is inner-joined on ``class``.
        """
        class_window = Window.partitionBy("class").orderBy("bucket")
        bucket_offset = F.sum("n_rows").over(class_window) - F.col("n_rows")
        offsets = self.buckets.select("class", "bucket", bucket_offset.alias("before"))
        if per_class is not None:
            offsets = offsets.join(per_class, "class")
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("class", "bucket").orderBy("ticket")
        )
        # The window needs this shuffle anyway, so broadcasting the offsets would gain nothing.
        return (
            self._rows.join(offsets.hint("merge"), ["class", "bucket"])
            .withColumn("rank", F.col("before") + rank_in_bucket - 1)
            .drop("class", "ticket", "bucket", "before")
        )
