"""As-of joins and point-in-time queries, evaluated for many timestamps at once."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.operators.corpus import DOCUMENT_KEY, is_live
from pagekin.operators.matching import SimilaritySearch
from pagekin.operators.skew import with_running_aggregates
from pagekin.scratch import materialize

# Time is bucketed into periods of this length at level 0, and 8 times longer at each next level.
_MIN_PERIOD_MICROS = timedelta(hours=6) // timedelta(microseconds=1)
_BITS_PER_LEVEL = 3


def as_of_join(
    df: DataFrame, time_expr: str, events: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum event value in each row's group as of the row's time.

    Rows and events are unioned into one timeline that is scanned in slices, so the cost per group
    is the sum of their counts rather than the product. The value is null if there is no such event
    or the row's time is null.

    Args:
        time_expr: SQL expression for each row's time. Events at exactly that time are included.
        events: DataFrame with the ``by`` columns, ``time`` and ``value``.
    """
    group_expr = f"struct({', '.join(by)}) AS timeline"
    timeline = events.selectExpr(group_expr, "time", "value").unionByName(
        df.selectExpr(group_expr, f"{time_expr} AS time", "struct(*) AS row"),
        allowMissingColumns=True,
    )
    order_by = ["time", F.isnotnull("row"), F.xxhash64("row", "value")]
    with_running_max = with_running_aggregates(
        timeline, ["timeline"], order_by, seen=("max", "value")
    )
    return with_running_max.filter("row IS NOT NULL").select(
        "row.*", F.col("seen").alias(output_col)
    )


def build_page_history(changes: DataFrame) -> DataFrame:
    """Return the validity interval of each page version that was ever the latest one received.

    The result has ``workspace, doc_id, seq, is_live, since, until`` and no page content. ``since``
    is when the version was received. ``until`` is when a higher ``seq`` was first received, or null
    for the current version.
    """
    versions = changes.select(
        "workspace",
        F.col("id").alias("doc_id"),
        "seq",
        is_live().alias("is_live"),
        F.col("received_at").alias("since"),
    )
    distinct_versions = materialize(versions.distinct())
    intervals = with_running_aggregates(
        distinct_versions, DOCUMENT_KEY, [F.desc("seq")], until=("min", "since")
    )
    return intervals.filter("until IS NULL OR since < until")


def point_in_time_matches(
    search: SimilaritySearch, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Like ``search.matches``, but restricted to the candidates valid at each query's ``time``.

    A candidate is valid in ``[since, until)``, or indefinitely if ``until`` is null. No snapshot is
    built. Each candidate is assigned to the one or two periods that cover its interval, at the
    lowest level whose periods are at least as long, and each query to its own period at every
    level. A candidate is therefore shuffled at most twice, and a query is compared only with
    candidates from around its own time.
    """
    end_micros = (queries.selectExpr("unix_micros(max(time))").first()[0] or 0) + 1
    first_expr = "unix_micros(since)"
    last_expr = f"(least(unix_micros(until), {end_micros}) - 1)"
    n_periods_expr = f"(({last_expr} - {first_expr}) DIV {_MIN_PERIOD_MICROS})"
    level_expr = f"if({n_periods_expr} = 0, 0, int(ceil(length(bin({n_periods_expr})) / {_BITS_PER_LEVEL})))"

    def period_expr(micros_expr: str) -> str:
        return f"{micros_expr} DIV shiftleft({_MIN_PERIOD_MICROS}L, {_BITS_PER_LEVEL} * level)"

    with_level = candidates.filter(f"{first_expr} <= {last_expr}").selectExpr(
        "*", f"{level_expr} AS level"
    )
    explode_periods_expr = f"explode(sequence({period_expr(first_expr)}, {period_expr(last_expr)})) AS period"
    bucketed_candidates = materialize(with_level.selectExpr("*", explode_periods_expr))
    max_level = bucketed_candidates.selectExpr("nvl(max(level), 0)").first()[0]
    bucketed_queries = queries.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    )
    bucketed_queries = bucketed_queries.selectExpr(
        "*", f"{period_expr('unix_micros(time)')} AS period"
    )

    period_search = replace(
        search, by=[*search.by, "level", "period"], at_query_time=True
    )
    matches = period_search.matches(bucketed_queries, bucketed_candidates).drop(
        "level", "period", "rank"
    )
    return search.rank(matches, queries, candidates).drop("since", "until")
