"""Remove boilerplate lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.operators.skew import lookup
from pagekin.scratch import stage

_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_site_boilerplate(
    pages: DataFrame, site: str = "host", max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Remove all occurrences of lines that appear on more than ``max_ratio`` of a site's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites keep their content.
    Text is split on line feeds, and lines are compared by 64-bit hash after trimming whitespace. A
    line counts once per page, and every row counts as a page, including duplicates. Blank lines and
    null texts are preserved, and pages with a null site are treated as one site. Empty input gives
    an empty result.

    A site's boilerplate line count is bounded by its average lines per page divided by
    ``max_ratio``, so the hashes are joined to the pages as one array per site. Spark broadcasts
    that table if its stored size allows, and otherwise splits a skewed site across many tasks.

    Returns:
        The input rows with cleaned ``text``, plus ``n_lines`` and ``n_removed``, which overwrite
        any existing columns with those names.
    """
    updated_columns = ["text", "n_lines", "n_removed"]
    row = F.col("row")
    for name in updated_columns:
        row = row.withField(name, F.col(name))
    return (
        _strip_boilerplate_lines(pages, site, max_ratio, min_pages)
        .select(row.alias("row"))
        .select("row.*")
    )


def get_cleaned_pages(
    pages: DataFrame,
    site: str = "host",
    max_ratio: float = 0.05,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Return cleaned pages with only their original columns, dropping boilerplate-only pages.

    If ``count_copies`` is false, a site's pages with identical lines count once. An article that is
    repeated within a site is then left for deduplication instead of being treated as boilerplate.
    """
    cleaned = _strip_boilerplate_lines(pages, site, max_ratio, min_pages, count_copies)
    # Use explode rather than a filter, for which the optimizer would clean each text again.
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    row = F.col("row").withField("text", F.col("text"))
    return cleaned.select(
        F.explode(F.when(should_keep, F.array(row))).alias("row")
    ).select("row.*")


def _strip_boilerplate_lines(
    pages: DataFrame,
    site: str,
    max_ratio: float,
    min_pages: int,
    count_copies: bool = True,
) -> DataFrame:
    if not 0 < max_ratio <= 1:
        raise ValueError("The boilerplate ratio lies in (0, 1]")
    page_lines = pages.select(
        F.struct("*").alias("row"),
        F.struct(F.col(site).alias("name")).alias("site"),
        F.split("text", "\n").alias("lines"),
    )
    boilerplate = stage(
        _find_boilerplate_hashes(page_lines, max_ratio, min_pages, count_copies)
    )
    joined = lookup(page_lines, boilerplate, ["site"], "left")
    content_lines = F.filter("lines", lambda line: ~_is_boilerplate(_hash_line(line)))
    return joined.select(
        "row", F.array_size("lines").alias("n_lines"), content_lines.alias("kept")
    ).select(
        "row",
        F.array_join("kept", "\n").alias("text"),
        F.expr("bigint(coalesce(n_lines, 0)) AS n_lines"),
        F.expr("bigint(coalesce(n_lines - array_size(kept), 0)) AS n_removed"),
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _find_boilerplate_hashes(
    page_lines: DataFrame, max_ratio: float, min_pages: int, count_copies: bool
) -> DataFrame:
    """Return each site's sorted ``boilerplate`` hashes and the ``strides`` to binary search them."""
    # Add the blank line's hash to every page so the same pass also yields per-site page counts.
    blank_hash = _hash_line(F.lit(""))
    hashes = F.array_union(
        F.transform(F.coalesce("lines", F.array()), _hash_line), F.array(blank_hash)
    )
    page_hashes = page_lines.select("site", hashes.alias("hashes"))
    page_hashes = page_hashes if count_copies else page_hashes.distinct()
    line_counts = (
        page_hashes.selectExpr("site", "explode(hashes) AS line")
        .groupBy("site", "line")
        .count()
    )
    frequent_lines = stage(line_counts.filter(F.col("count") >= min_pages))
    page_counts = frequent_lines.filter(F.col("line") == blank_hash).selectExpr(
        "site", "count AS n_pages"
    )
    bit_positions = "sequence(int(log2(size(boilerplate))), 0)"
    return (
        lookup(
            frequent_lines.filter(F.col("line") != blank_hash), page_counts, ["site"]
        )
        .filter(F.expr("count / n_pages") > max_ratio)
        .groupBy("site")
        .agg(F.expr("sort_array(collect_list(line)) AS boilerplate"))
        .selectExpr(
            "*", f"transform({bit_positions}, bit -> shiftleft(1, bit)) AS strides"
        )
    )


def _is_boilerplate(line_hash: Column) -> Column:
    """Check whether the hash is in ``boilerplate`` using binary search.

    ``array_contains`` would be quadratic on duplicates of a very long page.
    """

    def advance(acc: Column, stride: Column) -> Column:
        can_advance = F.get("boilerplate", acc["place"] + stride) <= acc["hash"]
        return acc.withField(
            "place", acc["place"] + F.when(can_advance, stride).otherwise(0)
        )

    def is_match(acc: Column) -> Column:
        return F.get("boilerplate", acc["place"]) == acc["hash"]

    initial_state = F.struct(F.lit(0).alias("place"), line_hash.alias("hash"))
    return F.coalesce(
        F.aggregate("strides", initial_state, advance, is_match), F.lit(False)
    )
