"""Detect PII mentions in text using only native Spark expressions.

Numbers and addresses are detected by format. A person's name starts after a title or an
introductory phrase, at a known given name or an initial followed by more of the name, or at a known
surname followed by a comma and a given name. It extends over the adjacent capitalized words. Each
name part is then matched case-insensitively wherever it occurs in the same text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagekin.llm.personal_data import (
    CASELESS_LETTER_PATTERN,
    PII_PATTERNS,
    STRUCTURED_PII_PATTERN,
    FUNCTION_WORDS,
    GIVEN_NAMES,
    HAN_NAME_PATTERN,
    HAN_TITLES,
    INITIAL_PATTERN,
    NAME_INTRO_PHRASES,
    NAME_PART_PATTERN,
    NAME_PARTICLES,
    SHORT_TITLES,
    SURNAMES,
    TITLES,
)
from pagekin.operators.skew import lookup

# PII kinds for which the same value may be written with different separators.
SEPARATED_KINDS = ("iban", "card", "national_id", "phone")
GIVEN_NAME_KINDS = ("female", "male", "unisex")

_NAME_CONNECTOR_PATTERN = (
    f"(?:[ -](?:(?:{NAME_PARTICLES})[ -]){{0,2}}(?:\\p{{L}}['’])?)"
)
# Optimization only: most characters are lowercase letters, which cannot start a name.
_NAME_LOOKAHEAD = "(?![a-z ])"
# Any text containing a name has either two adjacent capitalized words or a cue such as a title.
_NAME_PREFILTER_PATTERN = (
    rf"{_NAME_LOOKAHEAD}(?:(?=\p{{Lu}})(?:[\p{{L}}\p{{M}}]{{1,40}}+,?{_NAME_CONNECTOR_PATTERN}\p{{Lu}}|{INITIAL_PATTERN}"
    rf"|(?:{SHORT_TITLES})\.|(?<=\w )(?<=(?i:{NAME_INTRO_PHRASES}) ))|{CASELESS_LETTER_PATTERN}|{HAN_NAME_PATTERN})"
)
# Maximum number of parts after the last known given name or the start of a name.
_MAX_EXTRA_NAME_PARTS = 3


def load_common_names(spark: SparkSession) -> DataFrame:
    """Return about 150 names as ``name`` and ``role`` (``female``, ``male`` or ``surname``)."""
    roles = {
        name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
    }
    roles |= dict.fromkeys(SURNAMES, "surname")
    role_map = F.str_to_map(
        F.lit(",".join(f"{name}:{role}" for name, role in roles.items()))
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(role_map).alias("name", "role")
    )


def build_name_roles(names: DataFrame) -> DataFrame:
    """Return one row per lowercased name: ``value``, ``gender`` (nullable) and ``is_surname``."""
    gender = F.when(F.col("role").isin(*GIVEN_NAME_KINDS), F.col("role"))
    return (
        names.dropna(subset="name")
        .groupBy(F.lower("name").alias("value"))
        .agg(
            F.when(F.min(gender) != F.max(gender), "unisex")
            .otherwise(F.min(gender))
            .alias("gender"),
            F.expr("bool_or(role <=> 'surname') AS is_surname"),
        )
    )


def may_have_mention(text: Column) -> Column:
    """Return a cheap prefilter for texts containing a mention, with no false negatives."""
    has_structured_pii = text.rlike("[@0-9]") & text.rlike(STRUCTURED_PII_PATTERN)
    return F.coalesce(
        text.rlike(_NAME_PREFILTER_PATTERN) | has_structured_pii, F.lit(False)
    )


def split_at_candidates(text: Column) -> Column:
    """Split a text into mention ``candidates`` and the ``gaps`` before, between and after them."""

    def split_on(pattern: str) -> Column:
        candidates = F.regexp_extract_all(text, F.lit(pattern), 0).alias("candidates")
        return F.struct(candidates, F.split(text, pattern).alias("gaps"))

    with_names = split_on(
        f"{STRUCTURED_PII_PATTERN}|{_NAME_LOOKAHEAD}(?:{NAME_PART_PATTERN}|{HAN_NAME_PATTERN})"
    )
    return F.when(text.rlike(_NAME_PREFILTER_PATTERN), with_names).otherwise(
        split_on(STRUCTURED_PII_PATTERN)
    )


def classify_candidates(split_texts: DataFrame, roles: DataFrame) -> DataFrame:
    """Return ``row_id, place, mention`` and the entity's ``kind`` and ``value`` per candidate.

    The kind is a structured PII format, ``surname``, ``initial`` or one of ``GIVEN_NAME_KINDS``,
    and is null for an ordinary word. For given names, a title takes precedence over ``roles``.
    """
    mention = F.col("mention")
    format_matches = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    )
    candidates = split_texts.selectExpr(
        "row_id", "gaps", "posexplode(candidates) AS (place, mention)"
    )
    candidates = candidates.select(
        "row_id",
        "place",
        "mention",
        F.lower(mention).alias("value"),
        F.expr("right(gaps[place], 20) AS before"),
        F.expr("left(gaps[place + 1], 2) AS after"),
        F.when(mention.rlike("[@0-9]"), F.coalesce(*format_matches)).alias("format"),
    )
    with_roles = _with_name_roles(lookup(candidates, roles, ["value"], "left"))
    # Within a text, all mentions of a name take the role of its most complete mention.
    role_priority = F.expr(
        "if(role IS NULL, NULL, struct(is_full, role != 'unisex', -place, role))"
    )
    kind = F.coalesce(
        "format",
        F.max(role_priority).over(Window.partitionBy("row_id", "value"))["role"],
    )
    normalized = F.when(
        F.col("format").isin(*SEPARATED_KINDS), F.translate("value", " ().-", "")
    )
    value = F.coalesce(normalized, "value").alias("entity")
    entities = with_roles.select(
        "row_id", "place", "mention", kind.alias("kind"), value
    )
    return entities.withColumnRenamed("entity", "value")


def _matches_any_word(pattern: str, col_name: str = "mention") -> Column:
    return F.coalesce(F.col(col_name).rlike(f"^(?:{pattern})\\z"), F.lit(False))


def _infer_gender_from_title(titles: dict[str, str], col_name: str) -> Column:
    return F.coalesce(
        *(
            F.when(_matches_any_word(pattern, col_name), gender)
            for gender, pattern in titles.items()
        )
    )


def _with_name_roles(words: DataFrame) -> DataFrame:
    """Add ``role`` for each word that is part of a name, and ``is_full`` for multi-part names."""
    text_window = Window.partitionBy("row_id").orderBy("place")
    run_window = Window.partitionBy("row_id", "run").orderBy("place")

    def shift(col_name: str, offset: int, default: object = None) -> Column:
        return F.lead(col_name, offset, default).over(text_window)

    is_han = _matches_any_word(r"\p{IsHan}+")
    words = words.withColumns(
        {
            "title": _infer_gender_from_title(TITLES, "mention"),
            "last": shift("mention", -1),
        }
    )
    is_excluded = (
        is_han
        | _matches_any_word(FUNCTION_WORDS, "value")
        | F.expr("nvl(format, title) IS NOT NULL")
    )
    words = words.withColumn("is_part", ~is_excluded)

    follows_abbreviation = _matches_any_word(r"\. ?", "before") & _matches_any_word(
        rf"\p{{Lu}}|{SHORT_TITLES}", "last"
    )
    is_adjacent = (
        _matches_any_word(_NAME_CONNECTOR_PATTERN, "before") | follows_abbreviation
    )
    is_introduced = F.lower(F.concat_ws("", "last", "before")).rlike(
        rf"(?:{NAME_INTRO_PHRASES}) \z"
    )
    words = words.withColumns(
        {
            "goes_on": F.col("is_part") & shift("is_part", -1, False) & is_adjacent,
            "cue": F.coalesce(
                F.when(is_adjacent, shift("title", -1)), F.when(is_introduced, "unisex")
            ),
            "is_given": F.isnotnull("gender"),
        }
    )
    is_followed = shift("goes_on", 1, False)
    is_inverted = (
        F.col("is_given")
        & ~is_followed
        & _matches_any_word(", ", "before")
        & shift("is_surname", -1)
    )
    run_id = F.count_if(~F.col("goes_on")).over(text_window)
    words = words.withColumns(
        {"is_followed": is_followed, "is_inverted": is_inverted, "run": run_id}
    )

    is_initial = _matches_any_word(r"\p{Lu}")
    is_particle = _matches_any_word(NAME_PARTICLES, "value") & F.col("goes_on")
    can_start_name = F.col("is_given") | is_initial & shift("is_surname", 1)
    starts_name = (
        F.isnotnull("cue")
        | can_start_name & F.col("is_followed")
        | F.col("is_inverted")
    )
    words = words.withColumns(
        {
            "starts": F.col("is_part") & (starts_name | shift("is_inverted", 1)),
            "is_particle": is_particle & F.col("is_followed"),
            "part_no": F.count_if(~is_particle).over(run_window),
            "stated": F.first("cue").over(run_window),
        }
    )
    parts_since_start = F.col("part_no") - F.max(
        F.when(F.col("starts"), F.col("part_no"))
    ).over(run_window)
    is_in_name = parts_since_start <= F.when(
        _matches_any_word(f"{CASELESS_LETTER_PATTERN}+"), 1
    ).otherwise(_MAX_EXTRA_NAME_PARTS)
    is_given_name = F.expr(
        "is_inverted OR is_followed AND (is_given OR cue IS NOT NULL)"
    )
    role = (
        F.when(is_han & (F.length("mention") == 1), "surname")
        .when(
            is_han,
            F.coalesce(_infer_gender_from_title(HAN_TITLES, "after"), F.lit("unisex")),
        )
        .when(~F.coalesce(is_in_name, F.lit(False)) | F.col("is_particle"), None)
        .when(is_initial, "initial")
        .when(
            is_given_name,
            F.expr("coalesce(nullif(stated, 'unisex'), gender, 'unisex')"),
        )
        .otherwise("surname")
    )
    return words.withColumns(
        {"role": role, "is_full": F.expr("goes_on OR is_followed")}
    )
