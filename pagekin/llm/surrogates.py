"""Keyed, format-preserving pseudonymization of PII using only native Spark expressions.

Mentions that differ only in case or separators resolve to the same entity. Each entity has a single
surrogate across the corpus, formatted to match each mention. Names are replaced part by part, so a
full name and a later standalone surname still refer to the same person. Only documents that may
contain a mention are shuffled.
"""

import hmac
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.llm.mentions import (
    GIVEN_NAME_KINDS,
    SEPARATED_KINDS,
    classify_candidates,
    load_common_names,
    split_at_candidates,
    may_have_mention,
    build_name_roles,
)
from pagekin.llm.personal_data import (
    ALPHABETS,
    PII_PATTERNS,
    GENDERED_ENDINGS,
    GIVEN_NAME_ENDINGS,
    HEX_ALPHABETS,
)
from pagekin.operators.skew import lookup, with_running_aggregates, task_count
from pagekin.scratch import stage

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Per-kind regexes that split a value into a preserved prefix, a randomized body and a preserved suffix.
_ANATOMY = {
    "email": r"^()(.*)(\..*)$",
    "iban": "^(.{4})(.*)()$",
    "card": "^(.)(.*)(.)$",
    "phone": r"^(\+[17]|\+\d\d|)(.*)()$",
    "surname": f"^()(.{{3,}}?|.*)({GENDERED_ENDINGS}|)$",
}
_TRIES_PER_PASS = 8
# After this many attempts a format is considered saturated, and surrogates may exceed the original length.
_STRICT_TRIES = 3 * _TRIES_PER_PASS
_MAX_PASSES = 40


def replace_personal_data(
    docs: DataFrame, key: str, names: DataFrame | None = None
) -> DataFrame:
    """Replace names, email and IP addresses, secrets, and phone, card, account and ID numbers.

    Surrogates preserve the original's script, format and case. Card and account numbers get valid
    check digits, and surnames keep gendered endings. Initials are permuted, as are known given
    names within their script and gender. Other given names are generated to match the gender of
    their title. Generated surrogates are unique, never collide with an entity in the corpus, and
    preserve length unless the format is saturated. The result depends on the secret ``key`` and the
    set of entities, not on row order or partitioning. Neither the key nor anything derived from it
    appears in query plans.

    Texts without mentions, including null and empty ones, are unchanged. All rows are preserved,
    including duplicates, and empty input produces empty output. An ``n_replaced`` column is added,
    replacing any existing column of that name.

    Args:
        names: the names to detect, as a table of any size with ``name`` and ``role`` (``female``,
            ``male``, ``unisex`` or ``surname``). Defaults to the result of ``load_common_names``.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    docs = docs.drop("n_replaced")
    has_mention = may_have_mention(F.col("text"))
    roles = stage(
        build_name_roles(
            load_common_names(docs.sparkSession) if names is None else names
        )
    )

    row = F.struct("*").withField("text", F.lit("")).alias("row")
    row_id = F.monotonically_increasing_id().alias("row_id")
    split_docs = docs.filter(has_mention).select(
        row_id, row, split_at_candidates(F.col("text")).alias("cut")
    )
    candidate_docs = stage(split_docs).select("row_id", "row", "cut.*")
    mentions = stage(classify_candidates(candidate_docs, roles))
    entities = mentions.filter("kind IS NOT NULL").select("kind", "value").distinct()
    surrogates = _assign_surrogates(
        entities, roles, _derive_secrets(docs.sparkSession, key)
    )
    formatted = F.coalesce(
        _match_mention_format(F.col("mention"), F.col("surrogate")), "mention"
    )
    replacements = (
        lookup(mentions, surrogates, ["kind", "value"], "left")
        .groupBy("row_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("place", formatted.alias("written")))
            ).alias("new"),
            F.count("surrogate").alias("n_replaced"),
        )
    )
    text = _interleave(F.col("gaps"), F.coalesce("new.written", F.array()))
    changed = candidate_docs.join(replacements, "row_id", "left").select(
        F.col("row").withField("text", text).alias("row"),
        F.expr("nvl(n_replaced, 0) n_replaced"),
    )
    unchanged = docs.filter(~has_mention).withColumn(
        "n_replaced", F.lit(0).cast("bigint")
    )
    return unchanged.union(changed.select("row.*", "n_replaced"))


def _derive_secrets(spark: SparkSession, key: str) -> DataFrame:
    """Derive a ``secret`` per ``kind``, stored as table rows to keep it out of query plans."""
    kinds = (*PII_PATTERNS, *GIVEN_NAME_KINDS, "surname", "initial")
    rows = (
        f"('{kind}', '{hmac.digest(key.encode(), kind.encode(), 'sha256').hex()}')"
        for kind in kinds
    )
    return F.broadcast(spark.sql(f"VALUES {', '.join(rows)}").toDF("kind", "secret"))


def _assign_surrogates(
    entities: DataFrame, roles: DataFrame, secrets: DataFrame
) -> DataFrame:
    """Return a ``kind, value, surrogate`` mapping, retrying in passes until nothing collides.

    In each pass, every pending entity proposes the first candidate in its next batch that is
    neither a real value nor already assigned. If several entities propose the same surrogate, the
    one with the smallest ``(kind, value)`` wins.
    """
    entity_key = ["kind", "value"]
    entities = stage(entities.join(_permute_names(roles, secrets), entity_key, "left"))
    assigned = [entities.filter("surrogate IS NOT NULL")]
    pending = entities.filter("surrogate IS NULL").select(*entity_key)
    reserved = entities.select("value").union(roles.select("value")).toDF("surrogate")
    for start in range(0, _MAX_PASSES * _TRIES_PER_PASS, _TRIES_PER_PASS):
        attempts = F.explode(
            F.sequence(F.lit(start), F.lit(start + _TRIES_PER_PASS - 1))
        )
        keyed = pending.repartition(task_count(pending), *entity_key).join(
            secrets, "kind"
        )
        available = _generate_surrogates(keyed.withColumn("attempt", attempts)).join(
            reserved, "surrogate", "left_anti"
        )
        proposals = available.groupBy(*entity_key).agg(
            F.expr("min_by(surrogate, attempt) AS surrogate")
        )
        winners = proposals.groupBy("surrogate").agg(
            F.expr("min(struct(kind, value)) AS entity")
        )
        accepted = stage(winners.select("entity.*", "surrogate"))
        assigned.append(accepted)
        reserved = reserved.union(accepted.select("surrogate"))
        pending = stage(pending.join(accepted, entity_key, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
    raise RuntimeError(
        "The corpus holds more IP addresses than there are others to stand in"
    )


def _detect_script(value: Column) -> Column:
    scripts = (
        F.when(value.rlike(rf"^\p{{Is{name}}}"), name) for name in GIVEN_NAME_ENDINGS
    )
    return F.coalesce(*scripts)


def _permute_names(roles: DataFrame, secrets: DataFrame) -> DataFrame:
    """Map each initial and given name to its predecessor in a keyed cycle per kind and script."""
    letters = F.explode(F.lit(list(ascii_lowercase))).alias("value")
    initials = secrets.filter("kind = 'initial'").select(letters, "kind")
    known_names = initials.union(roles.select("value", "gender")).join(secrets, "kind")
    hashed = known_names.select(
        "kind",
        _detect_script(F.col("value")).alias("script"),
        F.expr(
            "struct(sha2(concat(secret, sha2(concat(secret, value), 256)), 256), value) draw"
        ),
    )
    group_cols = ["kind", "script"]
    ordered = with_running_aggregates(
        hashed.dropna(), group_cols, ["draw"], previous=("max", "draw")
    )
    cycles = lookup(
        ordered,
        hashed.groupBy(*group_cols).agg(F.expr("max(draw) AS last")),
        group_cols,
    )
    pairs = cycles.selectExpr(
        "kind", "draw.value", "nvl(previous, last).value AS surrogate"
    )
    return pairs.filter("surrogate != value")


def _generate_surrogates(attempts: DataFrame) -> DataFrame:
    """Derive a ``surrogate`` from the ``secret`` for each ``kind``, ``value`` and ``attempt``."""
    secret = F.col("secret")
    inner_hash = F.sha2(F.concat_ws("\n", secret, "kind", "value", "attempt"), 256)
    patterns = F.create_map(
        *[F.lit(part) for entry in _ANATOMY.items() for part in entry]
    )
    pattern = F.coalesce(patterns[F.col("kind")], F.lit("^()(.*)()$"))
    prefix, body, suffix = (
        F.regexp_extract_all("value", pattern, group)[0] for group in (1, 2, 3)
    )
    extra_length = F.expr(f"int(greatest(attempt - {_STRICT_TRIES} + 4, 0) / 4)")
    parts = attempts.withColumns(
        {
            "digest": F.sha2(F.concat(secret, inner_hash), 256),
            "body": F.concat(F.repeat(F.substring(body, 1, 1), extra_length), body),
        }
    )
    parts = parts.withColumn(
        "drawn",
        F.concat(prefix, _scramble_characters(F.col("body"), ALPHABETS), suffix),
    )
    kind, scrambled = F.col("kind"), F.col("drawn")
    endings = F.create_map(
        *[F.lit(part) for entry in GIVEN_NAME_ENDINGS.items() for part in entry]
    )
    ending = F.substring(
        endings[_detect_script(scrambled)], F.when(kind == "female", 1).otherwise(2), 1
    )
    gendered = F.coalesce(
        F.concat(F.left(scrambled, F.length(scrambled) - 1), ending), scrambled
    )
    is_hex = kind.isin("ipv6", "secret") & F.col("value").rlike("^[0-9a-f:-]+$")
    surrogate = (
        F.when(kind.isin("female", "male"), gendered)
        .when(
            kind == "ip",
            _generate_ipv4_surrogate(F.col("value"), is_strict=extra_length == 0),
        )
        .when(is_hex, _scramble_characters(F.col("value"), HEX_ALPHABETS))
        .when(kind == "card", _with_luhn_digit(scrambled))
        .when(kind == "iban", _with_iban_check_digits(scrambled))
        .otherwise(scrambled)
    )
    return parts.select("kind", "value", "attempt", surrogate.alias("surrogate"))


def _pick_index(place: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64("digest", place), n_choices).cast("int")


def _extract_characters(text: Column, pattern: str = "(?s).") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _scramble_characters(body: Column, alphabets: dict[str, str]) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom one of the same class and script."""

    def replace_character(character: Column, place: Column) -> Column:
        choices = [
            F.when(
                character.rlike(pattern),
                F.lit(list(letters))[_pick_index(place, F.lit(len(letters)))],
            )
            for pattern, letters in alphabets.items()
        ]
        return F.coalesce(*choices, character)

    return F.array_join(F.transform(_extract_characters(body), replace_character), "")


def _generate_ipv4_surrogate(address: Column, is_strict: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count when ``is_strict``."""

    def replace_octet(octet: Column, place: Column) -> Column:
        n_digits = F.when(is_strict, F.length(octet)).otherwise(0)
        minimum = F.lit([0, 0, 10, 100])[n_digits]
        n_choices = F.lit([256, 10, 90, 156])[n_digits]
        return (minimum + _pick_index(place, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (2 - place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    payload = F.left(number, F.length(number) - 1)
    terms = F.transform(_extract_characters(F.reverse(payload)), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.substring(iban, 1, 2)
    bban = F.substring(iban, 5, 99)
    remainder = F.aggregate(
        _extract_characters(F.concat(bban, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), bban)


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators or case to the surrogate; null if there is no surrogate."""

    def match_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    alphanumerics = _extract_characters(F.upper(surrogate), _LETTER_OR_DIGIT)
    with_separators = _interleave(F.split(mention, _LETTER_OR_DIGIT), alphanumerics)
    with_case = F.array_join(
        F.zip_with(
            _extract_characters(surrogate), _extract_characters(mention), match_case
        ),
        "",
    )
    return (
        F.when(F.col("kind").isin(*SEPARATED_KINDS), with_separators)
        .when(mention.rlike(r"^\p{Lu}+$"), F.upper(surrogate))
        .otherwise(with_case)
    )


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
