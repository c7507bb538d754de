"""Test replacing PII with surrogates. All names, addresses, numbers and keys here are synthetic."""

import hmac
import ipaddress
import random
import re

import pytest

from pagekin.llm import queries, surrogates
from pagekin.llm.inputs import read_table
from pagekin.llm.personal_data import GIVEN_NAMES
from pagekin.llm.surrogates import replace_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

PII_SAMPLES = {
    "email": "Jo.Doe81@mail7.example.com",
    "lower email": "jo.doe81@mail7.example.com",
    "phone": "+1 (988) 555-2485",
    "dashed phone": "+1 988-555-2485",
    "foreign phone": "+49 30 5550 1234",
    "card": "4111111111111111",
    "spaced card": "4111 1111 1111 1111",
    "mistyped card": "0111-1111-1111-1112",
    "iban": "DE89 3704 0044 0532 0130 00",
    "national id": "078-05-1120",
    "ip": "192.0.2.44",
    "ipv6": "2001:db8::8A2E:370:7334",
    "people": "Anna Keller met John Keller. Ms. Keller thanked John. Then Anna left.",
    "same person": "Anna Keller",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "greek": "Νικόλαος Παππάς",
    "three parts": "Maria Garcia Lopez",
    "particle": "Dr. Ludwig van Beethoven",
    "shouted": "John Smith came, and SMITH agreed with JOHN.",
    "initials": "John F. Kennedy and J. Smith and Mary O'Neill-Brandt",
    "more people": "Ingrid Larsen, Mohammed Khan, Wei Zhang and Mark Miller",
    "inverted": "Smith, John",
    "introduced": "my name is Zoltan Kovacs",
    "titled": "Mrs. Sigrun Larsen and Mr. Nikita Larsen",
    "arabic": "قال محمد بن سلمان ذلك",
    "han": "我们见到了王小明先生。联系人：李娜。我叫张强，你好",
    "devanagari email": "राहुल@उदाहरण.भारत",
    "hangul email": "홍길동@example.kr",
    "spaced phone": "415 555 2671",
    "national phone": "020 7946 0958",
    "secret": 'token = "00c0ffee00c0ffee00c0ffee" and Bearer made_up_0123456789_xyz',
    "link-local": "fe80::1ff:fe23:4567:890a",
    "side by side": "+1 (988) 555-2485 192.0.2.44 4111111111111111 jo.doe81@mail7.example.com.",
    "long": "x" * 200_000 + " filler 12" * 50_000 + " 192.0.2.44",
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-03-06 cost 1,299.00. Anna and Keller. New York",
]
TEXTS_WITHOUT_PII += [
    "Yesterday, John left for San Diego. Call face::add",
    "这是一个王国的故事",
    "قال الرجل ذلك",
]
TEXTS_WITHOUT_PII += ["xA B9 looks like two capitalized words and has none"]


def run_pii_replacement(spark, texts, key="test key", names=None):
    result_df = replace_personal_data(
        documents(spark, list(enumerate(texts))), key, names
    )
    return [row.text for row in sorted(result_df.collect())]


def shape(text):
    """Return the text's character-class pattern.

    Capitalized words collapse to a single token because given names vary in length.
    """
    char_classes = {"9": str.isdigit, "A": str.isupper, "a": str.isalpha}
    symbols = [
        next((symbol for symbol, predicate in char_classes.items() if predicate(c)), c)
        for c in text
    ]
    pattern = re.sub("AAA+", "NAME", re.sub("Aa+", "Name", "".join(symbols)))
    return re.sub("[\u0900-\u0963]", "mark", pattern)


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark):
    return dict(
        zip(PII_SAMPLES, run_pii_replacement(spark, PII_SAMPLES.values()), strict=True)
    )


@pytest.mark.parametrize("case", PII_SAMPLES)
def test_surrogate_changes_value_but_preserves_format(new, case):
    assert new[case] != PII_SAMPLES[case]
    assert case == "arabic" or shape(new[case]) == shape(PII_SAMPLES[case])


def test_mentions_of_same_entity_share_a_surrogate(new):
    assert new["email"].lower() == new["lower email"]
    assert digits(new["phone"]) == digits(new["dashed phone"])
    assert new["card"] == digits(new["spaced card"])
    assert (
        new["side by side"]
        == f"{new['phone']} {new['ip']} {new['card']} {new['lower email']}."
    )
    assert new["long"] == PII_SAMPLES["long"].replace("192.0.2.44", new["ip"])


def test_surrogates_are_valid_for_their_pii_type(new):
    luhn_terms = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(new["card"]))
    ]
    assert sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    iban = new["iban"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert [ipaddress.ip_address(new[case]).version for case in ("ip", "ipv6")] == [
        4,
        6,
    ]
    assert (new["card"][0], iban[:2], new["foreign phone"][:3]) == ("4", "DE", "+49")
    assert re.fullmatch(
        r'token = "[0-9a-f]{24}" and Bearer (?!made)\w{22}', new["secret"]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    female_name, surname, _, male_name = new["people"].split()[:4]
    original_text = PII_SAMPLES["people"]
    replacements = {"Anna": female_name, "John": male_name, "Keller": surname}
    assert new["people"] == re.sub(
        "Anna|John|Keller", lambda match: replacements[match[0]], original_text
    )
    assert new["same person"] == f"{female_name} {surname}"
    assert all(original != surrogate for original, surrogate in replacements.items())
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    female_name, female_surname, _, male_name, male_surname = new["cyrillic"].split()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert re.fullmatch(
        "[А-Я][а-я]+ова [А-Я][а-я]+ов", f"{female_surname} {male_surname}"
    )
    assert re.fullmatch("[Ά-ώ ]+", new["greek"])


@pytest.mark.parametrize(
    "case, kept",
    [
        ("three parts", ""),
        ("particle", "Dr van"),
        ("shouted", "came and agreed with"),
        ("initials", "and and O"),
        ("more people", "and"),
        ("inverted", ""),
        ("introduced", "my name is"),
        ("titled", "Mrs and Mr"),
        ("arabic", "قال بن ذلك"),
    ],
)
def test_replaces_every_part_of_a_name(new, case, kept):
    word_pairs = zip(
        *(re.findall(r"\w+", text) for text in (PII_SAMPLES[case], new[case])),
        strict=True,
    )
    assert [
        original for original, replaced in word_pairs if original == replaced
    ] == kept.split()


def test_name_surrogates_are_consistent_across_case_and_word_order(new):
    given_name, surname = new["shouted"].split()[:2]
    assert new["shouted"].endswith(
        f"{surname.upper()} agreed with {given_name.upper()}."
    )
    assert new["inverted"] == f"{surname}, {given_name}"


def test_title_determines_gender_of_unknown_name(new):
    assert re.fullmatch(r"Mrs\. \w+a (\w+) and Mr\. \w+o \1", new["titled"])


def test_surrogates_preserve_script(new):
    han = "[\u4e00-\u9fff]"
    match = re.fullmatch(
        f"我们见到了({han}{{2}}伟)先生。联系人：({han}+)。我叫({han}+)，你好",
        new["han"],
    )
    assert not {"王小明", "李娜", "张强"} & set(match.groups())
    assert re.fullmatch("[\u0621-\u064a ]+", new["arabic"])
    assert re.fullmatch(
        "(?!राहु)[\u0900-\u0963]{5}@[\u0900-\u0963.]+", new["devanagari email"]
    )
    assert re.fullmatch("[가-힣]{3}@[a-z.]+", new["hangul email"])


def test_uses_custom_names_table(spark):
    rows = [
        ("Ngozi", "female"),
        ("ADAEZE", "female"),
        ("Tunde", "male"),
        (None, "male"),
    ]
    names_df = spark.createDataFrame(rows, "name string, role string")
    female_name, male_name, unlisted_name = run_pii_replacement(
        spark, ["Ngozi Obi", "Tunde Obi", "Anna Keller"], names=names_df
    )
    assert (
        re.fullmatch(r"Adaeze (?!Obi)(\w+) \w{4}o \1", f"{female_name} {male_name}")
        and unlisted_name == "Anna Keller"
    )


def test_injected_entities_map_one_to_one_and_other_text_is_unchanged(spark):
    rng = random.Random(9)
    surnames = ["".join(rng.choices("bdkmr", k=2)).title() + "ik" for _ in range(40)]
    people = [f"{rng.choice(GIVEN_NAMES['Latin', 'male'])} {name}" for name in surnames]
    identifiers = [f"u{n}@host{n % 3}.org" for n in range(40)] + [
        f"10.0.0.{n}" for n in range(40)
    ]
    identifiers += [f"415-555-{n:04}" for n in range(40)]
    mentions_per_doc = [
        rng.choices(people + identifiers, k=rng.randrange(6)) for _ in range(300)
    ]
    filler = ", it was said; The next is "
    mapping = set()
    for mentions, text in zip(
        mentions_per_doc,
        run_pii_replacement(spark, map(filler.join, mentions_per_doc)),
        strict=True,
    ):
        before = " ".join(mentions).split()
        after = text.replace(filler, " ").split()
        mapping |= set(zip(before, after, strict=True))
    originals, replacements = map(set, zip(*mapping, strict=True))
    assert len(mapping) == len(originals) == len(replacements) and all(
        a != b for a, b in mapping
    )
    assert originals & replacements <= set(GIVEN_NAMES["Latin", "male"])


def test_query_plans_contain_no_key_material_or_python_udfs(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain(extended=True)
        return original_stage(df)

    original_stage = surrogates.stage
    monkeypatch.setattr(surrogates, "stage", explain_and_stage)
    explain_and_stage(
        replace_personal_data(documents(spark, [(1, "Anna Keller")]), "test key")
    )
    plans = capsys.readouterr().out
    assert "secret" in plans and not re.search(
        "test key|[0-9a-f]{40}|Python|Arrow", plans
    )
    assert hmac.digest(b"test key", b"surname", "sha256").hex()[:12] not in plans


def test_surrogates_depend_on_key_and_not_on_row_order(spark, new):
    texts = list(PII_SAMPLES.values())
    assert run_pii_replacement(spark, texts[::-1])[::-1] == list(new.values())
    assert not set(run_pii_replacement(spark, texts, key="another key")) & set(
        new.values()
    )


def test_surrogates_do_not_collide_in_a_dense_value_space(spark):
    # These cover 60% of all IPv4 addresses with four single-digit octets.
    addresses = [".".join(f"{number:04}") for number in range(6_000)]
    replacements = run_pii_replacement(spark, addresses)
    assert len({*map(ipaddress.ip_address, addresses + replacements)}) == 2 * len(
        addresses
    )


def test_preserves_duplicate_rows_null_ids_and_texts_without_pii(spark):
    rows = [
        *enumerate(TEXTS_WITHOUT_PII),
        (0, TEXTS_WITHOUT_PII[0]),
        *[(None, "at 192.0.2.44")] * 2,
    ]
    result_df = replace_personal_data(documents(spark, rows), "test key").where(
        "kind = 'kind'"
    )
    assert collect_sorted_rows(
        result_df.where("n_replaced = 0"), "doc_id", "text"
    ) == sorted(rows[:-2], key=repr)
    assert (
        collect_sorted_rows(result_df.where("n_replaced > 0"), "doc_id", "n_replaced")
        == [(None, 1)] * 2
    )


def test_query_replaces_only_pii(spark, sample_dir, capsys):
    pii_pattern = re.compile(
        r'[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b|\b\d{16}\b|"\w{40}"'
    )
    before = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    result_df = queries.personal_data_surrogates(spark, sample_dir)
    after = dict(collect_sorted_rows(result_df, "doc_id", "text"))
    assert {doc_id: pii_pattern.sub("", text) for doc_id, text in after.items()} == {
        doc_id: pii_pattern.sub("", text) for doc_id, text in before.items()
    }
    originals, replacements = (
        set(pii_pattern.findall(" ".join(texts.values()))) for texts in (before, after)
    )
    assert len(originals) == len(replacements) > 50 and not originals & replacements
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
