"""Generate a synthetic wiki dataset that covers edge cases for the jobs under test.

A third of the pages are duplicates, and the tables are skewed toward one hot workspace, URL, file
and page. The vocabulary is small and its vectors hold small integers, so exact ties are common.
"""

import json
import math
import random
from pathlib import Path

from pagekin.sources.wiki import BUILD_MESSAGE
from tests.support import append_rows, timestamp_at_minute

API_URL = "https://wiki.test/api"
WORKSPACES = ["big"] * 6 + ["007", "007", "1e3", "small"]
WORDS = ["cat", "Cat", "dog", "fish", "bird", "anti", "tree", "rock", "the"]
EDGE_CASE_IDS = ["", "ü", "Z", "😀", "￮", 'a"b', "x/entities/y", "7", " p1"]
IDS = EDGE_CASE_IDS + [f"p{i}" for i in range(70)]
NOISE_TOKENS = [
    "<b>",
    "</p\n>",
    "&nbsp;",
    "&nb<i></i>sp;",
    "\n",
    "\t",
    "<",
    ">",
    "é",
    "42",
    "&amp;",
    "日本",
]
BLANK_TEXTS = [None, "", " \t", "<br/>123", "&nbsp;", " ", "αβγ"]
FILE_NAMES = ["a.pdf", "b.pdf", "notespdf", "c.PDF", "d.pdf\n", "e.txt", None]


def write_edge_case_wiki(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    entities = [
        (f"{API_URL}/entities/{page_id}", _random_content(rng), _random_files(rng))
        for page_id in IDS[:-3]
    ]
    files = [(f"{API_URL}/files/{i}", _random_text(rng)) for i in range(14)]
    listing = [
        (3 * i - 50, rng.choice(WORKSPACES), page_id, _random_link(rng, page_id))
        for i, page_id in enumerate(rng.choices(IDS, k=170))
    ]
    listing += [
        (1000, "lonely", "p1", f"{API_URL}/entities/p1"),
        (1001, "blank", "p2", None),
    ]
    return append_rows(
        data_dir,
        wiki_listing=listing,
        wiki_entities=_shuffle_with_duplicates(rng, entities),
        wiki_files=_shuffle_with_duplicates(rng, files),
        wiki_changes=_shuffle_with_duplicates(rng, _generate_changes(rng)),
        api_responses=_shuffle_with_duplicates(
            rng, _generate_responses(rng, listing, entities, files)
        ),
        refresh_messages=_shuffle_with_duplicates(rng, _generate_messages(rng)),
        reader_requests=_shuffle_with_duplicates(rng, _generate_requests(rng)),
        pair_ratings=_generate_ratings(rng),
        word_vectors=_model(rng),
        word_vectors_next=_model(rng)[1:],
        documents=[
            (i, _random_text(rng), rng.choice(["a", "b", None])) for i in range(60)
        ],
        pages=[(i, None, _random_content(rng)) for i in range(40)],
        embeddings=_generate_embeddings(rng),
    )


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_text(rng: random.Random) -> str | None:
    random_value = rng.random()
    if random_value < 0.33:
        return "the cat dog"
    if random_value < 0.45:
        return rng.choice(BLANK_TEXTS)
    tokens = rng.choices(
        WORDS * 5 + NOISE_TOKENS + ["zero", "broken", "unheard"], k=rng.randint(1, 9)
    )
    return " ".join(tokens)


def _random_content(rng: random.Random) -> str | None:
    text = _random_text(rng)
    linked_ids = rng.choices(IDS[:25], k=rng.choice([0, 3, 12]))
    return text and text + "".join(
        f'<a href="{API_URL}/entities/{page_id}">' for page_id in linked_ids
    )


def _random_files(rng: random.Random) -> list | None:
    hrefs = [f"{API_URL}/files/{i}" for i in [0] * 8 + list(range(2, 16))] + [None]
    files = [
        {"name": rng.choice(FILE_NAMES), "href": rng.choice(hrefs)} for _ in range(4)
    ]
    return rng.choice([None, [], [], files[:1], files, [None, files[0], files[0]]])


def _random_link(rng: random.Random, page_id: str) -> str | None:
    return rng.choice(
        [f"{API_URL}/entities/{page_id}"] * 7 + [f"{API_URL}/entities/p0"] * 2 + [None]
    )


def _generate_changes(rng: random.Random) -> list:
    rows = []
    for seq in rng.sample(range(-20, 2000), 260):
        is_hot_key = rng.random() < 0.33
        page_key = (
            ("big", "p0") if is_hot_key else (rng.choice(WORKSPACES), rng.choice(IDS))
        )
        changed_minute = rng.randrange(-600, 1300, 5)
        received_minute = changed_minute + rng.choice([0, 0, 5, 15, 4000])
        deleted = rng.choice([False, False, False, None, None, True])
        rows.append(
            (
                seq,
                *page_key,
                _random_text(rng),
                deleted,
                timestamp_at_minute(changed_minute),
                timestamp_at_minute(received_minute),
            )
        )
    return rows


def _generate_responses(
    rng: random.Random, listing: list, entities: list, files: list
) -> list:
    responses = []
    for workspace in sorted({row[1] for row in listing}):
        entries = [
            {"id": row[2], "href": row[3]} for row in listing if row[1] == workspace
        ]
        malformed_entries = [
            None,
            5,
            {"id": 12, "href": entities[20][0]},
            {"id": {}, "href": entities[21][0]},
        ]
        for chunk in (
            entries[::2],
            entries[1::2] + (malformed_entries if workspace == "big" else []),
        ):
            responses.append(
                (
                    workspace,
                    "listing",
                    f"{API_URL}/workspaces/{workspace}/entities",
                    chunk,
                )
            )
    for href, content, attachments in entities + rng.choices(entities, k=30):
        content = rng.choice([content] * 12 + [True, 12, {"content": "dog"}, ["cat"]])
        responses.append(
            ("big", "entity", href, {"content": content, "files": attachments})
        )
    responses += [
        ("big", "file", href, {"summary": summary}) for href, summary in files
    ]

    rows = []
    for response_id, (workspace, kind, href, payload) in enumerate(
        rng.sample(responses, len(responses))
    ):
        body = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        # Inject synthetic request failures and malformed bodies.
        failures = [
            (200, body[:-1]),
            (200, body + " x"),
            (200, None),
            (503, body),
            (None, None),
        ]
        status, body = rng.choice(failures) if rng.random() < 0.12 else (200, body)
        rows.append(
            (
                response_id,
                workspace,
                kind,
                href,
                timestamp_at_minute(rng.randrange(99)),
                status,
                body,
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list:
    messages = [BUILD_MESSAGE] * 6 + [
        f"{BUILD_MESSAGE} ",
        BUILD_MESSAGE.lower(),
        "17",
        None,
    ]
    workspaces = [*WORKSPACES[:-1], "idle"]
    return [
        (
            i,
            rng.choice(workspaces),
            timestamp_at_minute(rng.randrange(-600, 1200, 15)),
            rng.choice(messages),
        )
        for i in range(90)
    ]


def _generate_requests(rng: random.Random) -> list:
    workspaces = [*WORKSPACES, None]
    ids = [*IDS, "P1", "y", *["p0", None] * 25]
    return [
        (
            i,
            timestamp_at_minute(i),
            rng.choice(workspaces),
            rng.choice(ids),
            _random_text(rng),
        )
        for i in range(70)
    ]


def _generate_ratings(rng: random.Random) -> list:
    labels = [True, True, False, None]
    return [
        (
            i,
            rng.choice(WORKSPACES),
            *rng.choices(IDS[:20], k=2),
            rng.choice(labels),
            timestamp_at_minute(i),
        )
        for i in range(250)
    ]


def _model(rng: random.Random) -> list:
    def pad_vector(values: list) -> list:
        return [float(value) for value in values] + [0.0] * (100 - len(values))

    vectors = {word: pad_vector(rng.choices([-1, 0, 0, 1, 2], k=5)) for word in WORDS}
    vectors["anti"] = [-value for value in vectors["cat"]]
    return [
        *vectors.items(),
        ("zero", pad_vector([])),
        ("broken", pad_vector([1, math.nan])),
    ]


def _generate_embeddings(rng: random.Random) -> list:
    valid_vectors = [
        [float(x) for x in rng.choices([-1, 0, 1, 2], k=3)] + [0.0] * 61
        for _ in range(60)
    ]
    non_finite_vectors = [
        [1.0] * 63 + [last_value] for last_value in (None, math.nan, -math.inf)
    ]
    invalid_vectors = [None, [], [1.0] * 63, *non_finite_vectors]
    vectors = rng.sample(valid_vectors + invalid_vectors, 66)
    return [
        (vec_id, vector, rng.choice([0, 0, 1, None]))
        for vec_id, vector in enumerate(vectors)
    ]
