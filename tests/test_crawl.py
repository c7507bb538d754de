"""Tests for fetching, parsing and looking up API records. No test opens a network connection."""

import io
import json
import uuid
import zlib
from dataclasses import replace
from pathlib import Path

import pytest

from pagekin.plans import ingest
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.wiki import RECORDED_API_URL, SCHEMAS
from tests.support import (
    append_rows,
    timestamp_at_minute,
    collect_sorted_rows,
    settings,
)

# The host, responses and token are dummy test data.
API_URL = "https://wiki.test/api"
TOKEN = "made-up-token"
LISTING = [
    *(
        {"id": entity_id, "href": f"{API_URL}/entities/{entity_id}"}
        for entity_id in ("a", "a", "b", "gone", "slow")
    ),
    {"id": "foreign", "href": "https://wiki.test.elsewhere.test/api/entities/x"},
    {"id": "numeric", "href": 7},
]
FILES = [
    {"name": "one.pdf", "href": f"{API_URL}/files/1"},
    {"name": "again.pdf", "href": f"{API_URL}/files/1"},
    {"name": "two.txt", "href": f"{API_URL}/files/2"},
    {"name": "page.pdf", "href": f"{API_URL}/entities/b"},
]
MOCK_RESPONSES = {
    f"{API_URL}/workspaces/w/entities": LISTING,
    f"{API_URL}/entities/a": {"content": "cat", "files": FILES},
    f"{API_URL}/entities/b": {"content": "dog cat dog"},
    f"{API_URL}/files/1": {"summary": "dog"},
}
RESPONSES_SCHEMA = SCHEMAS["api_responses"]


def make_response_row(
    response_id: int, kind: str, href: str, body: str | None, status=200
) -> tuple:
    return (
        response_id,
        "w",
        kind,
        href,
        timestamp_at_minute(response_id),
        status,
        body,
    )


@pytest.fixture
def requests(tmp_path) -> Path:
    """Create the directory in which the transport logs one file per request."""
    (tmp_path / "requests").mkdir()
    return tmp_path / "requests"


def test_valid_bodies_are_parsed_regardless_of_size_or_depth(spark, tmp_path):
    long_text = "x" * 21_000_000
    nested_json = "[" * 1200 + "]" * 1200
    # The last two bodies are intentionally malformed.
    bodies = [
        f'{{"content": "{long_text}", "files": [{{"name": 1.50, "href": "f"}}, null]}}',
        f'{{"content": {{"b": [1e400, -0.10], "a": "é\\n"}}, "unused": {nested_json}}}',
        '{"content":"x"},"end of the document"] junk',
        f'{{"content": NaN, "unused": {nested_json}}}',
    ]
    responses = [
        make_response_row(n, "entity", f"{API_URL}/entities/{n}", body)
        for n, body in enumerate(bodies)
    ]
    responses.append(
        make_response_row(
            9, "listing", "l", f'[{{"id": 1.0, "href": "h", "x": {nested_json}}}, 2]'
        )
    )
    request_rows = [(n, timestamp_at_minute(0), "w", str(n), None) for n in range(4)]
    data_dir = append_rows(
        tmp_path, api_responses=responses, reader_requests=request_rows
    )

    entities_df = ingest.entity_ingest(spark, data_dir)
    summary_df = entities_df.selectExpr(
        "response_id", "length(content)", "content_type", "n_files"
    )
    assert collect_sorted_rows(summary_df) == [
        (0, len(long_text), "string", 2),
        (1, 0, "object", 0),
    ]
    lookup_df = ingest.entity_content_lookup(spark, data_dir)
    assert collect_sorted_rows(
        lookup_df.selectExpr("id", "outcome", "right(content_json, 30)")
    ) == [
        ("0", "found", "x" * 29 + '"'),
        ("1", "found", '{"a":"é\\n","b":[1e400,-0.10]}'),
        *((entity_id, "failed", None) for entity_id in "23"),
    ]
    entries_df = ingest.workspace_scan(spark, data_dir)
    assert collect_sorted_rows(entries_df, "pos", "id", "href") == [
        (0, "1.0", "h"),
        (1, "", ""),
    ]


def run_lookup_and_fetch(spark, directory: Path, bodies: list[str]) -> list[list[str]]:
    """Run the lookup and fetch jobs on ``bodies`` and return each job's ``content_json`` values."""
    urls = (f"{RECORDED_API_URL}/entities/{n}" for n in range(len(bodies)))
    responses = [
        make_response_row(n, "entity", *url_and_body)
        for n, url_and_body in enumerate(zip(urls, bodies, strict=True))
    ]
    request_rows = [
        (n, timestamp_at_minute(0), "w", str(n), None) for n in range(len(bodies))
    ]
    data_dir = append_rows(
        directory, api_responses=responses, reader_requests=request_rows
    )
    jobs = ingest.entity_content_lookup, ingest.entity_content_fetch
    results = (job(spark, data_dir).toArrow().sort_by("id") for job in jobs)
    return [result["content_json"].to_pylist() for result in results]


def test_content_is_intact_when_body_has_five_million_numbers(spark, tmp_path):
    numbers = "[" + "1," * 5_000_000 + "2.50]"
    bodies = [f'{{"content":"hello","x":{numbers}}}', f'{{"content": {numbers}}}']
    is_intact = (
        run_lookup_and_fetch(spark, tmp_path, bodies) == [['"hello"', numbers]] * 2
    )
    assert is_intact


def test_nesting_depth_is_unlimited(spark, tmp_path):
    nested_json = '[{"a":' * 100_000 + "1.0" + "}]" * 100_000
    # The last body is intentionally malformed.
    bodies = [
        f'{{"content":7,"x":{nested_json}}}',
        f'{{"content": {nested_json}}}',
        f'{{"x":{nested_json[:-1]}}}',
    ]
    is_intact = (
        run_lookup_and_fetch(spark, tmp_path, bodies) == [["7", nested_json, None]] * 2
    )
    assert is_intact


def test_fields_are_parsed_verbatim(spark, tmp_path):
    expected = {
        '{"content": 1.50}': ("1.50", "number", 0),
        '{"size": 3, "content":-1E+3, "files": [null, 2.0]}': ("-1E+3", "number", 2),
        '{"content": ' + "9" * 45 + "}": ("9" * 45, "number", 0),
        '{"content": "{\\"a\\": 1.0}", "files": {"a": 1}}': ('{"a": 1.0}', "string", 0),
        '{"content": "first", "content": "last"}': ("last", "string", 0),
        '\n{"\\u0063ontent": false, "files": "[1]"} ': ("false", "boolean", 0),
        '{"content": null}': ("", "null", 0),
        '{"content": {}}': ("", "object", 0),
        '{"content": []}': ("", "array", 0),
        '{"Content": "x", "inner": {"content": "x"}}': ("", "missing", 0),
    }
    responses = [
        make_response_row(n, "entity", f"e/{n}", body)
        for n, body in enumerate(expected)
    ]
    entities_df = ingest.entity_ingest(
        spark, append_rows(tmp_path, api_responses=responses)
    )
    assert [row[2:] for row in entities_df.orderBy("response_id").collect()] == list(
        expected.values()
    )


def test_invalid_listings_are_quarantined(spark, tmp_path):
    # These responses are intentionally invalid.
    invalid_cases = [("[{", 200), ("{}", 200), ("[]", 500), (None, None)]
    cases = [('[{"id": 1.0}, [], null]', 200), *invalid_cases]
    responses = [
        make_response_row(n, "listing", "l", *body_and_status)
        for n, body_and_status in enumerate(cases)
    ]
    entries_df = ingest.workspace_scan(
        spark, append_rows(tmp_path, api_responses=responses), tmp_path
    )
    assert collect_sorted_rows(entries_df, "pos", "id", "href") == [
        (0, "1.0", ""),
        (1, "", ""),
        (2, "", ""),
    ]
    errors = collect_sorted_rows(
        SnapshotTable(spark, tmp_path / "quarantine").read(), "response_id", "error"
    )
    assert errors == [
        (1, "malformed"),
        (2, "malformed"),
        (3, "http_error"),
        (4, "no_response"),
    ]


@pytest.mark.parametrize(
    "entity_id, answer", [("a'", ("found", '"hi"')), ("A'", ("unknown", None))]
)
def test_single_entity_lookup_matches_exact_id(spark, tmp_path, entity_id, answer):
    responses = [
        make_response_row(0, "entity", f"{API_URL}/entities/a'", '{"content": "hi"}')
    ]
    data_dir = append_rows(tmp_path, api_responses=responses)
    lookup_df = ingest.entity_content_lookup(spark, data_dir, entity_id=entity_id)
    assert collect_sorted_rows(lookup_df) == [(entity_id, *answer)]
