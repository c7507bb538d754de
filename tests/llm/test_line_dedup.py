"""Test site boilerplate removal against a pure-Python line-counting reference."""

import random
from collections import Counter

from pagekin.llm import queries
from pagekin.llm.inputs import read_table
from pagekin.llm.line_dedup import remove_site_boilerplate, get_cleaned_pages
from pagekin.llm.web_text import extract_host, extract_visible_text
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.support import collect_sorted_rows, settings


def expected_rows(rows, max_ratio=0.05, min_pages=3):
    def trim(line):
        return line.strip(" \t\r\x0b\x0c")

    pages = [
        (page_id, [] if text is None else text.split("\n"), site)
        for page_id, text, site in rows
    ]
    pages_per_site = Counter(site for _, _, site in pages)
    line_counts = Counter(
        key for _, lines, site in pages for key in {(site, trim(x)) for x in lines}
    )
    boilerplate = {
        (site, line)
        for (site, line), count in line_counts.items()
        if line and count >= min_pages and count / pages_per_site[site] > max_ratio
    }
    result = []
    for page_id, lines, site in pages:
        content_lines = [
            line for line in lines if (site, trim(line)) not in boilerplate
        ]
        text = "\n".join(content_lines) if lines else None
        result.append((page_id, text, len(lines), len(lines) - len(content_lines)))
    return sorted(result, key=repr)


def test_boilerplate_removal_matches_reference(spark):
    rng, rows = random.Random(1), []
    for page_id in range(600):
        lines = [
            f"{rng.choice(['', ' '])}line {int(rng.paretovariate(0.4))}"
            for _ in range(12)
        ]
        rows.append(
            (
                page_id,
                "\n".join([*lines, "", "end\r"]),
                rng.choice(["a", "a", "b", "", None]),
            )
        )
    long_text = "\n".join(random_words(rng, 60_000, vocabulary=10**9))
    rows += [(700 + n, f"{long_text}\nown {n}", "long") for n in range(3)]
    rows += [(800 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "end\nline 1", "tiny"), (900, "end\nline 1", "tiny")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned = remove_site_boilerplate(documents(spark, rows), site="source")
        assert collect_sorted_rows(
            cleaned, "doc_id", "text", "n_lines", "n_removed"
        ) == expected_rows(rows)


def test_keeps_lines_at_max_ratio_and_drops_boilerplate_only_pages(spark):
    texts = ["menu", "menu\ntip\none", "menu\ntip\ntwo", "menu\ntip\nthree", None, ""]
    docs = documents(
        spark, [(page_id, text, "site") for page_id, text in enumerate(texts)]
    )
    cleaned = get_cleaned_pages(docs, site="source", max_ratio=0.5)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted_rows(
        cleaned.filter("lines = 'lines'"), "doc_id", "text"
    ) == list(enumerate(["tip\none", "tip\ntwo", "tip\nthree", None, ""], start=1))


def test_extracts_host_and_visible_text(spark):
    markup = '<script>t="</p>"</script><p class="x">A <b>&amp;lt;</b> 1 < 2<BR/>B</p><!-- <p>C -->'
    cases = [
        (
            "HTTPS://user@WWW.Example.org:80/a?b",
            markup,
            "www.example.org",
            "A &lt; 1 < 2\nB",
        ),
        ("not a url", "A<script>" + "<script>" * 100_000, None, "A"),
        ("//example.org#top", "<p " * 100_000, "example.org", "<p " * 100_000),
        (None, None, None, None),
    ]
    pages = spark.createDataFrame(
        [case[:2] for case in cases], "url string, html string"
    )
    actual = pages.select(extract_host("url"), extract_visible_text("html")).collect()
    assert actual == [case[2:] for case in cases]


def test_query_removes_boilerplate_per_host(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages")
    rows = collect_sorted_rows(
        pages.select("page_id", extract_visible_text("html"), extract_host("url"))
    )
    cleaned = queries.site_boilerplate_removal(spark, sample_dir)
    actual = collect_sorted_rows(cleaned, "page_id", "text", "n_lines", "n_removed")
    assert actual == expected_rows(rows)
    assert any(n_removed for *_, n_removed in actual)
