"""Test boilerplate line removal against a pure Python reference, using synthetic pages."""

import random
from collections import Counter

import pytest

from tests.comparing import physical_plan
from tests.llm.corpus import frame
from whalewake.llm.line_dedup import remove_boilerplate_lines
from whalewake.llm.sites import url_host

DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_line_dedup(rows, ratio, min_pages):
    def normalize_lines(text):
        return tuple(
            filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
        )

    distinct_pages = {(host, normalize_lines(text)) for _, host, text in rows}
    pages_per_host = Counter(host for host, _ in distinct_pages)
    pages_per_line = Counter(
        (host, line) for host, lines in distinct_pages for line in set(lines)
    )

    def should_keep(host, line):
        count = pages_per_line[host, line.strip(" \t\r")]
        return count < min_pages or count / pages_per_host[host] <= ratio

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for _, host, text in rows
    ]


@pytest.mark.parametrize("lookups", [None, "no_broadcast"])
def test_matches_reference_implementation(spark, request, lookups):
    if lookups:
        request.getfixturevalue(lookups)
    rng = random.Random(0)

    def make_text():
        lines = [
            f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(12))
        ]
        return "\n".join(rng.choice([line, line, f" {line}\r", ""]) for line in lines)

    hosts = ["hot"] * 6 + ["a", "b", "", None]
    rows = [(n, rng.choice(hosts), make_text() if n % 40 else None) for n in range(400)]
    cleaned_df = remove_boilerplate_lines(frame(spark, DOCS_SCHEMA, rows), ratio=0.05)
    assert "Python" not in physical_plan(cleaned_df)
    assert [
        row.text for row in cleaned_df.orderBy("doc_id").collect()
    ] == reference_line_dedup(rows, 0.05, 3)


def test_removes_only_lines_above_per_host_ratio(spark):
    def make_text(doc_id):
        return (
            f"own {doc_id}" + "\nfour\nfour" * (doc_id < 4) + "\nthree" * (doc_id < 3)
        )

    rows = [(n, f"http://a.test/{n}", make_text(n)) for n in range(10)] + [
        (10, "http://b.test", "four")
    ]
    cleaned_df = remove_boilerplate_lines(
        frame(spark, DOCS_SCHEMA, rows), url_host("source"), ratio=0.3
    )
    actual = {
        row.doc_id: (row.text, row.n_dropped_lines) for row in cleaned_df.collect()
    }
    assert [actual[0], actual[9], actual[10]] == [
        ("own 0\nthree", 2),
        ("own 9", 0),
        ("four", 0),
    ]


def test_handles_duplicates_long_texts_and_column_name_collisions(spark):
    prefix = "".join(f"line {n}\n" for n in range(40_000))
    rows = [(None, "copies", "a\nb")] * 50 + [
        (n, "long", f"{prefix}end {n}") for n in range(3)
    ]
    docs = frame(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 as _site", "2 as _boilerplate", "3 as `a.b`"
    )
    cleaned_df = remove_boilerplate_lines(docs)
    assert sorted(cleaned_df.columns) == sorted([*docs.columns, "n_dropped_lines"])
    actual = Counter(
        (row.text, row["_site"], row["_boilerplate"]) for row in cleaned_df.collect()
    )
    assert actual == {("a\nb", 1, 2): 50, **{(f"end {n}", 1, 2): 1 for n in range(3)}}
