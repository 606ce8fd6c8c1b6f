"""Tests for URL rules and path templates. All sites and labels are synthetic."""

import random

import pytest

from tests.llm.corpus import frame
from whalewake.llm.url_filter import Rule, TemplateTree, filter_urls

URLS_SCHEMA = "url string, is_bad boolean"
RULES = [
    Rule("block", "net"),
    Rule("allow", "site.net", "/en/"),
    Rule("allow", "site.org", "/a"),
    Rule("block", "site.org", "/a"),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Site.NET/en/X?q=/#f": (
            "a.site.net",
            "/en/X",
            "site.net/en/",
            "allow",
        ),
        "http://site.net/EN/": ("site.net", "/EN/", "net/", "block"),
        "http://mysite.net/en/": ("mysite.net", "/en/", "net/", "block"),
        "http://net/\n": ("net", "/\n", "net/", "block"),
        "http://site.net?x/": ("site.net", "", None, "allow"),
        "http://site.net:80/": ("site.net:80", "/", None, "allow"),
        "http://ÄPlanet/": ("Äplanet", "/", None, "allow"),
        "a?b://site.org/ab://c": ("site.org", "/ab://c", "site.org/a", "block"),
        "http://long" + "/x" * 50_000: ("long", "/x" * 50_000, None, "allow"),
        "site.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = frame(spark, URLS_SCHEMA, [(url, None) for url in [*expected, *expected]])
    with_collisions = urls.selectExpr(
        "*", "1 as host", "2 as verdict", "3 as _shape", "4 as rule"
    )
    rows = filter_urls(with_collisions, "is_bad", RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row["_shape"] for row in rows] == [3] * 2 * len(expected)


@pytest.mark.parametrize("lookups", [None, "no_broadcast"])
def test_templates_propagate_labels_to_unlabelled_urls(spark, request, lookups):
    if lookups:
        request.getfixturevalue(lookups)
    rng = random.Random(0)
    # URL pattern -> (bad label count, good label count, expected template, expected verdict).
    cases = {
        "a.test/news/{number}.html": (2, 58, "/~news/{n}.html", "allow"),
        "a.test/sport/{number}.html": (1, 19, "/~news/{n}.html", "allow"),
        "a.test/tag/{name}": (19, 1, "/tag/*", "block"),
        "a.test/about/{digest}": (0, 0, "/about/{id}", "allow"),
        "b.test/tag/{name}": (0, 10, "/tag/*", "allow"),
        "b.test/rare/{number}": (1, 0, "/rare/{n}", "allow"),
        "c.test/{name}/posts": (0, 30, "/*/~posts", "allow"),
        "c.test/{name}/likes": (20, 0, "/*/likes", "block"),
        "d.test/x/y/{name}/{number}": (9, 0, "/x/y/**", "block"),
    }

    def generate_url(pattern):
        name = "".join(rng.choices("klmnopqrstuvw", k=8))
        digest = rng.randbytes(16).hex()
        return "https://" + pattern.format(
            number=rng.randrange(10**6), name=name, digest=digest
        )

    rows = [
        (generate_url(pattern), label, pattern)
        for pattern, (n_bad, n_good, *_) in cases.items()
        for label in [True] * n_bad + [False] * n_good + [None] * 10
    ]
    urls = frame(spark, f"{URLS_SCHEMA}, kind string", rows)
    result = filter_urls(urls, "is_bad", tree=TemplateTree(max_depth=2)).collect()
    assert len(result) == len(rows)
    assert {(row.kind, row.template, row.verdict) for row in result} == {
        (pattern, *case[2:]) for pattern, case in cases.items()
    }
    (purity,) = {row.purity for row in result if row.template == "/~news/{n}.html"}
    assert purity == pytest.approx((3 + 4 * 52 / 170) / (80 + 4))


def test_similar_siblings_merge_even_if_they_differ_from_largest_sibling(spark):
    # Section -> (bad, good) label counts. Five bad labels alone are too few to block a template.
    label_counts = {
        "news": (2, 398),
        "sport": (0, 50),
        "forum": (30, 70),
        "blog": (11, 29),
    }
    label_counts |= {
        "casino": (6, 0),
        "pills": (5, 0),
        "loans": (5, 0),
        "about": (0, 0),
    }
    rows = [
        (f"http://a.test/{section}/{page_id}", label, section)
        for section, (n_bad, n_good) in label_counts.items()
        for page_id, label in enumerate([True] * n_bad + [False] * n_good + [None] * 3)
    ]
    result = filter_urls(
        frame(spark, f"{URLS_SCHEMA}, section string", rows), "is_bad"
    ).collect()
    assert len(result) == len(rows)
    assert {(row.section, row.template, row.verdict) for row in result} == {
        *[(section, "/~news/{n}", "allow") for section in ("news", "sport")],
        *[(section, "/~forum/{n}", "allow") for section in ("forum", "blog")],
        *[
            (section, "/~casino/{n}", "block")
            for section in ("casino", "pills", "loans")
        ],
        ("about", "/about/{n}", "allow"),
    }
