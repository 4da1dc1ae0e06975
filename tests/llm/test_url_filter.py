"""Tests for URL allow/block rules and learned templates. All URLs and pages are synthetic."""

import math
import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from crivo.llm.queries import URL_RULES
from crivo.llm.url_filter import TemplateSettings, classify_urls, looks_like_spam
from tests.llm.support import random_text, records
from tests.support.tables import evaluate, make_df

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def classify_pages(spark, pages, *args) -> list[dict]:
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)]
    )
    return records(classify_urls(pages_df, col("spam"), *args), "page_id")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?y=/z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#a": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/\nb://c": (
            "example.com",
            "/de/\nb://c",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://ÉCOLE.internet/": ("École.internet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = classify_pages(spark, [(url, None) for url in cases], URL_RULES)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in actual] == list(
        cases.values()
    )


def test_merges_similar_branches_and_blocks_spam_template(spark):
    site = "https://forum.example.com"
    pages = [
        (f"{site}/{topic}/{n}.html", n == 0)
        for topic in ("cats", "dogs")
        for n in range(15)
    ]
    pages += [(f"{site}/members/{'x' * n}/links/{n}", True) for n in range(1, 31)]
    pages += [(f"{site}/members/{'x' * n}/posts/{n}", False) for n in range(1, 31)]
    pages += [("https://tiny.example.com/deadbeef-0123-4567-89ab", True)]
    unlabelled_paths = ["members/new/links/7", "members/new/posts/7", "birds/3.html"]
    actual = classify_pages(
        spark, [*pages, *((f"{site}/{path}", None) for path in unlabelled_paths)]
    )
    assert [(row["template"], row["verdict"]) for row in actual[-4:]] == [
        ("tiny.example.com/{id}", "allow"),
        ("forum.example.com/members/{*}/links/{n}", "block"),
        ("forum.example.com/members/{*}/posts/{n}", "allow"),
        ("forum.example.com/{*}/{n}.html", "allow"),
    ]
    host_prior = (32 + 4 * 33 / 91) / (90 + 4)
    assert abs(actual[-3]["purity"] - (30 + 4 * host_prior) / (30 + 4)) < 1e-12


def test_verdict_is_independent_of_path_depth(spark):
    suffixes = [
        (f"{'u' * n}/{leaf}", leaf == "spam")
        for leaf in ("good", "spam")
        for n in range(1, 31)
    ]
    prefixes = [
        f"http://{name}.org/" + "x/" * depth for name, depth in zip("abc", (2, 8, 500))
    ]
    actual = classify_pages(
        spark,
        [
            (prefix + suffix, is_spam)
            for prefix in prefixes
            for suffix, is_spam in suffixes
        ],
    )
    assert [row["verdict"] for row in actual] == (["allow"] * 30 + ["block"] * 30) * 3


def test_templates_match_reference_prefix_tree(spark):
    rng = random.Random(1)
    settings = TemplateSettings(min_labelled=3, min_z=1.5)
    paths = [rng.choices("xyzw", [8, 4, 2, 1], k=rng.randint(0, 5)) for _ in range(400)]
    labels = [rng.random() < 0.1 + 0.8 * ("y" in path[1:4:2]) for path in paths]
    expected = ["site.org"] * len(paths)

    def build_templates(page_ids: list[int], depth: int) -> None:
        page_ids, branches = [
            page_id for page_id in page_ids if len(paths[page_id]) > depth
        ], defaultdict(list)
        spam_rate = sum(labels[page_id] for page_id in page_ids) / max(len(page_ids), 1)
        for segment in {paths[page_id][depth] for page_id in page_ids}:
            group = [
                page_id for page_id in page_ids if paths[page_id][depth] == segment
            ]
            std_error = math.sqrt(
                len(group)
                * spam_rate
                * (1 - spam_rate)
                * (1 - len(group) / len(page_ids))
            )
            deviation = abs(
                sum(labels[page_id] for page_id in group) - len(group) * spam_rate
            )
            is_significant = (
                len(group) >= settings.min_labelled
                and std_error
                and deviation / std_error >= settings.min_z
            )
            branches[segment if is_significant or group == page_ids else "{*}"] += group
        for name, group in branches.items():
            for page_id in group:
                expected[page_id] += f"/{name}"
            build_templates(group, depth + 1)

    build_templates(list(range(len(paths))), 0)
    pages = zip((f"http://site.org/{'/'.join(path)}" for path in paths), labels)
    assert len(set(expected)) > 15
    assert [
        row["template"] for row in classify_pages(spark, pages, (), settings)
    ] == expected


def test_spam_label_uses_only_visible_text(spark):
    pages = [
        "<p>Best CASINO</p>",
        "<p>a | b | c</p>",
        "<script>poker</script><a href=xxx>Betsy</a>",
    ]
    assert evaluate(spark, looks_like_spam, [*pages, "", None]) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_quality_heuristics_flag_spam_without_keywords(spark):
    pages = [
        random_text(1).upper(),
        "0 800 123 call " * 3,
        "buy now " * 40,
        random_text(2, 200_000),
    ]
    labels = evaluate(
        spark, lambda html: looks_like_spam(html, ()), map("<p>{}</p>".format, pages)
    )
    assert labels == [True, True, True, False]


def test_handles_edge_case_rows(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example.org/", True)] * 2 + [(None, "", None)],
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "route", "is_bad"], lit(0))
    )
    actual = records(classify_urls(pages_df, col("spam")), "page_id")
    assert [row["page_id"] for row in actual] == [1, 1, None] and actual[0] == actual[1]
    assert classify_urls(pages_df.limit(0), col("spam")).count() == 0
