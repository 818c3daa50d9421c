"""Listed rules resolve by longest match, and mined rules match a brute-force search.

All URLs here are fictitious.
"""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from gaugeline.llm import jobs, jobs_sql
from gaugeline.llm.urls import classify_urls, mine_block_rules
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_sql_columns,
    generate_words,
    table,
    with_extra_columns,
)


def make_labelled_urls(spark, rows):
    return table(spark, rows, "url string, blocked boolean")


def pages(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


@pytest.fixture
def listed(spark):
    tied_rules = [
        ("a.org", "/", "allow"),
        ("org", "/ab", "block"),
        ("B.org", None, "block"),
    ]
    rules = [*jobs.URL_RULES, *tied_rules, ("b.org", "", "allow"), (None, "/", "block")]
    return table(spark, rules, "host string, path string, verdict string")


def test_longest_matching_listed_rule_takes_precedence(spark, listed):
    long_host = "x." * 20_000 + "net"
    cases = [
        (
            "x://WWW.Example.com/en/A?b",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=x://a.net/es/", "example.com", "", None, "allow"),
        ("://É.net/fr/\n#/", "É.net", "/fr/\n", "net/fr/", "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("http://a.org/ab", "a.org", "/ab", "a.org/", "allow"),
        ("http://b.org", "b.org", "", "b.org", "block"),
        *((url, "", "", None, "allow") for url in ["a.net/es/", "", None, None]),
    ]
    urls_df = with_extra_columns(
        pages(spark, [case[0] for case in cases]), "host", "rule", "tokens"
    )
    assert_rows(
        classify_urls(urls_df, listed).select("url", "host", "path", "rule", "verdict"),
        cases,
    )


def test_handles_skewed_domain_with_many_rules_and_urls(spark):
    rules_df = spark.range(200_000).selectExpr(
        "'videos.example' host",
        "'/v/' || id path",
        "if(id % 2 = 0, 'block', 'allow') verdict",
    )
    urls_df = spark.range(190_000, 210_000).selectExpr(
        "id", "'http://m.videos.example/v/' || id url"
    )
    longest_matches = {
        n: n if n < 200_000 else n // 10 for n in range(190_000, 210_000)
    }
    expected = [
        (n, f"videos.example/v/{m}", ("block", "allow")[m % 2])
        for n, m in longest_matches.items()
    ]
    assert_rows(
        classify_urls(urls_df, rules_df).select("id", "rule", "verdict"), expected
    )


def test_mines_token_pair_from_site_with_long_urls(spark):
    url_template = "x://www.big.portal.example/en/view/{}/{}?ref=feed"
    paths = ["free-bets", "free", "bets"]
    rows = [
        (url_template.format(path, n), path == "free-bets")
        for path in paths
        for n in range(20)
    ]
    rows += [
        (f"x://other/{word}/{n}", False)
        for word in ("free", "bets")
        for n in range(100)
    ]
    mined_df = mine_block_rules(make_labelled_urls(spark, rows)).select(
        "pattern", "support", "confidence"
    )
    assert_rows(mined_df, [(["path:bets", "path:free"], 20, 1.0)])


def test_rules_mined_from_long_urls_match_brute_force_search(spark):
    rng = random.Random(0)
    site_words = generate_words(0, 11)
    words = ["bets", "cheap", "free", "pills"]
    baskets = [
        {*rng.sample(site_words, 10), *rng.sample(words, 2 + n % 2)} for n in range(150)
    ]
    baskets += [{word} for word in words] * 40
    spam_patterns = {"free", "bets"}, {"cheap", "free", "pills"}
    rows = [
        (tokens, any(s <= tokens for s in spam_patterns) != (rng.random() < 0.02))
        for tokens in baskets
    ]

    def meets_thresholds(labels):
        return sum(labels) >= max(10, 0.9 * len(labels))

    strong_rules = []
    for pattern in (
        set(c) for size in range(1, 14) for c in combinations(site_words + words, size)
    ):
        if not any(pattern.issuperset(other) for *_, other in strong_rules):
            if meets_thresholds(
                labels := [blocked for tokens, blocked in rows if pattern <= tokens]
            ):
                strong_rules.append(
                    (sum(labels) / len(labels), sum(labels), sorted(pattern))
                )
    best_rules = [
        max((r for r in strong_rules if tokens.issuperset(r[2])), default=None)
        for tokens, _ in rows
    ]
    covering_rules = [
        r
        for r in strong_rules
        if meets_thresholds([row[1] for row, b in zip(rows, best_rules) if b == r])
    ]
    assert all(sorted(s) in [r[2] for r in covering_rules] for s in spam_patterns)

    urls = [
        (f"x:///{'-'.join(tokens)}/{n}", blocked)
        for n, (tokens, blocked) in enumerate(rows)
    ]
    mined_df = mine_block_rules(make_labelled_urls(spark, urls)).select(
        "confidence", "support", "pattern"
    )
    assert_rows(
        mined_df,
        [
            (*metrics, [f"path:{w}" for w in tokens])
            for *metrics, tokens in covering_rules
        ],
    )


def test_mines_all_minimal_strong_rules(spark, listed):
    rng = random.Random(0)
    words = "free bets news cheap pills tickets casino".split()
    baskets = []
    for _ in range(400):
        tokens = set(rng.sample(words, 3))
        is_spam = (
            "casino" in tokens
            or {"free", "bets"} <= tokens
            or {"cheap", "pills"} <= tokens
        )
        baskets.append((tokens, is_spam != (rng.random() < 0.02)))
    strong_rules = {}
    for pattern in (set(c) for size in (1, 2, 3) for c in combinations(words, size)):
        labels = [blocked for tokens, blocked in baskets if pattern <= tokens]
        is_minimal = not any(other < pattern for other in strong_rules)
        if is_minimal and sum(labels) >= max(10, 0.9 * len(labels)):
            strong_rules[frozenset(pattern)] = sum(labels), sum(labels) / len(labels)

    rows = [
        (f"x:///{'-'.join(tokens)}/{n}", blocked)
        for n, (tokens, blocked) in enumerate(baskets)
    ]
    rows += [*rows[:50], (None, True), ("x:///news", None)]
    mined_df = mine_block_rules(make_labelled_urls(spark, rows))
    expected = [
        (sorted(f"path:{word}" for word in tokens), *metrics)
        for tokens, metrics in strong_rules.items()
    ]
    assert len(expected) == 3
    assert_rows(mined_df.select("pattern", "support", "confidence"), expected)

    cases = [
        ("http://new.io/BETS/4/free", "path:bets & path:free", "block"),
        ("http://bets.io/free", None, "allow"),
        ("http://listed.com/casino", "path:casino", "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), listed, mined_df
    )
    assert_rows(classified_df.select("url", "mined_rule", "verdict"), cases)


def test_long_frequent_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(generate_words(0, 200))
    rows = [(f"x:///{path}/{n}", True) for n in range(20)] + [("x:///fine", False)]
    assert_rows(
        mine_block_rules(make_labelled_urls(spark, rows)).select("support"), [(20,)]
    )


def test_spuriously_correlated_token_produces_no_rule(spark):
    rows = [(f"x://blog.casino/{n}", True) for n in range(50)]
    rows += [(f"x://blog.recipes/{n}", False) for n in range(3)]
    rows += [(f"x://recipes/{n}", False) for n in range(50)]
    assert_rows(
        mine_block_rules(make_labelled_urls(spark, rows)).select("pattern"),
        [(["host:casino"],)],
    )


def test_empty_tables(spark, listed):
    mined_df = mine_block_rules(make_labelled_urls(spark, []))
    assert (
        mined_df.isEmpty()
        and classify_urls(pages(spark, []), listed.limit(0), mined_df).isEmpty()
    )


def test_job_matches_reference_sql_for_listed_rules(spark, medium_dir):
    classified_df = jobs.url_verdicts(spark, medium_dir)
    assert classified_df.filter("verdict IS NULL").isEmpty()
    listed_verdicts_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_matches_sql_columns(
        listed_verdicts_df, jobs_sql.LISTED_URL_VERDICTS, medium_dir
    )
