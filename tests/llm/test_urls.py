"""Tests for URL filtering. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    run_sql_on_tables,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.url_rules import RULES_SCHEMA, MiningConfig
from viewtide.llm.urls import VERDICT_COLUMNS, classify_urls, learn_url_rules
from viewtide.statements import load_statement

LABELLED = "url string, is_bad boolean"
LISTED = "host string, path string, verdict string"


def _make_labelled_urls(seed: int, n: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled bad if the host is 'casino' or the path has both 'free' and 'prizes'.

    Each label is flipped with probability 1/30 to add noise.
    """
    rng, rows = random.Random(seed), []
    for i in range(n):
        host = rng.choice(["news", "shop", "wiki", "blog", "casino"])
        path = rng.sample(["free", "prizes", "software", "nobel", "maps"], 2)
        is_bad = host == "casino" or set(path) == {"free", "prizes"}
        rows.append(
            (
                f"https://{host}.example/{'-'.join(path)}/{seed}x{i}",
                is_bad != (rng.random() < 1 / 30),
            )
        )
    return rows


def _tokens(url: str) -> list[str]:
    host, path = url.removeprefix("https://").split("/", 1)
    return sorted(
        f"{name}:{word}"
        for name, part in [("host", host), ("path", path)]
        for word in re.split(r"\W", part)
    )


def _reference_rules(rows: list[tuple[str, bool]], config: MiningConfig) -> dict:
    counts = Counter()
    for url, is_bad in rows:
        for size in range(1, config.max_rule_tokens + 1):
            counts.update(
                (tokens, "block" if is_bad else "allow")
                for tokens in combinations(_tokens(url), size)
            )
    stats = {
        key: (n, n / (counts[key[0], "block"] + counts[key[0], "allow"]))
        for key, n in counts.items()
    }
    return {
        (tokens, verdict): (n, confidence)
        for (tokens, verdict), (n, confidence) in stats.items()
        if n >= config.min_urls and confidence >= config.min_confidence
        if all(
            stats[subset, verdict][1] < confidence
            for subset in combinations(tokens, len(tokens) - 1)
            if subset
        )
    }


@pytest.fixture(scope="module")
def nothing_listed(spark):
    return table(spark, [], LISTED)


def test_rules_and_verdicts_match_brute_force_and_generalise(
    spark, nothing_listed, without_broadcasts
):
    rows = _make_labelled_urls(1, 900)
    holdout = _make_labelled_urls(2, 300)
    rules_df = learn_url_rules(
        table(
            spark,
            rows + [rows[0]] * 500 + [(None, True), ("https://x/y", None)],
            LABELLED,
        )
    )
    expected = _reference_rules(rows, MiningConfig())
    assert {
        (tuple(r.antecedent), r.verdict): (r.support, r.confidence)
        for r in rules_df.collect()
    } == expected
    assert (("path:free", "path:prizes"), "block") in expected and (
        ("path:free",),
        "block",
    ) not in expected

    classified = classify_urls(
        table(spark, holdout, LABELLED), nothing_listed, rules_df
    ).collect()
    for row in classified:
        matches = [
            (c, verdict)
            for (tokens, verdict), (_, c) in expected.items()
            if {*tokens} <= {*_tokens(row.url)}
        ]
        assert (row.confidence, row.verdict) == max(matches, default=(None, "allow"))
    assert sum(
        (row.verdict == "block") == row.is_bad for row in classified
    ) > 0.93 * len(holdout)


def test_rule_mining_scales_to_long_urls_with_shared_tokens(spark):
    query_string = "&".join(f"key{n}" for n in range(60))
    rows = [
        (f"http://{'ab'[n % 2]}.example/{n}?{query_string}", n % 2 == 0)
        for n in range(100)
    ]
    rules = values(
        learn_url_rules(table(spark, rows, LABELLED)), "antecedent", "verdict"
    )
    assert rules == [(["host:a"], "block"), (["host:b"], "allow")]


def test_rule_mining_finds_all_rules_in_long_urls(spark):
    # Half of the URLs have up to 20 weakly predictive tokens. 'red' and 'left' are only predictive in combination.
    rng, rows = random.Random(3), []
    for i in range(400):
        colour = ["red", "blue"][i % 2]
        side = ["left", "right"][i // 2 % 2]
        is_bad = (colour == "red") == (side == "left")
        weak_tokens = [
            f"w{n}" for n in range(20) if rng.random() < (0.9 if is_bad else 0.8)
        ]
        path = (
            [colour, side, *weak_tokens]
            if i < 200
            else ["short", "spam" if is_bad else "ham"]
        )
        # This pair only reaches minimum support when short and long URLs are counted together.
        path += (
            ["thin", "ice"]
            if is_bad and 188 <= i < 212
            else [rng.choice(["thin", "ice"])]
        )
        rows.append((f"https://site.example/{'-'.join(path)}/{i}", is_bad))
    expected = _reference_rules(rows, MiningConfig())
    assert {
        (("path:left", "path:red"), "block"),
        (("path:ice", "path:thin"), "block"),
    } <= set(expected)
    rules = learn_url_rules(table(spark, rows, LABELLED)).collect()
    assert {
        (tuple(r.antecedent), r.verdict): (r.support, r.confidence) for r in rules
    } == expected
    assert len(rules) == len(expected)


def test_listed_rules_and_url_edge_cases(spark):
    listed = [
        ("A.example", "/x", "block"),
        ("b.a.example", "/x", "allow"),
        ("c.example", None, "block"),
    ]
    listed += [("c.example", "", "allow"), (None, "/", "block"), ("example", "/", None)]
    rules_df = table(
        spark,
        [("path:x", ["path:x"], verdict, 10, 0.9) for verdict in ("allow", "block")],
        RULES_SCHEMA,
    )
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.example/x": ("", "", None, "allow"),
        "HTTP://É.A.Example/xY?q=/z#w": ("É.a.example", "/xY", "a.example/x", "block"),
        "http://b.a.example/x": ("b.a.example", "/x", "b.a.example/x", "allow"),
        "http://ba.example/xy": ("ba.example", "/xy", None, "allow"),
        "http://d.example/x/ftp://a.example": (
            "d.example",
            "/x/ftp://a.example",
            None,
            "block",
        ),
        "://c.example#/x": ("c.example", "", "c.example", "block"),
        "x://"
        + "a." * 50_000
        + "example/x\n": ("a." * 50_000 + "example", "/x\n", "a.example/x", "block"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(url,) for url in 2 * list(cases)], "url string")
    )
    classified = classify_urls(
        pages_df, table(spark, listed, LISTED), rules_df
    ).collect()
    assert Counter(
        (r.url, (r.host, r.path, r.rule, r.verdict)) for r in classified
    ) == Counter(2 * list(cases.items()))
    assert {
        classified[0][name] for name in set(CONFLICTING_COLUMNS) - set(VERDICT_COLUMNS)
    } == {"extra"}


def test_sample_verdicts_match_sql(spark, sample_dir):
    listed_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    verdicts_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", listed_verdict
    )
    pages_df = queries.read_table(spark, sample_dir, "pages")
    assert_same_table(
        verdicts_df.toArrow(),
        run_sql_on_tables(load_statement("listed_url_verdicts"), pages=pages_df),
    )


def test_empty_tables(spark, nothing_listed):
    empty_df = table(spark, [], LABELLED)
    assert (
        classify_urls(empty_df, nothing_listed, learn_url_rules(empty_df)).collect()
        == []
    )
    assert (
        learn_url_rules(
            table(spark, [(f"no address {n}", True) for n in range(20)], LABELLED)
        ).collect()
        == []
    )
