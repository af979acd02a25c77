"""Test URL classification and rule mining. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from dayloom.llm.queries import URL_RULES
from dayloom.llm.url_filter import classify_urls, create_listed_rules, mine_rules
from tests.helpers import assert_same_rows
from tests.llm.corpus import table

LONG_PATH = "/" + "/".join(map("".join, itertools.product("abcdefgh", repeat=4)))
CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "x://a.WWW.Example.com/en/?x#y",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/es/a\nb#/c", "net", "/es/a\nb", "net/es/", "block"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    (
        "http://a.org/go/http://b.net/fr/",
        "a.org",
        "/go/http://b.net/fr/",
        None,
        "allow",
    ),
    ("http://bets.org/win", "bets.org", "/win", None, "block"),
    (f"http://bets.org{LONG_PATH}/win", "bets.org", f"{LONG_PATH}/win", None, "block"),
    ("http://bets.com/win", "bets.com", "/win", "com/", "allow"),
    ("http://bets.org/news", "bets.org", "/news", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    rows = [(i // 2 or None, url) for i, url in enumerate(urls)]
    return table(spark, rows, "page_id int, url string")


@pytest.fixture(scope="module")
def mined(spark):
    rng = random.Random(0)
    examples = [(None, True), ("http://pills.org/", None)]
    for i in range(600):
        host = rng.choice(["bets", "pills", "town", "club"])
        topic = rng.choice(["win", "news"])
        url = f"http://{rng.choice('mw')}.{host}.org/{topic}/{i}"
        examples.append((url, host == "pills" or (host, topic) == ("bets", "win")))
    examples += [("http://rare.org/", True)] * 4 + [
        (f"http://pills.org{LONG_PATH}", True)
    ]
    return mine_rules(table(spark, examples, "url string, blocked boolean"))


def test_mining_finds_minimal_high_confidence_itemsets(mined):
    expected = [(["host:pills"], 1.0), (["host:bets", "path:win"], 1.0)]
    assert_same_rows(mined.select("tokens", "confidence"), expected)


def test_mining_matches_brute_force(spark):
    rng = random.Random(1)
    words = LONG_PATH.split("/")[1:17]
    examples = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(400):
        path = sorted(rng.sample(words, rng.randint(1, 14)))
        is_blocked = set(words[-3:]) <= set(path) or rng.random() < 0.2
        examples.append(("x:///" + "/".join(path), is_blocked))
        for size in range(1, 5):
            itemsets = list(
                map(
                    frozenset, itertools.combinations([f"path:{w}" for w in path], size)
                )
            )
            total_counts.update(itemsets)
            blocked_counts.update(itemsets * is_blocked)
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 5 and n / total_counts[itemset] >= 0.9
    ]
    expected = [
        (sorted(itemset), blocked_counts[itemset])
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    ]
    assert [f"path:{word}" for word in words[-3:]] in [tokens for tokens, _ in expected]
    rules_df = mine_rules(table(spark, examples, "url string, blocked boolean"))
    assert_same_rows(rules_df.select("tokens", "support"), expected)


def test_mining_finds_rule_at_end_of_long_duplicate_urls(spark):
    suffix_labels = {"free/spins": True, "free/maps": False, "wheel/spins": False}
    examples = [
        (f"http://a.org{LONG_PATH}/{suffix}", is_blocked)
        for suffix, is_blocked in suffix_labels.items()
    ]
    rules_df = mine_rules(table(spark, examples * 6, "url string, blocked boolean"))
    assert_same_rows(rules_df, [(["path:free", "path:spins"], 6, 1.0)])


def test_uses_longest_listed_match_and_falls_back_to_mined_rules(spark, mined):
    cases = CASES + CASES[:1]
    pages_df = pages(spark, [case[0] for case in cases])
    classified_df = classify_urls(
        pages_df, create_listed_rules(spark, URL_RULES), mined
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_block_rule_takes_precedence_on_tie(spark):
    listed_rules = create_listed_rules(
        spark, [("allow", "b.org", "/"), ("block", "ORG", "/ab")]
    )
    classified_df = classify_urls(pages(spark, ["http://b.org/abc"]), listed_rules)
    assert_same_rows(classified_df.select("rule", "verdict"), [("org/ab", "block")])


def test_empty_input_returns_no_rules_or_verdicts(spark):
    rules_df = mine_rules(table(spark, [], "url string, blocked boolean"))
    assert rules_df.collect() == []
    assert (
        classify_urls(
            pages(spark, []), create_listed_rules(spark, []), rules_df
        ).collect()
        == []
    )
