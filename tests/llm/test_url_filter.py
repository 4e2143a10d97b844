"""Test URL rules on hand-written cases, and character n-gram models against a Python reference and unseen URLs."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from tests.llm.support import table, random_words
from tests.support import assert_same_rows, collect_rows
from wardlight.llm.queries import URL_RULES
from wardlight.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    classify_urls,
)

LONG_PATH = "/en/" + "x" * 300_000
CASES = {
    "https://a.com/x?y#z": ("a.com", "/x", "com/", ALLOW),
    "http://com/": ("com", "/", "com/", ALLOW),
    "http://M.Example.COM/en/1": ("m.example.com", "/en/1", "example.com/en/", BLOCK),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", BLOCK),
    f"http://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/en/",
        BLOCK,
    ),
    "http://a.com?/": ("a.com", "", None, None),
    "http://a.net/es": ("a.net", "/es", None, None),
    "http://a.com:80/": ("a.com:80", "/", None, None),
    "a.com/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def random_url(rng, rejected, tld):
    name, page = random_words(rng, 2)
    return (
        f"http://{name}-bet{rng.randrange(99)}.{tld}/win?{page}"
        if rejected
        else f"http://{name}.{tld}/{page}"
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = table(spark, "pages", [*enumerate(CASES), *[(None, "http://com/")] * 2])
    expected = [(i, *case) for i, case in enumerate(CASES.values())] + [
        (None, *CASES["http://com/"])
    ] * 2
    assert_same_rows(collect_rows(apply_rules(pages, URL_RULES).drop("url")), expected)

    classified = collect_rows(
        classify_urls(pages, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert {verdict for *_, verdict in classified} == {ALLOW, BLOCK}
    assert_same_rows([(*row[:4], row[3] and row[4]) for row in classified], expected)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(BLOCK, "org", "/ab"), Rule(ALLOW, "a.org", "/")]
    assert collect_rows(
        apply_rules(table(spark, "pages", [(1, "http://a.org/ab")]), rules), "verdict"
    ) == [(BLOCK,)]


def test_model_classifies_urls_without_matching_rule(spark):
    rng = random.Random(0)
    urls = [
        random_url(rng, i % 2, ["com", "net", "org", "org"][i % 4]) for i in range(2000)
    ]
    classified_df = classify_urls(
        table(spark, "pages", enumerate(urls)), [Rule(ALLOW, "com"), Rule(BLOCK, "net")]
    )
    unmatched = collect_rows(classified_df.filter("rule IS NULL"), "page_id", "verdict")
    assert len(unmatched) == 1000
    assert (
        sum((verdict == BLOCK) == page_id % 2 for page_id, verdict in unmatched) >= 980
    )


@pytest.mark.parametrize("broadcast_entries", [10**6, 1], ids=["broadcast", "joined"])
def test_log_ratios_match_python_reference(spark, broadcast_entries):
    rng, order = random.Random(1), 3
    rows = [(random_url(rng, i % 2, "org"), i % 2 == 1) for i in range(200)]
    examples = spark.createDataFrame(rows, "url string, rejected boolean")

    def ngrams(url):
        symbols = [None] * order + [*url.encode(), None]
        return [
            tuple(symbols[start : start + order + 1])
            for start in range(len(symbols) - order)
        ]

    next_symbol_counts = defaultdict(Counter)
    for url, rejected in collect_rows(examples.filter("pmod(xxhash64(url), 5) != 0")):
        for ngram in ngrams(url):
            for start in range(order + 1):
                next_symbol_counts[rejected, ngram[start:-1]][ngram[-1]] += 1

    def prob(rejected, ngram):
        if not ngram:
            return 1 / 257
        counts = next_symbol_counts[rejected, ngram[:-1]]
        discounted = {
            symbol: count / (counts.total() + len(counts))
            for symbol, count in counts.items()
            if count >= 2
        }
        return discounted.get(ngram[-1], 0) + (1 - sum(discounted.values())) * prob(
            rejected, ngram[1:]
        )

    urls = ["", "ftp://ünseen", *(random_url(rng, i % 2, "org") for i in range(10))]
    expected = [
        sum(log(prob(True, g) / prob(False, g)) for g in ngrams(url)) / len(ngrams(url))
        for url in urls
    ]
    model = UrlModel.fit(examples, order, broadcast_entries=broadcast_entries)
    scores = sorted(
        collect_rows(
            model.score(table(spark, "pages", enumerate(urls))), "page_id", "log_ratio"
        )
    )
    assert [ratio for _, ratio in scores] == pytest.approx(expected)


def test_large_model_and_lookup_keys_are_not_broadcast(spark):
    rng = random.Random(2)
    rows = [(random_url(rng, i % 2, "org"), i % 2 == 1) for i in range(200)]
    examples = spark.createDataFrame(rows, "url string, rejected boolean")
    scored_df = UrlModel.fit(examples, broadcast_entries=1).score(examples)
    assert len(scored_df.collect()) == len(rows)
    assert (
        "BroadcastExchange"
        not in scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_allows_all_urls_without_training_examples(spark):
    assert classify_urls(table(spark, "pages", []), URL_RULES).isEmpty()
    assert collect_rows(
        classify_urls(table(spark, "pages", [(1, "http://a.org/")]), []), "verdict"
    ) == [(ALLOW,)]
