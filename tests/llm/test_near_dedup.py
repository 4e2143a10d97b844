"""Test near-duplicate grouping against brute force on chains, large clusters and pairs at the similarity threshold."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, with_edge_case_rows, random_words
from tests.support import assert_same_rows, collect_rows
from wardlight.llm import near_dedup
from wardlight.llm.components import star_components
from wardlight.llm.minhash import MinHash
from wardlight.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from wardlight.scratch import Scratch


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        if len(roots := set(map(find_root, edge))) == 2:
            parents[max(roots)] = min(roots)
    return {node: find_root(node) for node in parents}


def reference_duplicate_groups(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if shingle_set and doc_id is not None
        ],
        2,
    )
    groups = reference_components(
        (a, b) for (a, x), (b, y) in pairs if 7 * len(x & y) >= 3 * (len(x) + len(y))
    )
    return [
        (doc_id, len(shingle_set), groups.get(doc_id, doc_id), doc_id not in groups)
        for doc_id, shingle_set in doc_shingles
    ]


def replace_random_words(rng, words, count):
    positions = rng.sample(range(len(words)), count)
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    chain_words = random_words(rng, 300)
    template = random_words(rng, 120)
    passage = random_words(rng, 100)
    long_doc = random_words(rng, 3000)
    chain = [chain_words[start : start + 100] for start in range(0, 200, 12)]
    borderline_docs = [
        replace_random_words(rng, template, rng.randint(1, 4)) for _ in range(120)
    ]
    shared_passage_docs = [
        passage + random_words(rng, rng.randint(12, 60)) for _ in range(120)
    ]
    # Sketches cannot distinguish these long texts, so most candidate pairs fail verification on the full shingle sets.
    long_borderline_docs = [
        replace_random_words(rng, long_doc, rng.randint(40, 60)) for _ in range(40)
    ]
    threshold_docs = [
        words[:end]
        for words in (random_words(rng, 84) for _ in range(30))
        for end in (84, rng.choice([63, 64]))
    ]
    texts = [
        *chain,
        *borderline_docs,
        *shared_passage_docs,
        *long_borderline_docs,
        *threshold_docs,
        *chain[:3] * 9,
    ]
    texts = [
        *map(" ".join, texts),
        "a b",
        " A\tB\n",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
    ]
    rows = with_edge_case_rows(rng.sample(texts, len(texts)), "a b") + [
        (-7, "a b c"),
        (-7, "é"),
    ]
    groups_df = find_near_duplicate_groups(
        table(spark, "documents", rows), block_rows=8
    )
    assert_same_rows(collect_rows(groups_df), reference_duplicate_groups(rows))


def test_id_with_multiple_texts_does_not_exhaust_candidates_for_other_ids(spark):
    # All rows share one bucket, and the texts are too long for their sketches to rule out ID 1 matching ID 2 or 3.
    rng = random.Random(4)
    minhash = MinHash(bands=1, band_rows=1)
    passage = random_words(rng, 6000)
    first_tail = random_words(rng, 1100)
    second_tail = random_words(rng, 1200)
    rows = [(1, " ".join([*passage, *first_tail, suffix])) for suffix in "abcd"]
    rows += [
        (doc_id, " ".join([*passage, *second_tail, str(doc_id)])) for doc_id in (2, 3)
    ]
    assert (
        len(
            minhash.sketches(pa.array([text for _, text in rows]))["buckets"]
            .flatten()
            .unique()
        )
        == 1
    )
    groups_df = find_near_duplicate_groups(table(spark, "documents", rows), minhash)
    assert_same_rows(
        collect_rows(groups_df, "doc_id", "component_id"),
        [(1, 1)] * 4 + [(2, 2), (3, 2)],
    )


def test_large_clusters_scale_linearly(spark, monkeypatch):
    rng, size = random.Random(1), 1500
    template = random_words(rng, 200)
    passage = random_words(rng, 100)
    near_duplicates = [replace_random_words(rng, template, 1) for _ in range(size)]
    shared_passage_docs = [passage + random_words(rng, 25) for _ in range(size)]
    tile_row_counts = []
    original_proposed = near_dedup._NearDuplicateSearch._proposed
    monkeypatch.setattr(
        near_dedup._NearDuplicateSearch,
        "_proposed",
        lambda self, tiled_df, *args: tile_row_counts.append(tiled_df.count())
        or original_proposed(self, tiled_df, *args),
    )
    documents_df = table(
        spark,
        "documents",
        enumerate(map(" ".join, near_duplicates + shared_passage_docs)),
    )
    groups = collect_rows(
        find_near_duplicate_groups(documents_df, block_rows=16).orderBy("doc_id"),
        "component_id",
    )
    assert groups == [(0,)] * size + [(doc_id,) for doc_id in range(size, 2 * size)]
    assert sum(tile_row_counts) < 2 * size * MinHash().bands


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (2, "other"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, ""),
        (6, ""),
    ]
    documents_df = table(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), set(rows[1:]))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, "documents", [])).isEmpty()


def test_star_components_match_union_find(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)
    path = rng.sample(range(-60, 0), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] * 2
    with Scratch(spark) as scratch:
        components_df = star_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), scratch
        )
        assert sorted(collect_rows(components_df)) == sorted(
            reference_components(edges).items()
        )


def test_minhash_agreements_have_binomial_mean_and_variance():
    rng, minhash = random.Random(3), MinHash()
    texts = [
        " ".join(words[:end])
        for words in (random_words(rng, 84) for _ in range(2000))
        for end in (84, 64)
    ]
    signatures = np.array(
        [
            minhash.minima(shingle_set)
            for shingle_set in minhash.shingle_sets(pa.array(texts))
        ]
    )
    agreements = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreements.mean() == pytest.approx(128 * 0.75, abs=0.5)
    assert agreements.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert 65 < minhash.min_agreements <= agreements.min()
