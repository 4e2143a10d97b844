"""Test source mixing against hand-computed targets, verifying blocks and documents at the word level."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import assert_same_rows, physical_plan, collect_rows
from wardlight.llm.mixing import Mixer, permute_indices, sample_shard_counts

MIXER = Mixer(
    weights=(3, 1, 2), budget=1.5, max_epochs=2, block_words=7, shard_blocks=10
)

# Sorted by code point, the sources have weights 3, 1, 2, 3 and 1. With a budget of 9,000 words, "B", the empty source
# and then "z" reach their epoch caps, and the other two sources share the remaining 6,000.
SIZES = {
    "B": [30] * 10,
    "a": [2000, *[10] * 50],
    "z": [3] * 400,
    "é": [0],
    None: [50] * 40,
}
TARGETS = {"B": 600, "a": 3000, "z": 2400, "é": 0, None: 3000}


def corpus():
    """Build document rows in which every word is unique and prefixed with its document ID."""
    doc_specs = ((source, size) for source, sizes in SIZES.items() for size in sizes)
    return [
        (
            doc_id,
            (
                " " + "\n".join(f"{doc_id}:{position}" for position in range(size))
                if size
                else None
            ),
            "en",
            source,
        )
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def mixture(spark):
    return MIXER.mix(table(spark, "documents", corpus()))


def test_each_source_meets_target_word_count(mixture):
    usage = collect_rows(mixture.usage())
    assert sorted(row[:2] for row in usage) == [
        (doc_id, len((text or "").split())) for doc_id, text, _, _ in corpus()
    ]
    sampled_by_source = Counter()
    for _, doc_size, source_size, target, num_sampled, source in usage:
        assert (source_size, target) == (
            sum(SIZES[source]),
            pytest.approx(TARGETS[source]),
        )
        assert (
            doc_size * (TARGETS[source] // max(source_size, 1))
            <= num_sampled
            <= 2 * doc_size
        )
        sampled_by_source[source] += num_sampled
    assert sampled_by_source == TARGETS


def test_blocks_are_full_and_shards_mix_sources(mixture):
    blocks = collect_rows(mixture.blocks().orderBy("shard", "slot"))
    sampled_by_doc = Counter(
        int(word.partition(":")[0]) for *_, words in blocks for word in words
    )
    assert sampled_by_doc == Counter(
        dict(collect_rows(mixture.usage(), "doc_id", "taken"))
    )
    assert max(Counter(word for *_, words in blocks for word in words).values()) == 2
    assert (
        max(
            Counter(
                source for _, _, source, _, words in blocks if len(words) != 7
            ).values()
        )
        <= 2
    )

    shard_sizes = Counter(shard for shard, *_ in blocks)
    assert [block[:2] for block in blocks] == [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert set(shard_sizes.values()) <= {8, 9, 10, 11}
    assert len({(shard, source) for shard, _, source, _, _ in blocks}) > 3 * len(
        shard_sizes
    )


def test_documents_and_blocks_contain_same_words(mixture):
    documents_df = mixture.documents()
    assert documents_df.columns == mixture.corpus.columns
    rows = collect_rows(documents_df, "doc_id", "text", "lang", "source")
    block_word_counts = Counter(
        word for (words,) in collect_rows(mixture.blocks(), "words") for word in words
    )
    assert (
        Counter(word for _, text, _, _ in rows for word in text.split())
        == block_word_counts
    )
    assert_same_rows(
        [row for row in rows if row[3] == "B"],
        [row for row in corpus() if row[3] == "B"] * 2,
    )


def test_texts_are_shuffled_once(mixture, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = re.findall(r"\) Exchange\n(.*\n.*)", physical_plan(mixture.documents()))
    assert (
        sum("pieces#" not in shuffle and "buf#" not in shuffle for shuffle in shuffles)
        == 1
    ), "\n".join(shuffles)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, mixture, many_partitions
):
    shuffled_df = table(spark, "documents", reversed(corpus())).repartition(5)
    assert_same_rows(
        collect_rows(MIXER.mix(shuffled_df).pieces.drop("key")),
        collect_rows(mixture.pieces.drop("key")),
    )
    assert set(collect_rows(replace(MIXER, seed=1).mix(shuffled_df).usage())) != set(
        collect_rows(mixture.usage())
    )


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (1, "c", None, "x"),
        (None, "d", None, None),
        (2, "e", None, "unlisted"),
    ]
    mixed = Mixer({"x": 5, None: 1}, budget=10).mix(
        table(spark, "documents", [*rows, (3, "", None, "x")])
    )
    assert_same_rows(
        collect_rows(mixed.usage(), "doc_id", "taken"),
        [(1, 2), (1, 2), (1, 1), (None, 1), (2, 0), (3, 0)],
    )
    assert_same_rows(
        collect_rows(mixed.documents(), "doc_id", "text", "lang", "source"), rows[:4]
    )


def test_empty_input_returns_empty_mixture(spark):
    mixed = MIXER.mix(table(spark, "documents", []))
    assert (
        mixed.usage().isEmpty()
        and mixed.blocks().isEmpty()
        and mixed.documents().isEmpty()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_indices_are_permuted_uniformly(size):
    keys = np.repeat(np.arange(400, dtype=np.uint64) * 1000, size)
    permutations = permute_indices(
        np.tile(np.arange(size), 400), np.full(len(keys), size), keys
    ).reshape(400, size)
    assert (np.sort(permutations) == np.arange(size)).all()
    assert permutations[:, 0].mean() == pytest.approx((size - 1) / 2, rel=0.2)


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    counts = sample_shard_counts(
        np.array([100_000, 300_000, 0]), 1000, np.random.default_rng(0)
    )
    assert counts.sum(axis=0).tolist() == [100_000, 300_000, 0] and set(
        counts.sum(axis=1)
    ) == {400}
    assert counts[:, 0].var() == pytest.approx(400 * 0.25 * 0.75, rel=0.2)
