"""Tests for text metrics, label model fitting and quality classification on synthetic documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_prose, table, with_edge_case_rows
from tests.support import assert_same_rows, physical_plan, collect_rows
from wardlight.llm.quality import BAD, RULES, LabelModel, classify_quality, measure

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "a ", "b ", "A ", "\n", "\r\n", "\t", "\xa0", "😀", "<#>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    # Add enough distinct trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(map(str, range(300_000))))
    rows = with_edge_case_rows(texts, "x y z x y z")
    metrics_df = measure(table(spark, "documents", rows).repartition(2))
    assert_same_rows(
        collect_rows(metrics_df, *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    assert "Python" not in physical_plan(
        metrics_df
    ) and "Generate" not in physical_plan(metrics_df)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    good_acc = np.array([0.95, 0.7, 0.9, 0.6, 0.85])
    bad_acc = np.array([0.8, 0.9, 0.6, 0.55, 0.95])
    is_good = rng.random((40_000, 1)) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good, good_acc, bad_acc)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.on_good == pytest.approx(
        good_acc, abs=0.03
    ) and model.on_bad == pytest.approx(bad_acc, abs=0.03)


def test_rejects_corrupted_text_but_tolerates_one_failed_rule(spark):
    rng = random.Random(1)
    # Transformations that deliberately corrupt clean prose.
    corruptions = [
        lambda text: "!! ".join(text.upper().split()),
        lambda text: " | ".join(text.split()),
        lambda text: "### ".join(text.split()),
    ]
    clean = [random_prose(rng, 8) for _ in range(300)]
    unpunctuated = [random_prose(rng, 8).replace(".", "") for _ in range(20)]
    corrupted = [
        corrupt(random_prose(rng, 8)) for corrupt in corruptions for _ in range(20)
    ]
    rows = with_edge_case_rows([*clean, *unpunctuated, *corrupted], clean[0])
    actual = collect_rows(
        classify_quality(table(spark, "documents", rows)), "doc_id", "good", "votes"
    )
    expected = [
        (doc_id, bool(text and text.strip()) and text not in corrupted)
        for doc_id, text in rows
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        votes[list(RULES).index("sentence_ends")] == BAD
        for n, _, votes in actual
        if n in range(300, 320)
    )


@pytest.mark.parametrize("count", [0, 1, 200])
def test_accepts_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(2)
    documents = table(
        spark, "documents", [(i, random_prose(rng, 1 + i % 20)) for i in range(count)]
    )
    assert collect_rows(classify_quality(documents), "good") == [(True,)] * count
