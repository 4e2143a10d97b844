"""Tests for the toxicity models on held-out text. The insults are nonsense words invented for these tests."""

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, with_edge_case_rows, random_words
from tests.support import assert_same_rows, collect_rows
from wardlight.llm import toxicity
from wardlight.llm.scoring import Calibration, ScoreHistogram
from wardlight.llm.toxicity import ToxicityModel, hash_word_pieces
from wardlight.scratch import get_checkpoint_dir

DUPLICATED_TEXT = "a unique rant about quokkas and xylophones"


def text(rng, toxic, endings=("", "er", "ish")):
    """Generate a random text. Toxic texts contain an insult stem or a bigram that is toxic only in that word order."""
    words = random_words(rng, 40, 2)
    insult = rng.choice([f"Zorgl{rng.choice(endings)}!", "wet sock"])
    for phrase in [insult, insult] if toxic else ["sock", "sock wet"]:
        words.insert(
            rng.randrange(len(words)), f"{phrase} {rng.choice(words).split()[-1]}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [text(rng, i % 5 == 0) for i in range(1500)] + [
        f"{DUPLICATED_TEXT} zorgl"
    ] * 50
    labels = [(i, None, int(i % 5 == 0 or i >= 1500)) for i in range(len(texts))]
    edge_case_labels = [
        (None, 1, 1),
        (1, 1, None),
        (0, 1, 0),
        (-1, 1, 0),
        (-5, 1, 0),
        (10**9, 1, 1),
        *labels[:9],
    ]
    documents = table(spark, "documents", with_edge_case_rows(texts, "the end"))
    return ToxicityModel.fit(
        documents, table(spark, "labels", labels + edge_case_labels)
    )


def test_detects_unseen_inflections_and_phrases(spark, model):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 2, endings=("ingly", "ötz"))) for i in range(400)]
    scores = collect_rows(
        model.score(table(spark, "documents", rows)), "doc_id", "score"
    )
    assert sum((score >= 0.3) == doc_id % 2 for doc_id, score in scores) >= 392


def test_duplicated_toxic_text_does_not_bias_neutral_words(model):
    assert model.models.whole.log_ratios(pa.array([DUPLICATED_TEXT]))[0] < 0


def fit_model(spark, examples):
    labels = [(i, None, int(toxic)) for i, (_, toxic) in enumerate(examples)]
    documents = table(spark, "documents", enumerate(doc for doc, _ in examples))
    return ToxicityModel.fit(documents, table(spark, "labels", labels))


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact copies", "near copies"])
def test_recall_is_robust_to_duplicate_training_rows(spark, ending):
    rng = random.Random(3)

    def make_text(toxic):
        return " ".join(
            [
                *random_words(rng, 20, 2),
                f"zo{rng.randrange(15)}" if toxic else "",
                *random_words(rng, 20, 2),
            ]
        )

    examples = [(make_text(i % 5 == 0), i % 5 == 0) for i in range(1500)]
    toxic_text = " ".join([*random_words(rng, 400, 2), "zorgl"])
    fitted = fit_model(
        spark, examples + [(toxic_text + ending.format(i), True) for i in range(750)]
    )
    holdout_df = table(spark, "documents", [(i, make_text(i % 2)) for i in range(400)])
    flagged = [
        doc_id % 2
        for doc_id, score in collect_rows(fitted.score(holdout_df), "doc_id", "score")
        if score >= 0.3
    ]
    assert flagged.count(1) >= 196 and flagged.count(0) <= 4


def test_duplicates_do_not_affect_models_or_calibration(spark):
    rng = random.Random(4)
    examples = [(text(rng, i % 5 == 0), i % 5 == 0) for i in range(300)] + [
        ("ba zorgl de", False)
    ]
    holdout_df = table(spark, "documents", [(i, text(rng, i % 2)) for i in range(20)])
    expected, actual = (
        fit_model(spark, examples + examples[-1:] * copies).score(holdout_df)
        for copies in (0, 150)
    )
    assert np.array(sorted(collect_rows(actual))) == pytest.approx(
        np.array(sorted(collect_rows(expected)))
    )


def test_log_ratio_of_rare_words_increases_with_context_count(spark):
    toxic = [
        (f"w{context} z{n_contexts}", True)
        for n_contexts in range(1, 7)
        for context in range(n_contexts)
    ]
    fitted = fit_model(
        spark, toxic + [(f"w{n % 10} v{n} u{n}", False) for n in range(40)]
    )
    ratios = fitted.models.whole.log_ratios(
        pa.array([f"z{n_contexts}" for n_contexts in range(7)])
    )
    assert (np.diff(ratios) > 0).all()


def test_conditional_probabilities_sum_to_one(model):
    pieces = np.append(
        model.models.whole.shared.keys, hash_word_pieces(pa.array(["other"]))[0]
    )
    for previous in hash_word_pieces(pa.array(["wet zorgl unseen"]))[0]:
        probabilities = model.models.whole.probabilities(
            np.full(len(pieces), previous), pieces
        )
        assert (probabilities > 0).all() and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_word_piece_probabilities_use_continuation_counts(spark):
    # "zorgl" occurs 30 times, after 10 distinct words, in toxic texts with 20 distinct word-piece bigrams.
    texts = [f"w{i} zorgl" for i in range(10)] * 3 + [
        f"w{n % 10} v{n} u{n}" for n in range(200)
    ]
    labels = [(i, None, int("zorgl" in text)) for i, text in enumerate(texts)]
    fitted = ToxicityModel.fit(
        table(spark, "documents", enumerate(texts)), table(spark, "labels", labels)
    )
    piece_probs = fitted.models.whole.piece_shares
    insult_hash = hash_word_pieces(pa.array(["zorgl"]))[0]
    assert piece_probs(insult_hash).tolist() == [[0, (10 - 0.75) / 20]]
    # Each of the other 410 word pieces has one context and retains less than 1% of its discounted count.
    retained = (
        piece_probs.values[piece_probs.keys != insult_hash] * (410, 20) / (1 - 0.75)
    )
    assert (
        len(retained) == 410
        and (retained.sum(axis=1) > 0).all()
        and retained.max() < 0.01
    )


def test_bigram_probability_uses_all_contexts(spark):
    # Both words are equally common in each class. Only their order marks a text as non-toxic; 32 contexts is too few.
    non_toxic = [(f"w{i} dry towel", False) for i in range(700)]
    fitted = fit_model(
        spark, non_toxic + [(f"w{i} towel dry v{i}", True) for i in range(100)]
    )
    dry, towel = hash_word_pieces(pa.array(["dry towel"]))[0][:, None]
    non_toxic_prob, toxic_prob = fitted.models.whole.probabilities(dry, towel)[0]
    # "towel" follows "dry" 700 times out of 800, and ends 100 of the 301 distinct bigrams used for toxic backoff.
    assert non_toxic_prob > 700 / 800 and toxic_prob < 100 / 301


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    rows = with_edge_case_rows(["?!", "ba de"], "zorgl " * 9000)
    documents = table(spark, "documents", rows)
    scores = collect_rows(model.score(documents), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (0, -1, -2, -3)] == [0] * 4
    assert_same_rows(
        [(n, score >= 0.3) for n, score in scores],
        [(n, "zorgl" in (text or "")) for n, text in rows],
    )
    filtered_df = model.drop_toxic(documents, 0.3)
    assert filtered_df.columns == documents.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id", "text"),
        [row for row in rows if "zorgl" not in (row[1] or "")],
    )


@pytest.mark.parametrize("labels", [[], [(1, 1, 1)]], ids=["no labels", "one class"])
def test_scores_are_zero_when_a_class_is_missing(spark, labels):
    documents = table(spark, "documents", [(1, "zorgl")])
    untrained = ToxicityModel.fit(documents, table(spark, "labels", labels))
    assert collect_rows(untrained.score(documents), "score") == [(0,)]
    assert untrained.score(documents.limit(0)).isEmpty()


def test_join_scoring_matches_broadcast_scoring(
    spark, model, many_partitions, settings
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    join_model = replace(model, models=replace(model.models, broadcast_entries=1))
    assert join_model.models.whole is None

    rng = random.Random(2)
    documents = table(
        spark,
        "documents",
        with_edge_case_rows([text(rng, i % 2) for i in range(60)], "zorgl"),
    )
    assert_same_rows(
        collect_rows(join_model.score(documents)), collect_rows(model.score(documents))
    )
    assert_same_rows(
        *(
            collect_rows(m.drop_toxic(documents, 0.3), "doc_id", "text")
            for m in (join_model, model)
        )
    )
    assert join_model.score(documents.limit(0)).isEmpty()


def test_partial_broadcast_matches_scores_without_writing_texts_to_disk(spark, model):
    def list_scratch_files():
        shuffle_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        directories = map(
            Path, [urlparse(get_checkpoint_dir(spark)).path, *shuffle_dirs]
        )
        return {
            path
            for directory in directories
            for path in directory.rglob("*")
            if path.is_file()
        }

    rng = random.Random(5)
    rows = with_edge_case_rows(
        [" ".join([text(rng, i % 2), *random_words(rng, 2000)]) for i in range(300)],
        "zorgl",
    )
    documents = table(spark, "documents", rows)
    join_model = replace(model, models=replace(model.models, broadcast_entries=500))
    assert join_model.score(documents.limit(0)).isEmpty()

    before = list_scratch_files()
    scored_df = join_model.score(documents)
    assert_same_rows(collect_rows(scored_df), collect_rows(model.score(documents)))
    assert (
        sum(path.stat().st_size for path in list_scratch_files() - before)
        < sum(len(doc or "") for _, doc in rows) / 20
    )


def test_broadcast_limit_does_not_prune_informative_ngrams(spark):
    texts = [f"w{context} z{i}" for i in range(30) for context in range(10)]
    texts += [f"w{n % 10} v{n} u{n}" for n in range(3000)]
    labels = table(
        spark, "labels", [(i, None, int("z" in text)) for i, text in enumerate(texts)]
    )
    documents = table(spark, "documents", enumerate(texts))
    fitted = ToxicityModel.fit(documents, labels, broadcast_entries=5)
    piece_probs = fitted.models.entries.filter("field = 'piece_shares'")
    assert piece_probs.filter(piece_probs.positive == (10 - 0.75) / 310).count() == 30
    assert piece_probs.filter("negative + positive > 0").count() == 30 + 10 + 2 * 3000
    assert (
        fitted.models.entries.filter("field = 'pair_shares'").count()
        == 300 + 10 + 2 * 3000
    )
    assert fitted.drop_toxic(documents, 0.3).count() == 3000


def test_large_model_is_joined_once_for_calibration_and_scoring(spark, monkeypatch):
    joins = []
    summed_weights = toxicity.summed_weights
    monkeypatch.setattr(
        toxicity,
        "summed_weights",
        lambda *args: joins.append(args) or summed_weights(*args),
    )
    rng = random.Random(6)
    texts = [text(rng, i % 5 == 0) for i in range(100)]
    documents = table(
        spark, "documents", with_edge_case_rows(texts + texts[:10], "zorgl")
    )
    labels = table(
        spark,
        "labels",
        [(None, 1, 1), *((i, 1, int(i % 5 == 0)) for i in range(-5, 80))],
    )
    broadcast_model = ToxicityModel.fit(documents, labels)
    join_model = ToxicityModel.fit(
        documents, labels, broadcast_entries=50, score_all=True
    )

    assert_same_rows(
        collect_rows(join_model.score(documents)),
        collect_rows(broadcast_model.score(documents)),
    )
    assert_same_rows(
        *(
            collect_rows(m.drop_toxic(documents, 0.3), "doc_id", "text")
            for m in (join_model, broadcast_model)
        )
    )
    assert len(joins) == 1
    other_df = table(
        spark, "documents", [(1, texts[0]), (2, text(rng, True)), (3, None)]
    )
    assert_same_rows(
        collect_rows(join_model.score(other_df)),
        collect_rows(broadcast_model.score(other_df)),
    )


def test_calibration_recovers_logistic_curve():
    scores = np.linspace(-3, 3, 61)
    probabilities = Calibration(2.0, -1.0).probabilities(scores)
    fitted = Calibration.fit(
        ScoreHistogram(scores, 1e6 * probabilities, 1e6 * (1 - probabilities))
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=1e-3)
    assert (
        Calibration.fit(
            ScoreHistogram(scores, 1e6 * (1 - probabilities), 1e6 * probabilities)
        ).slope
        == 0
    )
