"""Test the decontamination automaton against a brute-force sliding-window search. Benchmark items are synthetic."""

import random
import re
from itertools import groupby

import pytest

from tests.llm.support import table, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows
from wardlight.llm.decontamination import Decontaminator

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 4


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_contamination_scan(text, items):
    matches = list(WORD.finditer(lowercase_ascii(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD.findall(lowercase_ascii(item_text))
        length = min(WINDOW, len(item_words))
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in (start for start, word in enumerate(words) if word in item_words):
            if tuple(words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = tuple(
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    )
    return len(words), len(hit_positions), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "automaton_chars", [5_000_000, 200], ids=["one automaton", "several"]
)
def test_hits_spans_and_item_ids_match_brute_force(spark, automaton_chars):
    rng = random.Random(0)

    def random_text(num_words):
        words = rng.choices(["a", "A", "ab", "b", "é", "É", "7", "😀"], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00"]) for word in words
        )

    items = [(item_id, random_text(rng.randint(4, 12))) for item_id in range(8, 18)]
    items += [
        items[0],
        (8, "a second text"),
        (1, "Short one"),
        (2, None),
        (3, "?!"),
        (None, "nameless item"),
    ]
    rows = with_edge_case_rows(
        [random_text(rng.randrange(60)) for _ in range(200)]
        + ["short ones", "nameless item"],
        "SHORT-one",
    )
    documents_df = table(spark, "documents", rows)
    decontaminator = Decontaminator(
        table(spark, "benchmark", items), ("text",), WINDOW, automaton_chars
    )

    expected = [
        (doc_id, *reference_contamination_scan(text, items)) for doc_id, text in rows
    ]
    actual = [
        (
            doc_id,
            n_words,
            n_hit,
            tuple(tuple(span.values()) for span in spans),
            item_ids,
        )
        for doc_id, n_words, n_hit, spans, item_ids in collect_rows(
            decontaminator.scan(documents_df)
        )
    ]
    assert_same_rows(actual, expected)
    clean_df = decontaminator.drop_contaminated(documents_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        collect_rows(clean_df, "doc_id", "text"),
        [row for row, result in zip(rows, expected) if not result[2]],
    )


def test_windows_do_not_span_question_and_answer_columns(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "what is blue", "the sky")],
        "item_id string, question string, answer string",
    )
    documents_df = table(
        spark, "documents", enumerate(["is blue the", "What is blue?", "in the sky"])
    )
    result_df = Decontaminator(
        benchmark_df, ("question", "answer"), window_words=3
    ).scan(documents_df)
    assert sorted(collect_rows(result_df, "doc_id", "n_hit", "item_ids")) == [
        (0, 0, []),
        (1, 3, ["q1"]),
        (2, 2, ["q1"]),
    ]


def test_empty_tables(spark):
    decontaminator = Decontaminator(table(spark, "benchmark", []))
    assert collect_rows(
        decontaminator.scan(table(spark, "documents", [(1, "a b")]))
    ) == [(1, 2, 0, [], [])]
    assert decontaminator.scan(table(spark, "documents", [])).isEmpty()
