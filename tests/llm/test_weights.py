"""Test that weight sums are exact and that their cost scales with the input texts, not the shard count."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc

from tests.support import collect_rows
from wardlight.llm import weights
from wardlight.llm.batches import map_batches
from wardlight.llm.weights import Terms, text_digest, summed_weights


def test_partial_sum_count_is_bounded_regardless_of_shard_count(spark, monkeypatch):
    def parse_terms(texts):
        tokens = pc.ascii_split_whitespace(texts)
        columns = (
            tokens.flatten().cast("int64"),
            tokens.value_parent_indices(),
            tokens.value_lengths().cast("int64"),
        )
        return Terms(*(column.to_numpy() for column in columns))

    partial_sum_count, weight_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def map_batches_spy(df, func, schema):
        def count_outputs(batches):
            for output in func(batches):
                partial_sum_count.add(len(output.get("total", ())))
                if all(
                    hasattr(output.get(name), "flatten")
                    for name in ("digests", "weights")
                ):
                    weight_count.add(len(output["weights"].flatten()))
                yield output

        return map_batches(df, count_outputs, schema)

    rng = random.Random(0)
    texts = [" ".join(map(str, rng.choices(range(3000), k=200))) for _ in range(100)]
    text_counts = Counter(texts + texts[:1] * 3 + ["2999", "0"])
    documents = spark.createDataFrame(
        [(text,) for text in text_counts.elements()], "text string"
    ).coalesce(2)
    weights_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS key", "double(id + 1) / 4 AS weight", "2000 - id AS frequency"
    )
    expected = {
        text: (
            count * sum((int(key) + 1) / 4 for key in text.split() if int(key) < 2000),
            count * len(text.split()),
        )
        for text, count in text_counts.items()
    }

    monkeypatch.setattr(weights, "map_batches", map_batches_spy)
    observed_weight_counts = set()
    for shard_bytes in (1 << 20, 2000):
        monkeypatch.setattr(weights, "_SHARD_BYTES", shard_bytes)
        partial_sum_count.value = weight_count.value = 0
        sums = summed_weights(documents, "text", parse_terms, weights_df, 100)
        actual = collect_rows(
            documents.join(sums, text_digest("text") == sums.digest),
            "text",
            "total",
            "length",
        )
        assert {text: (total, length) for text, total, length in actual} == expected
        assert (
            len(text_counts)
            <= partial_sum_count.value
            <= weights._PARTS * text_counts.total()
        )
        observed_weight_counts.add(weight_count.value)
    assert len(observed_weight_counts) == 1
