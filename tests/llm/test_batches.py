"""Test that tasks receive text in size-limited Arrow batches."""

from wardlight.llm.batches import SLICE_BYTES, map_batches, slice_text_batches

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 1000, 10_000


def collect_batch_stats(spark):
    """Return the text size in bytes and the slice count of each batch that a task receives."""

    def measure_batches(batches):
        return (
            [(batch.num_rows * TEXT_BYTES, len(list(slice_text_batches([batch]))))]
            for batch in batches
        )

    texts_df = spark.range(0, TEXTS, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    return zip(
        *map_batches(texts_df, measure_batches, "size bigint, slices bigint").collect()
    )


def test_long_text_batches_fit_in_one_slice(spark):
    spark.conf.unset(BATCH_BYTES)
    batch_sizes, slice_counts = collect_batch_stats(spark)
    assert sum(batch_sizes) == TEXTS * TEXT_BYTES
    assert max(batch_sizes) <= SLICE_BYTES + TEXT_BYTES and set(slice_counts) == {1}


def test_respects_session_batch_size_limit(spark, settings):
    settings({BATCH_BYTES: "32m"})
    assert list(collect_batch_stats(spark)) == [(TEXTS * TEXT_BYTES,), (5,)]
