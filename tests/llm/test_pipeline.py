"""Test the pipeline end to end and the queries on the sample tables. Toxic text and benchmark items are synthetic."""

import random
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    TABLES,
    random_prose,
    table,
    with_edge_case_rows,
    random_words,
)
from tests.support import assert_same_rows, collect_rows
from wardlight.llm import queries

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def write_corpus_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    rng = random.Random(7)
    benchmark_text = " ".join(random_words(rng, 15))
    clean = [random_prose(rng, 6) for _ in range(200)]
    toxic = [" zorgl ".join(random_prose(rng, 2) for _ in range(3)) for _ in range(40)]
    duplicates = [clean[0], clean[1].upper(), f"{clean[2]} and so on"]
    contaminated = [
        f"{random_prose(rng, 6)} {benchmark_text.title()}" for _ in range(3)
    ]
    rows = with_edge_case_rows([*clean, *toxic, *duplicates, *contaminated], "the end")
    labels = [(doc_id, 1, int(text in toxic)) for doc_id, text in rows[:230]]
    document_rows = [
        (doc_id, text, "en", ["a", "b", None][index % 3])
        for index, (doc_id, text) in enumerate(rows)
    ]
    data_dir = write_corpus_tables(
        spark,
        tmp_path / "data",
        documents=document_rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == list(TABLES["documents"].items()) for df in stage_dfs)
    non_toxic, deduplicated, decontaminated, mixed = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs
    )
    assert_same_rows(non_toxic, [row for row in rows if row[1] not in toxic])
    assert_same_rows(
        deduplicated, {row for row in non_toxic if row[0] not in (240, 241, 242)}
    )
    assert_same_rows(
        decontaminated, [row for row in deduplicated if row[1] not in contaminated]
    )

    input_word_count, mixed_word_count = (
        sum(len((text or "").encode().split()) for _, text in stage_rows)
        for stage_rows in (decontaminated, mixed)
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, abs=2)
    assert {doc_id for doc_id, _ in mixed} <= {doc_id for doc_id, _ in decontaminated}
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER))
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for doc_id, text in mixed
    ]
    expected = [
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in encoded
    ]
    assert_same_rows(collect_rows(result_df.drop("start")), expected)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)] * 2], ids=["empty", "all null"]
)
def test_every_stage_handles_empty_and_all_null_input(spark, tmp_path, rows):
    data_dir = write_corpus_tables(spark, tmp_path, labels=[], benchmark=[])
    counts = [
        stage(spark, table(spark, "documents", rows), data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [len(rows), len(rows), len(rows), 0, len(rows)]


def query_with_labels(result_df, data_dir, sql):
    conn = duckdb.connect()
    conn.register("result", result_df.toArrow())
    return conn.sql(
        f"FROM result JOIN '{data_dir}/labels.parquet' USING (doc_id) SELECT {sql}"
    ).fetchall()[0]


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    result_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out in collect_rows(result_df, "doc_id", "held_out")
    )
    metrics_sql = "avg(predicted) FILTER (toxic = 1), avg(toxic) FILTER (predicted = 1) WHERE held_out"
    recall, precision = query_with_labels(result_df, data_root / "sf0.1", metrics_sql)
    assert recall > 0.9 and precision > 0.95


def test_quality_predictions_match_unseen_labels(spark, data_root):
    result_df = queries.quality_verdicts(spark, str(data_root / "sf0.01"))
    metrics_sql = "avg((kept = (quality = 1))::INT) FILTER (NOT base_failed), count(*) FILTER (kept AND base_failed)"
    accuracy, kept_failed_count = query_with_labels(
        result_df, data_root / "sf0.01", metrics_sql
    )
    assert accuracy > 0.98 and kept_failed_count == 0
