"""Round-trip and random-access tests for directly addressable codes (DAC) and the token store."""

import tracemalloc
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import table, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows
from wardlight.llm import dac, tokenizing
from wardlight.llm.token_store import Shard, TokenStore
from wardlight.llm.tokenizing import Encoder

END = 1


@pytest.mark.parametrize("length", [0, 1, 63, 64, 1024, 1025, 5000])
@pytest.mark.parametrize("widths", [None, [32], [1, 31], [7, 3, 9, 13], [4] * 8])
def test_dac_round_trip(length, widths):
    rng = np.random.default_rng(length)
    values = (rng.integers(0, 2**32, length) >> rng.integers(0, 33, length)).astype(
        np.uint32
    )
    codes = dac.Codes(dac.encode(values, widths))
    indices = rng.permutation(length)
    assert codes.at(indices).tolist() == values[indices].tolist()
    for start, stop in [(0, length), (length, length), (length // 3, length // 2)]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.at([length])


def test_chunk_widths_fit_value_distribution():
    values = np.where(np.arange(100_000) % 100, 13, 60_000).astype(np.uint32)
    assert dac.optimal_chunk_widths(values) == [4, 12]
    assert dac.encode(values).nbytes * 8 < 5.3 * len(values)
    with pytest.raises(ValueError, match="cannot hold"):
        dac.encode(values, [4, 4])


def test_shard_encoding_peak_memory_is_bounded():
    rng = np.random.default_rng(0)
    length = (1 << 22) + 5
    values = (rng.integers(0, 2**16, length) >> rng.integers(0, 16, length)).astype(
        np.uint32
    )
    tracemalloc.start()
    encoded = dac.encode(values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * values.nbytes
    assert np.array_equal(dac.Codes(encoded).between(0, length), values)


def test_random_access_does_not_decode_preceding_values():
    values = np.arange(50_000, dtype=np.uint32)
    encoded = dac.encode(values, [8, 8])
    # Deliberately zero out the first-level chunks and flags of the first 40,000 values.
    header_len = 5
    chunks_len = -(-len(values) // 64) * 8 + 1
    encoded[header_len : header_len + 5000] = encoded[
        header_len + chunks_len : header_len + chunks_len + 625
    ] = 0
    assert dac.Codes(encoded).at([45_000, 49_999]).tolist() == [45_000, 49_999]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    encoder = Encoder((tokenizer_dir / request.param).read_text())
    assert encoder.word_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_file(str(tokenizer_dir / request.param))


TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0 ̸́'sΣİ7.=\x01😀",
    "'ll",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1))
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, lengths = encoder.encode(pa.array(["not in the slice", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 200)
    encoder, tokenizer = encoders
    for text in [f"word{i} again {'long' * i}" for i in range(50)] * 2:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_cache_insert_does_not_copy_entire_cache(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    encoder = Encoder(path.read_text())
    pool = pa.default_memory_pool()
    baseline_bytes = pool.bytes_allocated()
    encoder.encode(pa.array([" ".join(f"{i:020d}" for i in range(60_000))]))
    cache_bytes = pool.bytes_allocated() - baseline_bytes
    allocated_bytes = pool.total_bytes_allocated()
    text = f"{59_999:020d} novel {30_000:020d} {0:020d}"
    ids, _ = encoder.encode(pa.array([text]))
    assert pool.total_bytes_allocated() - allocated_bytes < cache_bytes / 3
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_store_contains_all_documents_in_order(
    spark, tmp_path, tokenizer_dir, many_partitions
):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = with_edge_case_rows(
        [f"Text number {i}. " * (i % 9) for i in range(300)], "the end"
    )
    rows = [*reversed(rows), (7, "another text under the same id"), (2**63 - 1, "last")]
    store = TokenStore(spark, f"{tmp_path}/a store")
    store.write(table(spark, "documents", rows), path, END, shard_tokens=400)

    stored_rows = collect_rows(store.documents().orderBy("start"))
    doc_ids, starts, lengths, contents = zip(*stored_rows)
    assert list(doc_ids) == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert_same_rows(
        [
            (doc_id, tuple(np.frombuffer(content, "<u4").tolist()))
            for doc_id, content in zip(doc_ids, contents)
        ],
        [
            (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END))
            for doc_id, text in rows
        ],
    )

    tokens = np.frombuffer(b"".join(contents), "<u4").tolist()
    shards = [
        Shard(file.as_uri()).tokens
        for file in sorted(Path(tmp_path, "a store", "shards").iterdir())
    ]
    assert (
        len(shards) > 10
        and [token for shard in shards for token in shard.between(0, len(shard))]
        == tokens
    )
    positions_df = spark.range(-97, len(tokens) + 200, 97).toDF("position")
    assert (
        sorted(collect_rows(store.tokens_at(positions_df)))
        == list(enumerate(tokens))[::97]
    )
    with pytest.raises(FileExistsError):
        store.write(table(spark, "documents", []), path, END)


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_dir):
    store = TokenStore(spark, f"{tmp_path}/store")
    store.write(
        table(spark, "documents", []), str(tokenizer_dir / "word_bpe_49k.json"), END
    )
    assert store.documents().isEmpty()
