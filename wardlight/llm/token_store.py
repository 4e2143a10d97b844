"""On-disk storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A store is a directory with binary files in ``shards/`` and a Parquet ``manifest/`` that records each shard's global
offset. A shard consists of little-endian 64-bit words: the magic number ``DACTOK01``, the document count, the
count of non-null document ids, the document ids, each document's end offset, and then the token ids as directly
addressable codes (`wardlight.llm.dac`).
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import dac
from wardlight.llm.batches import Batches, map_batches, slice_text_batches
from wardlight.llm.corpus import select_texts
from wardlight.llm.offsets import with_offsets
from wardlight.llm.tokenizing import get_worker_encoder
from wardlight.scratch import Scratch, qualify_path

_MAGIC_NUMBER = int.from_bytes(b"DACTOK01", "little")
_MANIFEST_SCHEMA = "shard string, n_documents bigint, n_tokens bigint"
_SHARDS_PER_TASK = 4
_TOKENS_PER_READ = 1 << 16
_TOKENS_PER_CHUNK = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Shard:
    """Reader for one shard file. Local or mounted files are memory-mapped; remote files are downloaded."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            words = np.frombuffer(file.read_buffer(), dac.WORD_DTYPE)
        magic, n_documents, n_non_null_ids = words[:3].tolist()
        if magic != _MAGIC_NUMBER:
            raise ValueError(f"{uri} is not a token shard")
        doc_ids, end_offsets, codes = np.split(
            words[3:], [n_documents, 2 * n_documents]
        )
        self.doc_ids = pa.array(
            doc_ids.view("<i8"), mask=np.arange(n_documents) >= n_non_null_ids
        )
        self.bounds = np.append(0, end_offsets.view("<i8"))
        self.tokens = dac.Codes(codes)


class _EncodedDocuments(NamedTuple):
    """A batch of consecutive tokenized documents, with null ids last."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    def write(self, store_uri: str, shard_name: str) -> None:
        """Write the shard atomically. Idempotent: a retried task overwrites it with the same bytes."""
        filesystem, path = _resolve_filesystem(store_uri)
        for subdir in ("_pending", "shards"):
            filesystem.create_dir(f"{path}/{subdir}")
        staging_path = f"{path}/_pending/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path) as file:
            file.write(
                np.array(
                    [_MAGIC_NUMBER, len(self.doc_ids), len(self.doc_ids.drop_null())],
                    dac.WORD_DTYPE,
                )
            )
            file.write(self.doc_ids.fill_null(0).to_numpy().astype("<i8"))
            file.write(np.cumsum(self.lengths).astype(dac.WORD_DTYPE))
            file.write(dac.encode(self.tokens))
        filesystem.move(staging_path, f"{path}/shards/{shard_name}")


def _group_into_shards(
    batches: Iterable[_EncodedDocuments], shard_tokens: int
) -> Iterator[_EncodedDocuments]:
    """Regroup batches into shards, flushing once a shard reaches `shard_tokens`. Documents are never split."""
    buffer: list[_EncodedDocuments] = []
    remaining = shard_tokens

    def flush() -> _EncodedDocuments:
        doc_ids, lengths, tokens = zip(*buffer)
        buffer.clear()
        return _EncodedDocuments(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )

    for doc_ids, lengths, tokens in batches:
        while len(lengths):
            n_docs = min(
                np.searchsorted(np.cumsum(lengths), remaining) + 1, len(lengths)
            )
            n_tokens = lengths[:n_docs].sum()
            buffer.append(
                _EncodedDocuments(doc_ids[:n_docs], lengths[:n_docs], tokens[:n_tokens])
            )
            doc_ids, lengths, tokens, remaining = (
                doc_ids[n_docs:],
                lengths[n_docs:],
                tokens[n_tokens:],
                remaining - n_tokens,
            )
            if remaining <= 0:
                yield flush()
                remaining = shard_tokens
    if buffer:
        yield flush()


class TokenStore:
    """A token store at a mounted, HDFS, S3 or GCS path that both Spark and Arrow can access from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest_path = f"{path}/manifest"
        self.uri = qualify_path(spark, path)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 1 << 22,
    ) -> None:
        """Tokenize each text in full, append `eos_id`, and write the token ids in ascending ``doc_id`` order.

        The manifest is written last, so its presence marks a complete store. The directory must not already exist.

        Null or empty text yields only `eos_id`; very long text yields an oversized shard. Rows are not deduplicated.
        Rows with equal ids are ordered by text hash, and null ids sort last. Other columns are ignored.
        Empty input produces a store with no shards.
        """
        uri = self.uri
        filesystem, path = _resolve_filesystem(uri)
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            raise FileExistsError(uri)
        broadcast_definition = self._spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def encode_batches(batches: Batches) -> Iterator[_EncodedDocuments]:
            for batch in slice_text_batches(batches):
                tokens, lengths = get_worker_encoder(broadcast_definition.value).encode(
                    batch["text"]
                )
                # Copy the ids, since a view would keep the batch's texts in memory.
                doc_ids = pa.concat_arrays([batch["doc_id"]])
                yield _EncodedDocuments(
                    doc_ids, lengths + 1, np.insert(tokens, np.cumsum(lengths), eos_id)
                )

        def write_shard(shard_index: int, shard: _EncodedDocuments) -> list[tuple]:
            shard_name = f"{TaskContext.get().partitionId():08d}-{shard_index:08d}.dac"
            shard.write(uri, shard_name)
            return [(shard_name, len(shard.lengths), len(shard.tokens))]

        def write_shards(batches: Batches) -> Iterator[list[tuple]]:
            # Unlike a for loop, map() releases each shard before the next one is built.
            return map(
                write_shard,
                count(),
                _group_into_shards(encode_batches(batches), shard_tokens),
            )

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_df = (
            select_texts(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with Scratch(self._spark) as scratch:
            shards = scratch.stored(
                map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA)
            )
            with_offsets(shards, "start", "n_tokens", ["shard"], scratch).write.parquet(
                self._manifest_path
            )

    def manifest(self) -> DataFrame:
        """Read the manifest: ``shard``, ``n_documents``, ``n_tokens`` and ``start``, the shard's global token offset."""
        return self._spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
            self._manifest_path
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
        uri = self.uri

        def read_documents(batches: Batches) -> Iterator[dict]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard(f"{uri}/shards/{entry['shard']}")
                split_indices = (
                    np.flatnonzero(np.diff(shard.bounds[:-1] // _TOKENS_PER_READ)) + 1
                )
                for start, stop in pairwise([0, *split_indices, len(shard.doc_ids)]):
                    bounds = shard.bounds[start : stop + 1]
                    tokens = shard.tokens.between(bounds[0], bounds[-1]).astype(
                        "<u4", copy=False
                    )
                    yield {
                        "doc_id": shard.doc_ids[start:stop],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": [
                            ids.tobytes()
                            for ids in np.split(tokens, bounds[1:-1] - bounds[0])
                        ],
                    }

        # Each manifest row expands to megabytes of data, so set the partition count instead of relying on input size.
        manifest = self.manifest()
        partitioned_df = manifest.repartitionByRange(
            manifest.count() // _SHARDS_PER_TASK + 1, "shard"
        )
        return map_batches(
            partitioned_df,
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each input ``position``, dropping null and out-of-range positions."""
        uri = self.uri

        def read_tokens(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                runs = pc.run_end_encode(batch["shard"])
                for shard_name, (start, stop) in zip(
                    runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
                ):
                    rows = batch[start:stop]
                    tokens = Shard(f"{uri}/shards/{shard_name}").tokens.at(
                        rows["place"].to_numpy()
                    )
                    yield {
                        "position": rows["position"],
                        "token_id": tokens.astype(np.int64),
                    }

        chunk_ids_expr = f"sequence(start div {_TOKENS_PER_CHUNK}, (start + n_tokens - 1) div {_TOKENS_PER_CHUNK})"
        shard_positions = (
            positions.selectExpr(
                "bigint(position) AS position",
                f"position div {_TOKENS_PER_CHUNK} AS stretch",
            )
            .join(
                self.manifest().selectExpr(
                    "*", f"explode({chunk_ids_expr}) AS stretch"
                ),
                "stretch",
            )
            .filter("position >= start AND position < start + n_tokens")
            .selectExpr("shard", "position", "position - start AS place")
        )
        return map_batches(
            shard_positions.sortWithinPartitions("position"),
            read_tokens,
            "position bigint, token_id bigint",
        )
