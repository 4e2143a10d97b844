"""Score texts by summing term weights from a table that is too large to broadcast.

The most frequent terms are still broadcast, which resolves most occurrences and removes hot keys. The remaining terms
are shuffled to their weight shards as numeric arrays. Each lookup gets at most one response, and all responses for a
text go to one task, its home shard, for aggregation. Shuffle volume therefore scales with the number of terms,
regardless of the number of shards. The texts themselves are not shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import Batches, map_batches, splitmix64, slice_text_batches
from wardlight.llm.corpus import sanitize_text
from wardlight.scratch import Scratch, eager_shuffle_cleanup, stored

# Shuffling all terms at once takes more disk space than the texts, so key partitions are processed sequentially.
_PARTS = 2

_SHARD_BYTES = 16 << 20
_WEIGHT_BYTES = 16
# There are four block types: weight entries (`keys`, `weights`), lookup requests (`keys`, source text `digests`),
# lookup responses (`digests`, `weights`), and partial sums from the broadcast lookup (`digests`, summed `weights`,
# `lengths`). Blocks with `digests` also carry the `home` shard of those texts.
_BLOCK = {
    "keys": "bigint",
    "weights": "double",
    "digests": "bigint",
    "lengths": "bigint",
}
_BLOCKS = ", ".join(
    [
        "shard int",
        "home int",
        *(f"{name} array<{dtype}>" for name, dtype in _BLOCK.items()),
    ]
)


class Terms(NamedTuple):
    """The key and source row index of each term occurrence, and the length of each text."""

    keys: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


def partition_indices(keys: np.ndarray, part: int, num_partitions: int) -> np.ndarray:
    """Return the indices where ``key % num_partitions == part``. `num_partitions` must be a power of two."""
    return np.flatnonzero(keys & (num_partitions - 1) == part)


def text_digest(column: str) -> Column:
    return F.xxhash64(sanitize_text(column))


def _pack_blocks(offsets: np.ndarray, **columns: np.ndarray) -> dict:
    """Split the columns at `offsets` into list arrays with one row per block. Omitted block fields are null."""
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return dict.fromkeys(_BLOCK, [None] * (len(offsets) - 1)) | list_arrays


def _build_shard_blocks(shards: int, home: int | None, **columns: np.ndarray) -> dict:
    """Hash-partition the columns by ``keys`` into one block per non-empty shard."""
    shard_ids = (splitmix64(columns["keys"].view(np.uint64)) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    counts = np.bincount(shard_ids)
    non_empty_shards = np.flatnonzero(counts)
    blocks = _pack_blocks(
        np.append(0, np.cumsum(counts[non_empty_shards])),
        **{name: values[order] for name, values in columns.items()},
    )
    return {"shard": non_empty_shards, "home": [home] * len(non_empty_shards), **blocks}


def _filter_non_null_blocks(blocks: pa.RecordBatch, *names: str) -> pa.RecordBatch:
    return blocks.filter(np.logical_and(*(blocks[name].is_valid() for name in names)))


def _unpack_blocks(blocks: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Flatten the two named columns, skipping blocks where either is null."""
    return [
        column.flatten().to_numpy()
        for column in _filter_non_null_blocks(blocks.select(names), *names).columns
    ]


def _common_term_threshold(weights: DataFrame, max_terms: int) -> float:
    """Return the lowest ``frequency`` threshold that selects at most `max_terms` terms.

    The collected histogram is small: a corpus of n term occurrences has fewer than sqrt(2n) distinct frequencies.
    """
    threshold = np.inf
    for frequency, count in sorted(
        weights.groupBy("frequency").count().collect(), reverse=True
    ):
        if (max_terms := max_terms - count) < 0:
            break
        threshold = frequency
    return threshold


def _emit_weight_blocks(shards: int, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield _build_shard_blocks(
            shards,
            None,
            keys=batch["key"].to_numpy(),
            weights=batch["weight"].to_numpy(),
        )


def _emit_lookup_requests(
    terms: Callable[[pa.Array], Terms],
    common: Broadcast,
    part: int,
    shards: int,
    batches: Batches,
) -> Iterator[dict]:
    # Assign home shards randomly to avoid skew: hashing the text would send all its duplicates to one shard.
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in slice_text_batches(batches):
        keys, rows, lengths = terms(batch["text"])
        indices = partition_indices(keys, part, _PARTS)
        digests = batch["digest"].to_numpy()
        keys = keys[indices]
        rows = rows[indices]
        home = int(rng.integers(shards))
        positions = common.value.index.get_indexer(keys)
        is_rare = positions < 0
        sums = np.bincount(
            rows[~is_rare], common.value.to_numpy()[positions[~is_rare]], batch.num_rows
        ).astype(float)
        partial_sums = _pack_blocks(
            np.array([0, len(digests)]),
            digests=digests,
            weights=sums,
            lengths=lengths * (part == 0),
        )
        yield {"shard": [home], "home": [home], **partial_sums}
        yield _build_shard_blocks(
            shards, home, keys=keys[is_rare], digests=digests[rows[is_rare]]
        )


def _resolve_lookup_requests(batches: Batches) -> Iterator[dict]:
    """Resolve one shard's lookups batch by batch and forward partial sums. Weight blocks must precede requests."""
    weight_chunks, lookup = [], None
    for batch in batches:
        yield dict(
            zip(
                batch.column_names,
                _filter_non_null_blocks(batch, "digests", "lengths").columns,
            )
        )
        weight_chunks.append(_unpack_blocks(batch, "weights", "keys"))
        requests = _filter_non_null_blocks(batch, "keys", "digests")
        if requests.num_rows:
            lookup = (
                pd.Series(*map(np.concatenate, zip(*weight_chunks)))
                if lookup is None
                else lookup
            )
            weight_chunks.clear()
            keys, digests = _unpack_blocks(requests, "keys", "digests")
            positions = lookup.index.get_indexer(keys)
            matched = np.flatnonzero(positions >= 0)
            offsets = np.searchsorted(
                matched, np.append(0, np.cumsum(requests["keys"].value_lengths()))
            )
            responses = _pack_blocks(
                offsets,
                digests=digests[matched],
                weights=lookup.to_numpy()[positions[matched]],
            )
            yield {"shard": requests["home"], "home": requests["home"], **responses}


def _sum_weights_by_text(batches: Batches) -> Iterator[dict]:
    """Incrementally aggregate a home shard's blocks into one row per distinct text."""

    def accumulate(sums: pd.Series, batch: pa.RecordBatch, name: str) -> pd.Series:
        return (
            pd.concat([sums, pd.Series(*_unpack_blocks(batch, name, "digests"))])
            .groupby(level=0, sort=False)
            .sum()
        )

    totals, lengths = (
        pd.Series(np.zeros(0, dtype), np.zeros(0, np.int64))
        for dtype in (float, np.int64)
    )
    for batch in batches:
        totals = accumulate(totals, batch, "weights")
        lengths = accumulate(lengths, batch, "lengths")
    yield {
        "digest": totals.index,
        "total": totals.to_numpy(),
        "length": lengths.reindex(totals.index, fill_value=0),
    }


def summed_weights(
    df: DataFrame,
    column: str,
    terms: Callable[[pa.Array], Terms],
    weights: DataFrame,
    broadcast_terms: int,
) -> DataFrame:
    """Return a materialized table of each text's ``digest`` (see `text_digest`), ``total`` term weight and ``length``.

    Duplicate texts add to both sums. `weights` must be materialized, with a unique ``key``, a ``weight`` and a
    ``frequency``; missing terms have zero weight. At most `broadcast_terms` terms are collected to the driver.
    Scans `df` several times.
    """
    spark = df.sparkSession
    texts = df.select(
        text_digest(column).alias("digest"), sanitize_text(column).alias("text")
    )
    total_bytes = (
        df.select(F.sum(F.octet_length(column))).first()[0] or 0
    ) + weights.count() * _WEIGHT_BYTES
    shards = max(
        spark.sparkContext.defaultParallelism,
        -(-total_bytes // (_PARTS * _SHARD_BYTES)),
    )
    is_common = F.col("frequency") >= _common_term_threshold(weights, broadcast_terms)
    common_weights = weights.where(is_common).select("weight", "key").toArrow()
    common = spark.sparkContext.broadcast(
        pd.Series(*(values.to_numpy() for values in common_weights.columns))
    )

    def sum_partition(part: int) -> DataFrame:
        rare_weights = weights.where(
            ~is_common & (F.pmod("key", F.lit(_PARTS)) == part)
        ).select("key", "weight")
        weight_blocks = map_batches(
            rare_weights, partial(_emit_weight_blocks, shards), _BLOCKS
        )
        requests = map_batches(
            texts, partial(_emit_lookup_requests, terms, common, part, shards), _BLOCKS
        )
        colocated = (
            weight_blocks.union(requests)
            .repartitionById(shards, "shard")
            .sortWithinPartitions(F.isnotnull("digests"))
        )
        resolved = map_batches(
            colocated, _resolve_lookup_requests, _BLOCKS
        ).repartitionById(shards, "shard")
        return map_batches(
            resolved, _sum_weights_by_text, "digest bigint, total double, length bigint"
        )

    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        partial_sums = reduce(
            DataFrame.union,
            [scratch.stored(sum_partition(part)) for part in range(_PARTS)],
        )
        sums = stored(
            partial_sums.groupBy("digest").agg(
                F.sum("total").alias("total"), F.sum("length").alias("length")
            )
        )
    common.destroy()
    return sums
