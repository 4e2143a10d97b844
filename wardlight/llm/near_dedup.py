"""Group near-duplicate documents using MinHash LSH candidates verified by exact Jaccard similarity.

A group needs only enough edges to be connected, so the full set of pairs is never materialized. Exact duplicates are
grouped first. The search then runs in passes, each limited to buckets that still contain multiple groups:

- A linear pass splits each bucket into blocks and generates one candidate per document: the bucket's smallest shingle
  set or a document in the same block. This merges a cluster of near duplicates of any size.
- Members of buckets that are still oversized are pruned if they provably share too few shingles with other groups,
  which eliminates buckets that only share boilerplate. Both steps repeat as long as they halve the remaining work.
- The final passes compare all bucket members that are still in different groups, with block pairs spread across
  tasks. The per-document candidate limit grows with each pass, and the search ends when no document is capped by it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.batches import Batches, map_batches, slice_text_batches
from wardlight.llm.components import star_components
from wardlight.llm.corpus import (
    broadcast_if_small,
    escaped_col,
    select_texts,
    temp_column_name,
)
from wardlight.llm.minhash import SKETCH_SCHEMA, MinHash, SketchTable
from wardlight.operators.ranking import top_n_per_group
from wardlight.scratch import Scratch, stored

_TILE_COLUMNS = ("bucket", "low_block", "high_block")
_PARTNER_GROWTH = 16
_DOCUMENTS_PER_FILE = 250_000


class _NarrowTables(Scratch):
    """Scratch storage that repartitions narrow tables, as shuffles sized for text would produce many small files."""

    def __init__(self, spark: SparkSession, documents: int):
        super().__init__(spark)
        self._files = max(
            spark.sparkContext.defaultParallelism, documents // _DOCUMENTS_PER_FILE
        )

    def stored(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        return super().stored(df.repartition(self._files), replacing)


def _ordering_key(value_col: str, tie_breaker_col: str) -> Column:
    """Build a total ordering so task retries are deterministic. Unlike a struct, it allows a hash aggregate."""
    return F.col(value_col).cast("decimal(17)") * F.expr(str(2**64)) + F.col(
        tie_breaker_col
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each row's tile. The batch must be sorted by tile."""
    tile_keys = np.array([batch[name] for name in _TILE_COLUMNS])
    is_first = np.append(True, (tile_keys[:, 1:] != tile_keys[:, :-1]).any(axis=0))
    return np.maximum.accumulate(np.arange(batch.num_rows) * is_first)


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if last_start := _tile_starts(combined)[-1]:
            yield combined[:last_start]
        pending = [combined[last_start:]]
    yield from pending


def _generate_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash, max_candidates: int
) -> dict:
    """Pair each row with the first `max_candidates` eligible rows that precede it in its tile.

    Eligible rows are in a different group and pass the sketch filters. A pair is ``capped`` if its row reached the
    limit with comparisons remaining.
    """
    sketches = SketchTable(batch, minhash)
    doc_ids, groups, blocks, low, high = (
        batch[name].to_numpy()
        for name in ("doc_id", "group", "block", *_TILE_COLUMNS[1:])
    )
    is_single_block = low == high
    left = np.arange(batch.num_rows)
    right = _tile_starts(batch)
    quotas = np.full(batch.num_rows, max_candidates)
    pairs = [np.zeros((2, 0), np.int64)]
    capped = [np.zeros(0, bool)]
    while (is_active := (right < left) & (quotas[left] > 0)).any():
        left, right = left[is_active], right[is_active]
        is_candidate = (groups[left] != groups[right]) & (
            is_single_block[left] | (blocks[left] != blocks[right])
        )
        is_candidate[is_candidate] = sketches.may_be_similar(
            left[is_candidate], right[is_candidate]
        )
        quotas[left[is_candidate]] -= 1
        pairs.append(doc_ids[np.array([left[is_candidate], right[is_candidate]])])
        right = right + 1
        capped.append(
            (quotas[left[is_candidate]] == 0)
            & (right[is_candidate] < left[is_candidate])
        )
    return dict(zip(("doc_id", "partner"), np.hstack(pairs)), capped=np.hstack(capped))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    minhash: MinHash
    block_rows: int
    ids_repeat: bool
    scratch: Scratch

    def groups(self, sketches: DataFrame, wide_tables: Scratch) -> DataFrame:
        """Return ``doc_id`` and ``group`` for every document connected to one with a smaller id."""
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sketch_aggs = [
            F.first(name).alias(name)
            for name in ("n_shingles", "buckets", "signature", "parities")
        ]
        deduped = wide_tables.stored(
            eligible.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), *sketch_aggs
            )
        )
        exact_matches = eligible.join(
            deduped.selectExpr("fingerprint", "doc_id AS group"), "fingerprint"
        )
        groups = exact_matches.filter("doc_id != group").select("doc_id", "group")

        members = self._in_open_buckets(
            deduped.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
        )
        cost = inf
        for iteration in count():
            groups = self._joined(
                groups, self._proposed(self._own_blocks(members, iteration), deduped, 1)
            )
            members = self._thinned(self._in_open_buckets(members, groups), groups)
            prev_cost = cost
            cost = (
                members.filter(self._crowded())
                .agg(F.sum(F.expr("double(others)")))
                .first()[0]
            )
            if cost is None or cost > prev_cost / 2:
                break

        max_candidates = _PARTNER_GROWTH
        while not members.isEmpty():
            pairs = self._proposed(
                self._all_block_pairs(members), deduped, max_candidates
            )
            n_pairs, n_capped = pairs.selectExpr("count(*)", "count_if(capped)").first()
            groups = self._joined(groups, pairs) if n_pairs else groups
            if not n_capped:
                break
            members = self._in_open_buckets(members, groups)
            max_candidates = max_candidates * _PARTNER_GROWTH
        return groups

    def _crowded(self) -> Column:
        return F.col("others") > self.block_rows

    def _in_open_buckets(
        self, members: DataFrame, groups: DataFrame | None = None
    ) -> DataFrame:
        """Return the members of buckets that contain multiple groups, with their ``group`` and bucket statistics.

        The statistics include the bucket's ``size``, its largest group (``main``), the number of members outside
        that group (``others``), and the member with the fewest shingles (``smallest``). If `groups` is omitted,
        each document is its own group.
        """
        df = members.select("doc_id", "n_shingles", "bucket")
        if groups is None:
            df = df.withColumn("group", F.col("doc_id"))
            group_stats = df.withColumn("size", F.lit(1))
        else:
            df = df.join(groups, "doc_id", "left").withColumn(
                "group", F.coalesce("group", "doc_id")
            )
            group_stats = df.groupBy("bucket", "group").agg(
                F.expr("count(*) AS size"),
                F.expr("min(n_shingles) AS n_shingles"),
                F.min_by("doc_id", _ordering_key("n_shingles", "doc_id")).alias(
                    "doc_id"
                ),
            )
        bucket_stats = group_stats.groupBy("bucket").agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(size) - max(size) AS others"),
            F.max_by("group", _ordering_key("size", "group")).alias("main"),
            F.expr("min(n_shingles) AS fewest_shingles"),
            F.min_by("doc_id", _ordering_key("n_shingles", "doc_id")).alias("smallest"),
        )
        return self.scratch.stored(
            df.join(self.scratch.stored(bucket_stats.filter("others > 0")), "bucket"),
            members,
        )

    def _thinned(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Prune members of oversized buckets that cannot reach the threshold even with the bucket's smallest set."""
        is_oversized = self._crowded()
        if members.filter(is_oversized).isEmpty():
            return members
        with Scratch(self.texts.sparkSession) as scratch:
            docs = self.scratch.stored(
                members.filter(is_oversized).select("doc_id", "group").distinct()
            )
            shingles = scratch.stored(self._sets(docs)).selectExpr(
                "doc_id", "group", "explode(shingles) AS shingle"
            )
            cross_group_shingles = shingles.groupBy("shingle").agg(
                F.expr("min(group) < max(group) AS contested")
            )
            cross_group_shingles = self.scratch.stored(
                cross_group_shingles.filter("contested")
            )
            overlaps = (
                shingles.join(cross_group_shingles, "shingle").groupBy("doc_id").count()
            )
            num, denom = self.minhash.threshold.as_integer_ratio()
            may_match = F.expr(
                f"count * {denom} >= n_shingles * {num} "
                f"AND count * {denom + num} >= (n_shingles + fewest_shingles) * {num}"
            )
            remaining = self.scratch.stored(
                members.join(overlaps, "doc_id", "left").filter(
                    ~is_oversized | may_match
                )
            )
            return self._in_open_buckets(remaining, groups)

    def _blocks_for(self, row_count_sql: str) -> str:
        return f"(({row_count_sql} + {self.block_rows - 1}) div {self.block_rows})"

    def _own_blocks(self, members: DataFrame, salt: int) -> DataFrame:
        """Hash bucket members into blocks and create one tile per block.

        The smallest member is replicated to every block because it is the most likely to match on a shared passage.
        """
        n_blocks = self._blocks_for("size")
        hashed_block = f"pmod(xxhash64(doc_id, bucket, {salt}), {n_blocks})"
        block_ids = (
            f"if(doc_id = smallest, sequence(0, {n_blocks} - 1), array({hashed_block}))"
        )
        assignments = members.withColumn("block", F.explode(F.expr(block_ids)))
        return assignments.withColumns(
            {"low_block": assignments.block, "high_block": assignments.block}
        )

    def _all_block_pairs(self, members: DataFrame) -> DataFrame:
        """Create one tile per pair of blocks.

        A large bucket's main group gets dedicated blocks, which are never compared with each other.
        """
        n_mixed = self._blocks_for("others")
        n_main = f"if(size > {self.block_rows}, {self._blocks_for('size - others')}, 0)"
        hashed = "xxhash64(doc_id, bucket)"
        block = f"if(group = main AND {n_main} > 0, {n_mixed} + pmod({hashed}, {n_main}), pmod({hashed}, {n_mixed}))"
        return (
            members.withColumn("block", F.expr(block))
            .withColumn(
                "met",
                F.explode(
                    F.expr(
                        f"sequence(0, {n_mixed} + if(block < {n_mixed}, {n_main}, 0) - 1)"
                    )
                ),
            )
            .withColumns(
                {
                    "low_block": F.least("block", "met"),
                    "high_block": F.greatest("block", "met"),
                }
            )
        )

    def _proposed(
        self, tiled_members: DataFrame, sketches: DataFrame, max_candidates: int
    ) -> DataFrame:
        """Return the first `max_candidates` ``partner`` ids per ``doc_id``, with ``capped`` set if more may exist."""
        minhash = self.minhash

        def generate_pairs(batches: Batches) -> Iterator[dict]:
            return (
                _generate_candidate_pairs(batch, minhash, max_candidates)
                for batch in _align_batches_to_tiles(batches)
            )

        tiles = (
            tiled_members.selectExpr(
                *_TILE_COLUMNS,
                "block",
                "doc_id",
                "`group`",
                "doc_id = smallest AS is_smallest",
            )
            .join(
                sketches.select("doc_id", "n_shingles", "signature", "parities"),
                "doc_id",
            )
            .repartition(*_TILE_COLUMNS)
            .sortWithinPartitions(*_TILE_COLUMNS, F.desc("is_smallest"), "doc_id")
        )
        pairs = (
            map_batches(
                tiles, generate_pairs, "doc_id bigint, partner bigint, capped boolean"
            )
            .groupBy("doc_id", "partner")
            .agg(F.max("capped").alias("capped"))
        )
        top_pairs = top_n_per_group(
            pairs, ["doc_id"], ["partner"], max_candidates, "place"
        )
        return self.scratch.stored(
            top_pairs.selectExpr(
                "doc_id", "partner", f"capped OR place = {max_candidates} AS capped"
            )
        )

    def _sets(self, df: DataFrame) -> DataFrame:
        """Add the ``shingles`` of each ``doc_id`` to `df`, which must be a materialized table of bigint columns."""
        minhash = self.minhash
        passthrough_columns = df.columns

        def compute_shingles(batches: Batches) -> Iterator[dict]:
            for batch in slice_text_batches(batches):
                shingle_sets = [
                    shingles.view(np.int64)
                    for shingles in minhash.shingle_sets(batch["text"])
                ]
                yield {name: batch[name] for name in passthrough_columns} | {
                    "shingles": shingle_sets
                }

        texts = self.texts.join(broadcast_if_small(df), "doc_id")
        schema = (
            "".join(f"`{name}` bigint, " for name in passthrough_columns)
            + "shingles array<bigint>"
        )
        return map_batches(
            texts.distinct() if self.ids_repeat else texts, compute_shingles, schema
        )

    def _joined(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by exact Jaccard similarity and merge the groups they connect."""
        num, denom = self.minhash.threshold.as_integer_ratio()
        is_similar = f"size(array_intersect(ours, theirs)) * {denom + num}L >= (size(ours) + size(theirs)) * {num}L"
        with Scratch(self.texts.sparkSession) as scratch:
            doc_ids = self.scratch.stored(
                pairs.selectExpr("explode(array(doc_id, partner)) AS doc_id").distinct()
            )
            shingle_sets = scratch.stored(self._sets(doc_ids))
            verified_pairs = (
                pairs.join(shingle_sets.toDF("doc_id", "ours"), "doc_id")
                .join(shingle_sets.toDF("partner", "theirs"), "partner")
                .filter(is_similar)
            )
            edges = self.scratch.stored(
                groups.union(verified_pairs.select("doc_id", "partner"))
            )
        return star_components(edges, self.scratch).toDF("doc_id", "group")


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and a ``kept`` flag.

    Every edge is verified on the full shingle sets. `block_rows` sizes the work units and does not affect the result.

    The output has one row per input row, so empty input produces empty output. Null, empty and blank texts have no
    shingles and never match; long texts are not truncated. The similarity threshold is inclusive. Rows that share an
    id are treated as one document with the edges of all its texts. Rows with a null id have no component and are
    kept. Other columns are ignored.
    """

    def compute_sketches(batches: Batches) -> Iterator[dict]:
        return (
            {"doc_id": batch["doc_id"], **minhash.sketches(batch["text"])}
            for batch in slice_text_batches(batches)
        )

    spark = documents.sparkSession
    texts = select_texts(documents)
    with Scratch(spark) as wide_tables:
        sketches = wide_tables.stored(
            map_batches(texts, compute_sketches, f"doc_id bigint, {SKETCH_SCHEMA}")
        )
        n_rows, n_ids = sketches.selectExpr(
            "count(doc_id)", "count(DISTINCT doc_id)"
        ).first()
        with _NarrowTables(spark, n_rows) as narrow_tables:
            groups = _NearDuplicateSearch(
                texts, minhash, block_rows, n_rows > n_ids, narrow_tables
            ).groups(sketches, wide_tables)
            return stored(
                sketches.join(groups, "doc_id", "left").selectExpr(
                    "doc_id",
                    "n_shingles",
                    "coalesce(group, doc_id) AS component_id",
                    "group IS NULL AS kept",
                )
            )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, unchanged and deduplicated to one row per non-null id."""
    counts = (
        find_near_duplicate_groups(documents, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = stored(counts.filter("NOT kept OR count > 1"))
    deduped = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        rows = documents.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        rank_col = temp_column_name(documents)
        deduped = deduped.union(
            top_n_per_group(
                rows, ["doc_id"], [F.to_json(F.struct("*"))], 1, rank_col
            ).drop(rank_col)
        )
    return deduped.select(*map(escaped_col, documents.columns))
