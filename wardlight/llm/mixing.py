"""Mixing sources to target weights, as shuffled shards of fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks. Every output shard draws how many blocks it takes
from each source. A source's draws are numbered, and a pseudorandom permutation turns each number into a block, so
an epoch takes no block twice. Texts are not moved until somebody asks for the finished blocks or documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import Batches, map_batches, positions_in_runs, splitmix64
from wardlight.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    document_key,
    escaped_col,
    split_on_whitespace,
    sanitize_text,
)
from wardlight.llm.offsets import with_offsets
from wardlight.operators.ranking import with_row_number
from wardlight.scratch import Scratch, stored

_FEISTEL_STEPS = 6
# One task draws so many consecutive shards, from an even share of every source's blocks.
_SHARDS_PER_RUN = 16


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Where each index goes in the pseudorandom permutation of ``range(size)`` that its key selects.

    A Feistel network permutes the next power of four, and is applied again until the result is below the size.
    No table is built, so any task can map any index.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        bits = half_bits[walking]
        mask = (1 << bits) - 1
        left = values[walking] >> bits
        right = values[walking] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[walking] + step) ^ right) & mask
            )
        values[walking] = left << bits | right
        walking = walking[values[walking] >= sizes[walking]]
    return values.astype(np.int64)


def sample_shard_counts(
    quotas: np.ndarray, shards: int, random: np.random.Generator
) -> np.ndarray:
    """How many blocks each of `shards` equal shards takes from each source, using up the `quotas` exactly.

    A shard is a multinomial draw in proportion to what the sources have left. What it overdraws is drawn again.
    """
    counts = np.zeros((shards, len(quotas)), np.int64)
    left = quotas.copy()
    for shard, taken in enumerate(counts):
        size = left.sum() // (shards - shard)
        while (missing := size - taken.sum()) > 0:
            drawn = np.minimum(random.multinomial(missing, left / left.sum()), left)
            taken += drawn
            left -= drawn
    return counts


def _join_key() -> Column:
    """Its fields are nullable, as they are once stored. A cast in the join would shuffle the texts a second time."""
    key = document_key(
        sanitize_text(), F.col("source").cast("string"), F.isnull("source")
    )
    return key.cast("struct<doc_id: bigint, digest: bigint>").alias("key")


@dataclass(frozen=True)
class Mixture:
    """What a mix takes from a corpus.

    `layout` has a row for each document: ``key``, ``source``, ``size``, its source's ``source_size`` and ``target``,
    and its ``offset`` among all words. `pieces` has a row for each part of a document in a drawn block: ``shard``,
    ``slot``, ``epoch``, the document's ``key``, ``offset`` and ``size``, and ``first_word`` and ``n_words`` in it.
    """

    corpus: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, the words ``taken``, and ``source``."""
        taken = self.pieces.groupBy("key", "offset").agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(taken, ["key", "offset"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """The training order: ``shard``, ``slot``, ``source``, and the block's ``doc_ids`` and ``words``."""
        return (
            self._with_rows(["key", "offset"], ["source"])
            .withColumn("words", split_on_whitespace("text"))
            .selectExpr("key", "offset", "row.source", "words", "inline(pieces)")
            .withColumn("words", F.expr("slice(words, first_word + 1, n_words)"))
            .groupBy("shard", "slot", "source")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(offset, key.doc_id, words))) AS parts"
                )
            )
            .selectExpr(
                "shard",
                "slot",
                "source",
                "parts.doc_id AS doc_ids",
                "flatten(parts.words) AS words",
            )
        )

    def documents(self) -> DataFrame:
        """The corpus rows, once for each epoch that takes any of their words.

        A text that is taken whole stays as it is. Of any other, the words taken remain, each with the white space
        that followed it.
        """
        others = [name for name in self.corpus.columns if name != "text"]
        words = F.regexp_extract_all(
            "text", F.lit(rf"{WHITESPACE_WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        parts = F.expr(
            "flatten(transform(pieces, piece -> slice(words, piece.first_word + 1, piece.n_words)))"
        )
        rows = (
            self._with_rows(["key", "offset", "epoch"], others)
            .withColumn("words", F.when(~F.col("whole"), words))
            .withColumn(
                "text",
                F.when(F.isnull("words"), F.col("text")).otherwise(
                    F.array_join(parts, "")
                ),
            )
        )
        return rows.select(
            [
                name if name == "text" else rows.row[name].alias(name)
                for name in self.corpus.columns
            ]
        )

    def _with_rows(self, unit: list[str], columns: list[str]) -> DataFrame:
        """The ``pieces`` of each unit, whether they are the ``whole`` document, its ``text`` and its other ``row``."""
        rows = self.corpus.select(
            _join_key(),
            sanitize_text(),
            F.struct(*map(escaped_col, columns)).alias("row"),
        )
        gathered = self.pieces.groupBy(*unit).agg(
            F.expr(
                "sort_array(collect_list(struct(first_word, n_words, shard, slot))) AS pieces"
            ),
            F.expr("sum(n_words) = max(size) AS whole"),
        )
        return gathered.join(rows.dropDuplicates(["key"]), "key")


@dataclass(frozen=True)
class Mixer:
    """How to mix.

    `weights` maps sources to weights, with 0 for all others; or it is a sequence that is dealt, repeating, to the
    sources in code point order, null last. The sources share `budget` times the words of the corpus by weight. No
    source gives more than `max_epochs` times its words, and what it cannot give is shared among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def mix(self, documents: DataFrame) -> Mixture:
        """Draw the blocks from ``doc_id``, ``source`` and ``text``. Words are what ASCII white space separates.

        Each source gives its target, to the nearest word: the block that ends an epoch and the last block drawn may
        be short. The result depends on the rows and the seed, not on their order or partitioning.

        Null is a source like any other. A null or empty text has size 0 and is never taken, and a long one spans
        many blocks. Repeated rows and rows with equal or null ids are separate documents. An empty table gives an
        empty mixture. Other columns play no part.
        """
        sized = documents.select(
            _join_key(),
            F.col("source").cast("string"),
            F.regexp_count(sanitize_text(), F.lit(WHITESPACE_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
        with Scratch(documents.sparkSession) as scratch:
            placed = with_offsets(
                scratch.stored(sized), "offset", "size", ["source", "key"], scratch
            )
            sources = self._with_targets(scratch.stored(self._sources(placed)))
            same_source = F.col("source").eqNullSafe(F.col("name"))
            layout = stored(
                placed.join(
                    sources.withColumnRenamed("source", "name"), same_source
                ).drop("name")
            )
            # Unless stored, the slots would be taken for as small as the list of sources, and be broadcast.
            pieces = stored(self._pieces(layout, scratch.stored(self._slots(sources))))
        return Mixture(
            documents,
            layout.select("key", "source", "size", "source_size", "target", "offset"),
            pieces,
        )

    def _sources(self, placed: DataFrame) -> DataFrame:
        totals = placed.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("offset").alias("source_start")
        )
        numbered = with_row_number(
            totals, "source_number", [F.asc_nulls_last("source")]
        )
        if isinstance(self.weights, Mapping):
            named = {
                source: float(weight)
                for source, weight in self.weights.items()
                if source is not None
            }
            by_name = F.map_from_arrays(
                F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
            )
            weight = F.when(F.isnull("source"), self.weights.get(None)).otherwise(
                by_name[F.col("source")]
            )
        else:
            weight = F.lit(list(map(float, self.weights)))[
                (F.col("source_number") - 1) % len(self.weights)
            ]
        return numbered.withColumn(
            "weight", F.coalesce(weight.cast("double"), F.lit(0.0))
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Raise the words per unit of weight until the sources that are not exhausted make up for those that are."""
        most = F.col("source_size") * self.max_epochs
        level, settled = 0.0, False
        while not settled:
            exhausted = F.col("weight") * level > most
            words, given, open_weight = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(exhausted, most)),
                F.sum(F.when(~exhausted, F.col("weight"))),
            ).first()
            raised = (
                (self.budget * words - (given or 0)) / open_weight
                if open_weight
                else level
            )
            level, settled = max(level, raised), raised <= level
        return sources.withColumn(
            "target", F.least(F.col("weight") * level, most.cast("double"))
        )

    def _blocks_for(self, words: str) -> str:
        return f"(({words} + {self.block_words - 1}) div {self.block_words})"

    def _slots(self, sources: DataFrame) -> DataFrame:
        """``shard`` and ``slot`` of every draw, with its ``source_number``, ``epoch``, ``block`` and ``length``."""
        in_whole_epochs = f"(words div source_size) * {self._blocks_for('source_size')}"
        quotas = (
            sources.selectExpr(
                "source_number", "source_size", "bigint(round(target)) AS words"
            )
            .filter("words > 0")
            .withColumn(
                "draws",
                F.expr(
                    f"{in_whole_epochs} + {self._blocks_for('words % source_size')}"
                ),
            )
        )
        runs = ceil(
            (quotas.agg(F.sum("draws")).first()[0] or 1)
            / (self.shard_blocks * _SHARDS_PER_RUN)
        )
        shares = (
            quotas.withColumn("parts", F.least("draws", F.lit(runs)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .selectExpr(
                f"(part * {runs} div parts + pmod(xxhash64(source_number, {self.seed}), {runs})) % {runs} AS run",
                "source_number",
                "source_size",
                "words",
                "draws * part div parts AS first_draw",
                "draws * (part + 1) div parts - draws * part div parts AS quota",
            )
            .repartition(runs, "run")
            .groupBy("run")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(source_number, source_size, words, first_draw, quota)))"
                )
            )
        )

        def draw(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for run, share in zip(*batch.columns):
                    yield self._draw_run(run.as_py(), share.values)

        schema = "shard bigint, slot bigint, source_number bigint, epoch bigint, block bigint, length bigint"
        return map_batches(shares.toDF("run", "shares"), draw, schema)

    def _draw_run(self, run: int, shares: pa.StructArray) -> dict[str, np.ndarray]:
        random = np.random.default_rng([self.seed, run])
        *by_source, quotas = (column.to_numpy() for column in shares.flatten())
        shards = min(ceil(quotas.sum() / self.shard_blocks), _SHARDS_PER_RUN)
        counts = sample_shard_counts(quotas, shards, random)

        source_number, source_size, words, first_draw = (
            np.repeat(column, quotas) for column in by_source
        )
        epoch, index = np.divmod(
            first_draw + positions_in_runs(quotas), -(-source_size // self.block_words)
        )
        # Only full blocks change places. A short one ends its epoch, so a draw's number tells the words before it.
        full_blocks = source_size // self.block_words
        still_wanted = (
            np.minimum(source_size, words - epoch * source_size)
            - index * self.block_words
        )
        keys = splitmix64(
            splitmix64(splitmix64(source_number.astype(np.uint64)) + self.seed)
            + epoch.astype(np.uint64)
        )
        block, full = index.copy(), index < full_blocks
        block[full] = permute_indices(index[full], full_blocks[full], keys[full])

        shard = np.repeat(np.tile(np.arange(shards), len(quotas)), counts.T.ravel())
        order = np.lexsort([random.random(len(shard)), shard])
        return {
            "shard": run * _SHARDS_PER_RUN + shard[order],
            "slot": positions_in_runs(counts.sum(axis=1)),
            "source_number": source_number[order],
            "epoch": epoch[order],
            "block": block[order],
            "length": still_wanted[order].clip(max=self.block_words),
        }

    def _pieces(self, layout: DataFrame, slots: DataFrame) -> DataFrame:
        blocks = f"sequence(start div {self.block_words}, (start + size - 1) div {self.block_words})"
        return (
            layout.filter("size > 0")
            .selectExpr(
                "key",
                "offset",
                "size",
                "source_number",
                "offset - source_start AS start",
            )
            .withColumn("block", F.explode(F.expr(blocks)))
            .join(slots, ["source_number", "block"])
            .withColumn("block_start", F.expr(f"block * {self.block_words} - start"))
            .withColumn("first_word", F.expr("int(greatest(block_start, 0))"))
            .withColumn(
                "n_words", F.expr("int(least(block_start + length, size) - first_word)")
            )
            .filter("n_words > 0")
            .select(
                "shard",
                "slot",
                "epoch",
                "key",
                "offset",
                "size",
                "first_word",
                "n_words",
            )
        )
