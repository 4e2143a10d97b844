"""Toxicity scoring using the log-likelihood ratio of two Kneser-Ney bigram models: toxic and ordinary text.

Tokens are word pieces, so inflections of a stem share its counts in any language. For class c,

    P_c(w | v) = (1 - D / n(v w)) * m_c(v w) / M_c(v)     +  backoff weight of v  *  K_c(w)
    K_c(w)     = trust * max(t_c(. w) - D, 0) / t_c(. .)  +  backoff weight       *  S(w)

where n counts occurrences, t counts the distinct pieces that precede w, and D is the discount. Every n-gram retains
its discounted class counts, scaled by a confidence weight (trust) that grows with the evidence tying it to one class.
A piece's remaining counts go to S, a continuation distribution shared by both classes. A bigram's remaining counts
are allocated to the classes according to K; m is the resulting count divided by the class's fraction of the corpus.
M is the sum of the discounted m over bigrams starting with v, plus D for each of them. This largely cancels sampling
noise between the classes, which would otherwise outweigh the few discriminative words in a text.

log(P_toxic / P_ordinary) decomposes into three weights: one for v, one for w, and one for the bigram if it was seen
in training. Models that are too large to broadcast are applied in that form.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    Batches,
    Lookup,
    map_batches,
    positions_in_runs,
    splitmix64,
    slice_text_batches,
)
from wardlight.llm.corpus import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    select_texts,
    temp_column_name,
    sanitize_text,
)
from wardlight.llm.minhash import MinHash
from wardlight.llm.scoring import (
    EMPTY_LOOKUP,
    Calibration,
    ModelTable,
    ScoreHistogram,
    make_entry,
)
from wardlight.llm.weights import Terms, text_digest, partition_indices, summed_weights
from wardlight.scratch import Scratch, eager_shuffle_cleanup, stored

PIECE_LETTERS = 5
_PIECE_BITS = 31
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_TEXT_START = 0
# Non-bigram terms use negative keys: one for the start of a text, and offsets added to non-final and final pieces.
_START_KEY, _INNER_KEYS, _LAST_KEYS = (-i << _PIECE_BITS for i in (1, 2, 3))
_CLASSES = ("ordinary", "toxic")
_CONTEXTS = tuple(f"{name}_contexts" for name in _CLASSES)
_OWN = tuple(f"own_{name}" for name in _CLASSES)
_CHANCES = tuple(f"{name}_chance" for name in _CLASSES)
_SPENT = tuple(f"spent_{name}" for name in _CLASSES)
# Count bigrams in several passes: shuffling them all with their contexts needs several times the text's disk space.
_PAIR_PARTS = 4
# Two texts collide in each band with probability equal to their Jaccard similarity.
_RESEMBLANCE = MinHash(bands=16, band_rows=1)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each letter, mark or digit code point to its lowercase code point, and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    )
    return np.fromiter(codes, np.uint32)


def hash_word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split words into pieces of up to `PIECE_LETTERS` characters and return each piece's hash and source row index."""
    letters = _build_lowercase_table().take(
        np.frombuffer(f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), np.uint32)
    )
    word_starts, word_ends = (
        (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
    )
    counts = -((word_starts - word_ends) // PIECE_LETTERS)
    positions = positions_in_runs(counts)
    starts = np.repeat(word_starts, counts) + positions * PIECE_LETTERS
    ends = np.repeat(word_ends, counts)
    hashes = (positions == 0).astype(np.uint64)
    for offset in range(PIECE_LETTERS):
        hashes = hashes * 0x9E3779B97F4A7C15 + letters.take(
            np.minimum(starts + offset, ends)
        )
    text_ends = np.searchsorted(
        starts, np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64) + 1)
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    return (splitmix64(hashes) >> (64 - _PIECE_BITS)).astype(np.int64), rows


def _previous_pieces(pieces: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.where(np.diff(rows, prepend=-1) == 0, np.roll(pieces, 1), _TEXT_START)


def _extract_terms(texts: pa.Array) -> Terms:
    pieces, rows = hash_word_pieces(texts)
    is_last = np.diff(rows, append=-1) != 0
    bigrams = _previous_pieces(pieces, rows) << _PIECE_BITS | pieces
    unigrams = pieces + np.where(is_last, _LAST_KEYS, _INNER_KEYS)
    keys = np.concatenate([bigrams, unigrams, np.full(is_last.sum(), _START_KEY)])
    return Terms(
        keys,
        np.concatenate([rows, rows, rows[is_last]]),
        np.bincount(rows, minlength=len(texts)),
    )


def _context_counts() -> list[Column]:
    """Build aggregates that count an n-gram's contexts per class and overall. Expects one row per context."""
    by_class = (
        F.count_if(F.col(name) > 0).alias(output_col)
        for name, output_col in zip(_CLASSES, _CONTEXTS)
    )
    return [*by_class, F.count("*").alias("contexts")]


def _count_pairs(examples: DataFrame, partition: int) -> DataFrame:
    """Count each (``previous``, ``piece``) bigram's occurrences and contexts per class, and its overall ``contexts``.

    Only covers bigrams in `partition`, one of `_PAIR_PARTS` disjoint key partitions.
    """

    def emit_bigrams(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            pieces, rows = hash_word_pieces(batch["text"])
            previous = _previous_pieces(pieces, rows)
            bigrams = previous << _PIECE_BITS | pieces
            indices = partition_indices(bigrams, partition, _PAIR_PARTS)
            yield {
                "pair": bigrams[indices],
                "is_toxic": batch["toxic"].to_numpy(zero_copy_only=False)[
                    rows[indices]
                ],
                "context": _previous_pieces(previous, rows)[indices].astype(np.int32),
            }

    return (
        map_batches(
            examples, emit_bigrams, "pair bigint, is_toxic boolean, context int"
        )
        .groupBy("pair", "context")
        .agg(
            F.expr("count_if(NOT is_toxic) AS ordinary"),
            F.expr("count_if(is_toxic) AS toxic"),
        )
        .groupBy("pair")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES), *_context_counts())
        .selectExpr(
            f"int(shiftright(pair, {_PIECE_BITS})) AS previous",
            f"int(pair & {_PIECE_MASK}) AS piece",
            *_CLASSES,
            *_CONTEXTS,
            "contexts",
        )
    )


def _count_pieces(bigrams: DataFrame) -> DataFrame:
    """Count the distinct predecessors of each ``piece``, per class and overall (``contexts``)."""
    return bigrams.groupBy("piece").agg(*_context_counts())


def _sum_columns(df: DataFrame, columns: Sequence[str]) -> Sequence[float]:
    return df.agg(*map(F.sum, columns)).first()


@dataclass(frozen=True)
class Smoothing:
    """Parameters for shrinking an n-gram's class counts toward the shared distribution. No n-gram is pruned.

    Evidence is the log-likelihood ratio of the n-gram being more than `min_odds` times as frequent in one class as in
    the other, versus a smaller difference. Counts get full weight at or above `min_evidence`. Below it, the weight
    decays continuously with the square of the likelihood ratio. Occurrences in the same context count once here,
    so duplicated passages do not affect the evidence.
    """

    discount: float = 0.75
    min_odds: float = 3.0
    min_evidence: float = 5.0

    def discounted(self, count: Column) -> Column:
        return F.greatest(count - self.discount, F.lit(0.0))

    def trust(self, toxic_odds: float) -> Column:
        """Return the confidence weight for a row's class counts, given the prior odds that a context is toxic."""
        ordinary, toxic = map(F.col, _CONTEXTS)

        def kl_term(p: Column, q: float) -> Column:
            return F.when(p > 0, p * F.log(p / q)).otherwise(0)

        def signed_kl(contexts: Column, odds: float) -> Column:
            p = contexts / (ordinary + toxic)
            q = odds / (1 + odds)
            return F.signum(p - q) * (kl_term(p, q) + kl_term(1 - p, 1 - q))

        divergences = signed_kl(toxic, self.min_odds * toxic_odds), signed_kl(
            ordinary, self.min_odds / toxic_odds
        )
        return F.exp(
            2
            * F.least(
                F.col("contexts") * F.greatest(*divergences) - self.min_evidence,
                F.lit(0.0),
            )
        )

    def with_own_counts(
        self, ngrams: DataFrame, count_cols: Sequence[str]
    ) -> DataFrame:
        """Add the counts that each class retains after discounting and confidence weighting."""
        ordinary, toxic = _sum_columns(ngrams, _CONTEXTS)
        retained = {
            name: F.col("trust") * self.discounted(F.col(count))
            for name, count in zip(_OWN, count_cols)
        }
        return ngrams.withColumn("trust", self.trust(toxic / ordinary)).withColumns(
            retained
        )


def _compute_continuation_probabilities(
    pieces: DataFrame, class_sizes: Sequence[int]
) -> tuple["KneserNeyPair", DataFrame]:
    """Return the models with empty lookups, and the per-class and ``shared`` probability mass of each ``piece``."""
    retained_totals = _sum_columns(pieces, _OWN)
    # Reserve one count for out-of-vocabulary pieces.
    shared_total = sum(class_sizes) - sum(retained_totals) + 1
    empty_model = KneserNeyPair(
        left_to_share=tuple(
            1 - retained / size for retained, size in zip(retained_totals, class_sizes)
        ),
        shared_by_others=1 / shared_total,
    )
    class_probs = (
        (F.col(retained) / size).alias(name)
        for name, retained, size in zip(_CLASSES, _OWN, class_sizes)
    )
    backoff_count = sum(map(F.col, _CONTEXTS)) - sum(map(F.col, _OWN))
    return empty_model, pieces.select(
        "piece", *class_probs, (backoff_count / shared_total).alias("shared")
    )


def _piece_entries(piece_probs: DataFrame) -> DataFrame:
    piece, shared = F.col("piece"), F.col("shared")
    entries = F.array(
        make_entry("piece_shares", piece, *map(F.col, _CLASSES)),
        make_entry("shared", piece, shared, shared),
    )
    return piece_probs.select(F.inline(entries))


def _class_probabilities(backoff_weights: Sequence[float]) -> list[Column]:
    """Return a piece's continuation probability K for each class."""
    return [
        F.col(name) + F.col("shared") * weight
        for name, weight in zip(_CLASSES, backoff_weights)
    ]


def _smooth_pair_counts(
    bigrams: DataFrame,
    piece_probs: DataFrame,
    backoff_weights: Sequence[float],
    class_sizes: Sequence[int],
    smoothing: Smoothing,
) -> DataFrame:
    """Return each bigram's ``total`` count, per-class K, and per-class discounted m based on its retained counts."""
    priors = [size / sum(class_sizes) for size in class_sizes]
    continuation_probs = piece_probs.select(
        "piece",
        *(
            prob.alias(name)
            for name, prob in zip(_CHANCES, _class_probabilities(backoff_weights))
        ),
    )
    marginal_prob = sum(
        F.col(prob_col) * prior for prob_col, prior in zip(_CHANCES, priors)
    )
    total = sum(map(F.col, _CLASSES))
    backoff_count = total - sum(map(F.col, _OWN))
    smoothed = (
        F.col(retained) / prior + backoff_count * (F.col(k) / marginal_prob)
        for retained, k, prior in zip(_OWN, _CHANCES, priors)
    )
    discounted = (
        (count * smoothing.discounted(total) / total).alias(name)
        for name, count in zip(_CLASSES, smoothed)
    )
    joined = bigrams.join(broadcast_if_small(continuation_probs), "piece")
    return joined.select(
        "previous", "piece", total.alias("total"), *_CHANCES, *discounted
    )


def _aggregate_context_totals(bigrams: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Sum ``occurrences``, discount mass (``set_aside``) and smoothed class counts for each ``previous`` piece."""
    total = F.col("total")
    return bigrams.groupBy("previous").agg(
        F.sum(total).alias("occurrences"),
        F.sum(total - smoothing.discounted(total)).alias("set_aside"),
        *(F.sum(name).alias(output_col) for name, output_col in zip(_CLASSES, _SPENT)),
    )


def _class_normalisers() -> list[Column]:
    """Return the normaliser M for each class, using the columns from `_aggregate_context_totals`."""
    return [F.col(name) + F.col("set_aside") for name in _SPENT]


def _pair_key() -> Column:
    return F.shiftleft(F.col("previous").cast("bigint"), _PIECE_BITS) + F.col("piece")


def _pair_entries(bigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Build lookup entries for each bigram's discounted conditional probability, and their sum per first piece."""
    bigram_entry = make_entry(
        "pair_shares",
        _pair_key(),
        *(F.col(name) / norm for name, norm in zip(_CLASSES, _class_normalisers())),
    )
    context_entry = make_entry(
        "spent_after",
        F.col("previous"),
        *(F.col(name) / norm for name, norm in zip(_SPENT, _class_normalisers())),
    )
    return (
        bigrams.join(broadcast_if_small(totals), "previous")
        .select(bigram_entry.alias("entry"))
        .union(totals.select(context_entry))
        .select("entry.*")
    )


def _compute_term_weights(
    bigrams: DataFrame,
    totals: DataFrame,
    piece_probs: DataFrame,
    backoff_weights: Sequence[float],
) -> DataFrame:
    """Compute the log-likelihood ratio weight of each `_extract_terms` key, relative to an out-of-vocabulary piece."""

    def make_term(key: Column, weight: Column, frequency: Column) -> Column:
        return F.struct(
            key.cast("bigint").alias("key"),
            weight.alias("weight"),
            frequency.alias("frequency"),
        )

    def log_ratio(ordinary: Column, toxic: Column) -> Column:
        return F.log(toxic / ordinary)

    context_weight = -F.zeroifnull(log_ratio(*_class_normalisers()))
    occurrences = F.zeroifnull("occurrences")
    piece_weight = log_ratio(
        *(
            prob / backoff
            for prob, backoff in zip(
                _class_probabilities(backoff_weights), backoff_weights
            )
        )
    )
    bigram_weight = log_ratio(
        *(
            F.col("set_aside") + F.col(name) / F.col(k)
            for name, k in zip(_CLASSES, _CHANCES)
        )
    )
    inner_term = make_term(
        F.col("piece") + _INNER_KEYS, context_weight + piece_weight, occurrences
    )
    last_term = make_term(
        F.col("piece") + _LAST_KEYS, piece_weight, F.lit(0).cast("bigint")
    )
    term_sources = (
        (
            bigrams.join(broadcast_if_small(totals), "previous"),
            [make_term(_pair_key(), bigram_weight, F.col("total"))],
        ),
        (
            piece_probs.join(totals, F.col("piece") == F.col("previous"), "left"),
            [inner_term, last_term],
        ),
        (
            totals.filter(F.col("previous") == _TEXT_START),
            [make_term(F.lit(_START_KEY), context_weight, occurrences)],
        ),
    )
    return reduce(
        DataFrame.union,
        (df.select(F.inline(F.array(*terms))) for df, terms in term_sources),
    )


@dataclass(frozen=True)
class KneserNeyPair:
    """Kneser-Ney models for both classes. The share lookups hold discounted relative frequencies, one column per class.

    `shared` holds S for every piece seen in training, and `left_to_share` is its backoff weight in each class. For
    out-of-vocabulary pieces, S cancels in the ratio of class probabilities, so `shared_by_others` covers them all.
    """

    pair_shares: Lookup = EMPTY_LOOKUP
    spent_after: Lookup = EMPTY_LOOKUP
    piece_shares: Lookup = EMPTY_LOOKUP
    shared: Lookup = EMPTY_LOOKUP
    left_to_share: tuple[float, float] = (1.0, 1.0)
    shared_by_others: float = 1.0

    @classmethod
    def fit(
        cls, examples: DataFrame, smoothing: Smoothing, broadcast_entries: int
    ) -> ModelTable:
        """Fit both models on all rows of ``text`` and ``toxic``. Only totals are collected to the driver."""
        # Sorting by the first piece makes that column compress very well.
        partitions = [
            stored(_count_pairs(examples, partition).sortWithinPartitions("previous"))
            for partition in range(_PAIR_PARTS)
        ]
        bigrams = reduce(DataFrame.union, partitions)
        pieces = stored(_count_pieces(bigrams))
        if not all(class_sizes := _sum_columns(pieces, _CONTEXTS)):
            return ModelTable(cls())
        empty_model, piece_probs = _compute_continuation_probabilities(
            smoothing.with_own_counts(pieces, _CONTEXTS), class_sizes
        )
        backoff_weights = empty_model.left_to_share
        smoothed = _smooth_pair_counts(
            smoothing.with_own_counts(bigrams, _CLASSES),
            piece_probs,
            backoff_weights,
            class_sizes,
            smoothing,
        )
        totals = stored(_aggregate_context_totals(smoothed, smoothing))
        entries = _piece_entries(piece_probs).union(_pair_entries(smoothed, totals))
        return KneserNeyTable(
            empty_model,
            entries,
            broadcast_entries,
            _compute_term_weights(smoothed, totals, piece_probs, backoff_weights),
        )

    def probabilities(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return P(piece | previous) under the ordinary and toxic models."""
        shared = self.shared(pieces)
        shared[shared == 0] = self.shared_by_others
        continuation = self.piece_shares(pieces) + shared * self.left_to_share
        return (
            self.pair_shares(previous << _PIECE_BITS | pieces)
            + (1 - self.spent_after(previous)) * continuation
        )

    def keys(self, texts: pa.Array) -> np.ndarray:
        pieces, rows = hash_word_pieces(texts)
        return np.concatenate(
            [
                [_TEXT_START],
                pieces,
                _previous_pieces(pieces, rows) << _PIECE_BITS | pieces,
            ]
        )

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean toxic-to-ordinary log-likelihood ratio per piece, or 0 if it has no words."""
        pieces, rows = hash_word_pieces(texts)
        ordinary, toxic = self.probabilities(_previous_pieces(pieces, rows), pieces).T
        lengths = np.bincount(rows, minlength=len(texts))
        return np.bincount(rows, np.log(toxic / ordinary), len(texts)) / lengths.clip(
            min=1
        )


@dataclass(frozen=True)
class KneserNeyTable(ModelTable):
    """A DataFrame-backed `KneserNeyPair`. `entries` and `weights` are two views of the same materialized counts.

    Models larger than `broadcast_entries` score texts with `summed_weights` and join the scores on a 64-bit digest.
    A table returned by `prepared_for` holds precomputed `sums` for those texts, and its `weights` are materialized.
    """

    weights: DataFrame | None = None
    sums: DataFrame | None = None

    @cached_property
    def _stored_weights(self) -> DataFrame:
        return stored(self.weights) if self.sums is None else self.weights

    def prepared_for(self, df: DataFrame, column: str) -> Self:
        """Return a table with `sums` for all texts in `column`. If already computed, only digests are shuffled."""
        digests = df.select(text_digest(column).alias("digest")).distinct()
        if (
            self.sums is not None
            and digests.join(self.sums, "digest", "anti").isEmpty()
        ):
            return self
        weights = self._stored_weights
        return replace(
            self,
            weights=weights,
            sums=summed_weights(
                df, column, _extract_terms, weights, self.broadcast_entries
            ),
        )

    def joined_by_digest(self, df: DataFrame, name: str, digest: str) -> DataFrame:
        """Join in log ratios as `name` and drop the `digest` join key. Call `prepared_for` on the texts first."""
        ordinary, toxic = self.blank.left_to_share
        ratio = F.zeroifnull(
            F.try_divide("total", "length") + float(np.log(toxic / ordinary))
        )
        ratios = self.sums.select(F.col("digest").alias(digest), ratio.alias(name))
        return df.join(broadcast_if_small(ratios), digest, "left").drop(digest)

    def with_log_ratio(
        self, df: DataFrame, name: str, column: str, keep_text: bool = True
    ) -> DataFrame:
        if self.sums is None and self.whole is not None:
            return super().with_log_ratio(df, name, column, keep_text)
        df = df.drop(name).withColumn(
            column, F.when(F.isnotnull(column), sanitize_text(column))
        )
        digest_col = temp_column_name(df) + name
        keyed = df.withColumn(digest_col, text_digest(column))
        return self.prepared_for(df, column).joined_by_digest(
            keyed if keep_text else keyed.drop(column), name, digest_col
        )


def _with_similarity_buckets(examples: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` with the MinHash LSH ``buckets`` that near-duplicates are likely to share."""

    def assign_buckets(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            buckets = _RESEMBLANCE.sketches(batch["text"])["buckets"]
            yield {"text": batch["text"], "toxic": batch["toxic"], "buckets": buckets}

    return map_batches(
        examples, assign_buckets, "text string, toxic boolean, buckets array<bigint>"
    )


def _fit_calibration(scored: DataFrame, scratch: Scratch) -> Calibration:
    """Fit a calibration curve on ``toxic`` and ``log_ratio``, using ``buckets`` to count near-duplicates as one."""
    exploded = scratch.stored(scored).selectExpr(
        "toxic", "log_ratio", "explode(buckets) AS bucket"
    )
    bucket_sizes = scratch.stored(
        exploded.groupBy("bucket").count().filter("count > 1")
    )
    with_sizes = exploded.join(
        broadcast_if_small(bucket_sizes), "bucket", "left"
    ).fillna({"count": 1})
    return Calibration.fit(
        ScoreHistogram.of(
            with_sizes, "log_ratio", "toxic", 1 / (F.col("count") * _RESEMBLANCE.bands)
        )
    )


def _has_words() -> Column:
    return F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that calibrates the log-likelihood ratio of two language models into a probability."""

    models: ModelTable
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        smoothing: Smoothing = Smoothing(),
        broadcast_entries: int = MAX_BROADCAST_ROWS,
        score_all: bool = False,
    ) -> Self:
        """Train on all documents listed in `labels`, which has columns ``doc_id`` and ``toxic`` (0 or 1).

        Texts are deduplicated for both training and calibration. Label rows with nulls are ignored, and conflicting
        labels for an id or a text resolve to toxic. If either class is missing, every score is 0. Models with more
        than `broadcast_entries` entries are applied with a join, which gives the same scores.

        Set `score_all` if these `documents` will be scored or filtered next. A model too large to broadcast is then
        joined to all of them once, and calibration and scoring reuse the result. It can still score other documents.
        """
        deduped_labels = (
            labels.select(
                F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean")
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        with Scratch(documents.sparkSession) as scratch, eager_shuffle_cleanup(
            documents.sparkSession
        ):
            labelled = select_texts(documents).join(
                broadcast_if_small(scratch.stored(deduped_labels)), "doc_id"
            )
            # Sketching in the same task as scoring would double the Python workers, which outlive their tasks.
            examples = scratch.stored(
                _with_similarity_buckets(
                    labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
                )
            )
            models = KneserNeyPair.fit(
                examples.drop("buckets"), smoothing, broadcast_entries
            )
            if score_all and models.whole is None:
                # Drop the training texts first to free disk space for the join.
                keyed = examples.select(
                    text_digest("text").alias("digest"), "toxic", "buckets"
                )
                keyed = scratch.stored(keyed, replacing=examples)
                models = models.prepared_for(select_texts(documents), "text")
                scored = models.joined_by_digest(keyed, "log_ratio", "digest")
            else:
                scored = models.with_log_ratio(
                    examples, "log_ratio", "text", keep_text=False
                )
            return cls(models, _fit_calibration(scored, scratch))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_ratio`` and ``score``, the probability of toxicity based on the text alone.

        Returns one row per input row, including duplicates and null ids; empty input gives empty output. Null texts
        and texts without words score 0. Long texts are not truncated. Other columns are ignored.
        """
        texts = select_texts(documents).withColumn("has_words", _has_words())
        scored = self.models.with_log_ratio(texts, "log_ratio", "text", keep_text=False)
        return scored.select(
            "doc_id",
            "log_ratio",
            self._score(scored.log_ratio, scored.has_words).alias("score"),
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose `score` is below `threshold`, unchanged."""
        log_ratio_col = temp_column_name(documents)
        scored = self.models.with_log_ratio(documents, log_ratio_col, "text")
        return scored.filter(
            self._score(scored[log_ratio_col], _has_words()) < threshold
        ).drop(log_ratio_col)

    def _score(self, log_ratio: Column, has_words: Column) -> Column:
        return F.when(has_words, self.calibration.probability(log_ratio)).otherwise(0.0)
