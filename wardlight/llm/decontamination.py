"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton that scans each text once."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_letters, digits

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import Batches, map_batches, slice_text_batches
from wardlight.llm.corpus import (
    extract_normalized_words,
    document_key,
    index_array,
    select_texts,
    temp_column_name,
    sanitize_text,
)
from wardlight.llm.scoring import with_score
from wardlight.scratch import Scratch, stored

# Mirrors `extract_normalized_words` on UTF-8 bytes: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()
_ORIGINAL_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"


def _normalize_text(text: str) -> tuple[str, int]:
    """Return the normalized text (a space around each word, one character per UTF-8 byte) and its word count."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    return b" ".join([b"", *words, b""]).decode("latin-1"), len(words)


class _Matcher:
    """An automaton over benchmark n-grams. Patterns are padded with spaces so they match only at word boundaries."""

    def __init__(self, ngrams: pa.Table):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._items: list[list[str]] = []
        lengths = []
        for ngram, item_id in zip(
            ngrams["window"].to_pylist(), ngrams["item_id"].to_pylist()
        ):
            pattern, length = _normalize_text(ngram)
            if pattern not in self._automaton:
                self._automaton.add_word(pattern, len(lengths))
                self._items.append([])
                lengths.append(length)
            if item_id is not None:
                self._items[self._automaton.get(pattern)].append(item_id)
        self._lengths = np.array(lengths)
        self._automaton.make_automaton()

    def any_hit(self, texts: pa.Array) -> np.ndarray:
        """Return 1 for each text that contains a benchmark n-gram, otherwise 0."""
        return np.array(
            [
                any(self._matches(_normalize_text(text)[0]))
                for text in texts.to_pylist()
            ],
            float,
        )

    def scan(self, text: str) -> tuple[int, list[tuple], list[str]]:
        """Return the word count, the spans of matched words and the IDs of the matched benchmark items."""
        normalized, n_words = _normalize_text(text)
        end_offsets, pattern_ids = np.fromiter(
            self._matches(normalized), (np.int64, 2)
        ).T
        if not len(pattern_ids):
            return n_words, [], []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("latin-1"), np.uint8) == 32
        )
        end_words = np.searchsorted(space_offsets, end_offsets)
        start_counts = np.bincount(
            end_words - self._lengths[pattern_ids], minlength=n_words + 1
        )
        is_matched = (
            np.cumsum(start_counts - np.bincount(end_words, minlength=n_words + 1)) > 0
        )
        runs = (
            np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).tolist()
        )
        word_offsets = np.fromiter(
            (word.span() for word in _ORIGINAL_WORD.finditer(text)), (np.int32, 2)
        )
        spans = [
            (start, end, word_offsets[start, 0], word_offsets[end - 1, 1])
            for start, end in runs
        ]
        return (
            n_words,
            spans,
            sorted(
                {
                    item_id
                    for i in set(pattern_ids.tolist())
                    for item_id in self._items[i]
                }
            ),
        )

    def _matches(self, normalized: str) -> Iterator[tuple[int, int]]:
        return self._automaton.iter(normalized) if self._items else iter(())


def _scan_texts(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    broadcast_matcher = texts.sparkSession.sparkContext.broadcast(matcher)

    def scan_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            n_words, spans, item_ids = zip(
                *map(broadcast_matcher.value.scan, batch["text"].to_pylist())
            )
            yield {
                "key": batch["key"],
                "n_words": n_words,
                "spans": spans,
                "item_ids": item_ids,
            }

    schema = f"key struct<doc_id: bigint, digest: bigint>, n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
    return map_batches(texts, scan_batches, schema)


def _merge_scans(first_scan: DataFrame, other_scans: Sequence[DataFrame]) -> DataFrame:
    """Combine the scan results of multiple automata, merging adjacent or overlapping spans."""
    other_matches = (
        reduce(lambda acc, df: acc.union(df), other_scans)
        .filter("size(spans) > 0")
        .groupBy("key")
        .agg(
            *(
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in ("spans", "item_ids")
            )
        )
    )
    last = "try_element_at(fused, -1)"
    merged_spans = f"""aggregate(
        sort_array(concat(spans, coalesce(more_spans, array()))),
        CAST(array() AS {_SPANS_TYPE}),
        (fused, span) -> CASE
            WHEN span.end_word <= {last}.end_word THEN fused
            WHEN span.first_word <= {last}.end_word THEN array_append(slice(fused, 1, size(fused) - 1), named_struct(
                'first_word', {last}.first_word, 'end_word', span.end_word, 'start', {last}.start, 'end', span.end
            ))
            ELSE array_append(fused, span)
        END
    )"""
    item_ids = "sort_array(array_union(item_ids, coalesce(more_item_ids, array())))"
    return first_scan.join(other_matches, "key", "left").selectExpr(
        "key", "n_words", f"{merged_spans} AS spans", f"{item_ids} AS item_ids"
    )


@dataclass(frozen=True)
class Decontaminator:
    """Detects n-gram overlap with `benchmark`, which has ``item_id`` and `fields` such as a question and an answer.

    An n-gram is `window_words` consecutive words of a field, or the entire field if it is shorter. Matching ignores
    ASCII punctuation, whitespace and case. Null and empty fields produce no n-grams, and items are deduplicated.
    N-grams from an item with a null ID still match, but report no item ID.

    All n-grams go into one automaton, which uses about 50 bytes per character in each Python worker. Above
    `automaton_chars` characters, they are sharded across several automata, one pass each, with the same result.
    """

    benchmark: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    automaton_chars: int = 5_000_000

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words), ``spans`` and sorted ``item_ids`` as strings.

        A span is a maximal run of matched words. It covers word indices ``[first_word, end_word)`` and code point
        offsets ``[start, end)`` in the original text.

        Returns one row per input row, including duplicates and rows with a null ID; empty input produces no rows.
        Null or empty texts have no words, and long texts are not truncated. Other columns are ignored.
        """
        texts = select_texts(documents).select(document_key("text"), "text")
        first_scan, *other_scans = (
            _scan_texts(texts, matcher) for matcher in self._matchers()
        )
        return (
            _merge_scans(first_scan, other_scans) if other_scans else first_scan
        ).selectExpr(
            "key.doc_id",
            "n_words",
            "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
            "spans",
            "item_ids",
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Drop the rows in which `scan` would find a match, leaving the rest unchanged."""
        hit_col = temp_column_name(documents)
        for shard, matcher in enumerate(self._matchers()):
            # Materialize between passes so that no task holds more than one automaton.
            documents = with_score(
                stored(documents) if shard else documents,
                hit_col,
                "text",
                matcher.any_hit,
            )
            documents = documents.filter(F.col(hit_col) == 0).drop(hit_col)
        return documents

    def _matchers(self) -> Iterator[_Matcher]:
        fields = F.explode(F.array([sanitize_text(field) for field in self.fields]))
        starts = index_array(
            F.greatest(F.size("words") - self.window_words + 1, F.lit(1))
        )
        ngrams = (
            self.benchmark.select(
                F.col("item_id").cast("string"), fields.alias("field")
            )
            .select("item_id", extract_normalized_words("field").alias("words"))
            .filter("size(words) > 0")
            .withColumn("start", F.explode(starts))
            .selectExpr(
                "item_id",
                f"array_join(slice(words, start + 1, {self.window_words}), ' ') AS window",
            )
            .distinct()
        )
        with Scratch(self.benchmark.sparkSession) as scratch:
            ngrams = scratch.stored(ngrams)
            n_shards = ceil(
                (ngrams.agg(F.sum(F.octet_length("window") + 2)).first()[0] or 1)
                / self.automaton_chars
            )
            for shard in range(n_shards):
                yield _Matcher(
                    ngrams.filter(
                        f"pmod(xxhash64(item_id, window), {n_shards}) = {shard}"
                    ).toArrow()
                )
