"""Shingling, MinHash sketches, and sketch-based candidate filters applied before exact set comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardlight.llm.batches import splitmix64

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>, signature binary, parities binary"

_PARITY_BITS = 2048
_SHINGLE_BATCH_SIZE = 256


def _to_byte_matrix(column: pa.Array) -> np.ndarray:
    """Convert equal-length byte strings to a uint8 matrix with one row per value."""
    width = len(column[0].as_py())
    fixed = column.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketch computation for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. A signature has `bands` * `band_rows` MinHash values. With the defaults, a pair exactly at the
    threshold shares no band with probability 5e-6, and is rejected by the signature filter with probability
    `signature_risk`. At a similarity of 0.8, the false negative rate is 5e-8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    band_rows: int = 4
    signature_risk: float = 1e-6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as sorted 64-bit hashes.

        Texts are lowercased (A-Z only) and split on ASCII whitespace. A non-blank text with fewer than
        `shingle_words` words produces a single shingle.
        """
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        encoded = words.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
        shingles = hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        for offset in range(1, self.shingle_words):
            shingles = splitmix64(shingles[:-1]) + hashes[offset:]
        for row, (start, stop) in enumerate(pairwise(words.offsets.to_pylist())):
            if stop - start == 1 and not words[row][0].as_py():
                yield np.zeros(0, np.uint64)
            elif stop - start < self.shingle_words:
                yield np.array([xxh3_64_intdigest(hashes[start:stop])], np.uint64)
            else:
                doc_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                yield doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash values of a shingle set, using hash functions ``a * x + b`` modulo 2**64 with odd a."""
        multipliers, increments = self._hash_functions
        min_hashes = np.full(len(multipliers), ~np.uint64(0))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def sketches(self, texts: pa.Array) -> dict:
        """Compute the `SKETCH_SCHEMA` columns for a batch of texts.

        Identical shingle sets have the same fingerprint. There is one LSH bucket per band, and the signature keeps
        one byte of each MinHash value. The parities are a bitmap over 2,048 hash bins, with a bit set for each bin
        that holds an odd number of shingles.
        """
        sets = list(self.shingle_sets(texts))
        min_hashes = splitmix64(np.array([self.minima(shingles) for shingles in sets]))
        buckets = min_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        bin_counts = (
            np.bincount(shingles.view(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS)
            for shingles in sets
        )
        return {
            "n_shingles": list(map(len, sets)),
            "fingerprint": list(map(xxh3_128_digest, sets)),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.bands, buckets
            ),
            "signature": list(map(bytes, min_hashes.astype(np.uint8))),
            "parities": [
                np.packbits(counts.astype(np.uint8) & 1).tobytes()
                for counts in bin_counts
            ],
        }

    @cached_property
    def min_agreements(self) -> int:
        """Required number of signature matches, limiting false negatives at the threshold to `signature_risk`."""
        n, p = self.bands * self.band_rows, self.threshold
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.signature_risk for probability in binomial_cdf)

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        counters = np.arange(1, 2 * self.bands * self.band_rows + 1, dtype=np.uint64)
        multipliers, increments = splitmix64(splitmix64(counters) + self.seed).reshape(
            2, -1
        )
        return multipliers | 1, increments


class SketchTable:
    """A batch of document sketches held as NumPy arrays for vectorized comparison."""

    def __init__(self, batch: pa.RecordBatch, minhash: MinHash):
        self._minhash = minhash
        self._sizes = batch["n_shingles"].to_numpy()
        self._signatures = _to_byte_matrix(batch["signature"])
        self._parities = _to_byte_matrix(batch["parities"]).view(np.uint64)

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row index pairs that pass the size, parity and signature filters.

        The size difference and the Hamming distance between parity bitmaps are both lower bounds on the size of
        the symmetric difference of two shingle sets.
        """
        num, denom = self._minhash.threshold.as_integer_ratio()
        n_left = self._sizes[left]
        n_right = self._sizes[right]
        hamming_dist = np.bitwise_count(
            self._parities[left] ^ self._parities[right]
        ).sum(axis=1, dtype=np.int64)
        mask = np.maximum(hamming_dist, abs(n_left - n_right)) * (denom + num) <= (
            n_left + n_right
        ) * (denom - num)
        n_matches = (self._signatures[left[mask]] == self._signatures[right[mask]]).sum(
            axis=1
        )
        mask[mask] = n_matches >= self._minhash.min_agreements
        return mask
