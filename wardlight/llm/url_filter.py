"""URL filtering with allow and block rules, falling back to a Markov classifier when no rule matches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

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
    slice_text_batches,
)
from wardlight.llm.corpus import MAX_BROADCAST_ROWS, ascii_lower, sanitize_text
from wardlight.llm.scoring import (
    EMPTY_LOOKUP,
    Calibration,
    ModelTable,
    ScoreHistogram,
    make_entry,
)
from wardlight.scratch import stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A symbol is a UTF-8 byte plus one, or the URL boundary. An n-gram packs up to seven, the last in the lowest bits.
_BOUNDARY_SYMBOL = 257
_SYMBOL_BITS = 9
_HOLDOUT_MODULUS = 5


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if unmatched).

    The host follows the first ``://`` and is ASCII-lowercased; a URL without ``://`` has an empty host and path. The
    longest matching rule wins, and ties resolve to block. Rules are looked up by host suffix, with one equi-join per
    distinct number of host labels, so the per-page cost does not grow with the number of rules.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    with_matches = pages.select("page_id", sanitize_text("url")).withColumns(
        {
            "host": ascii_lower(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
            "fitting": F.array().cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
        }
    )
    rules_by_depth: dict[int, dict[str, list[Rule]]] = {}
    for rule in rules:
        rules_by_depth.setdefault(rule.host.count(".") + 1, {}).setdefault(
            rule.host, []
        ).append(rule)
    for depth, rules_by_host in rules_by_depth.items():
        rule_lists = pa.array(
            rules_by_host.values(),
            pa.list_(pa.struct(dict.fromkeys(Rule._fields, pa.string()))),
        )
        rules_df = pages.sparkSession.createDataFrame(
            pa.table({"suffix": list(rules_by_host), "rules": rule_lists})
        )
        matching_rules = F.expr(
            "filter(coalesce(rules, array()), rule -> startswith(path, rule.path))"
        )
        with_matches = (
            with_matches.join(
                rules_df,
                F.substring_index("host", ".", -depth) == rules_df.suffix,
                "left",
            )
            .withColumn("fitting", F.concat("fitting", matching_rules))
            .drop("suffix", "rules")
        )
    sort_key = "struct(length(rule.host || rule.path) AS length, rule.verdict AS verdict, rule.host || rule.path AS rule)"
    best_match = F.expr(f"array_max(transform(fitting, rule -> {sort_key}))")
    return with_matches.withColumn("best", best_match).select(
        "page_id", "url", "host", "path", "best.rule", "best.verdict"
    )


def _encode_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each symbol and end marker with its `order` predecessors. Return the n-grams and their count per URL."""
    lengths = pc.binary_length(urls).to_numpy().astype(np.int64)
    url_bytes = np.frombuffer(b"".join(urls.cast(pa.binary()).to_pylist()), np.uint8)
    symbols = np.insert(
        url_bytes.astype(np.int64) + 1, np.cumsum(lengths), _BOUNDARY_SYMBOL
    )
    positions = positions_in_runs(lengths + 1)
    ngrams = symbols.copy()
    for lag in range(1, order + 1):
        ngrams |= np.where(
            positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL
        ) << (lag * _SYMBOL_BITS)
    return ngrams, lengths + 1


def _suffix_masks(order: int) -> list[int]:
    return [(1 << (length * _SYMBOL_BITS)) - 1 for length in range(1, order + 2)]


@dataclass(frozen=True)
class MarkovPair:
    """Variable-order Markov models of accepted and rejected URLs. Both lookups have one column per class.

    `shares` holds a symbol's discounted probability given a context, and `spent` holds their sum per context. The
    remaining mass backs off to the next shorter context, so each symbol is predicted from the longest one available.
    """

    order: int
    shares: Lookup = EMPTY_LOOKUP
    spent: Lookup = EMPTY_LOOKUP

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probs = 1 / _BOUNDARY_SYMBOL
        for mask in _suffix_masks(self.order):
            probs = (
                self.shares(ngrams & mask)
                + (1 - self.spent((ngrams & mask) >> _SYMBOL_BITS)) * probs
            )
        return probs

    def keys(self, urls: pa.Array) -> np.ndarray:
        suffixes = np.unique(
            np.unique(_encode_ngrams(urls, self.order)[0])[:, None]
            & _suffix_masks(self.order)
        )
        return np.append(suffixes, suffixes >> _SYMBOL_BITS)

    def log_ratios(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's mean rejected-to-accepted log-likelihood ratio per symbol."""
        ngrams, lengths = _encode_ngrams(urls, self.order)
        unique_ngrams, inverse_indices = np.unique_inverse(ngrams)
        accepted, rejected = self.probabilities(unique_ngrams).T
        return (
            np.add.reduceat(
                np.log(rejected / accepted)[inverse_indices],
                np.cumsum(lengths) - lengths,
            )
            / lengths
        )


def _markov_entries(examples: DataFrame, order: int, min_count: int) -> DataFrame:
    """Build the lookup entries for a `MarkovPair` using Witten-Bell smoothing."""

    def count_ngrams(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, "url"):
            ngrams, lengths = _encode_ngrams(batch["url"], order)
            labels = np.repeat(
                batch["rejected"].to_numpy(zero_copy_only=False), lengths
            )
            for label in (False, True):
                unique_ngrams, counts = np.unique_counts(ngrams[labels == label])
                yield {
                    "rejected": np.full(len(unique_ngrams), label),
                    "gram": unique_ngrams,
                    "count": counts,
                }

    def make_prob_entry(field: str, key: Column, occurrences: Column) -> Column:
        prob = occurrences / F.col("total")
        rejected = F.col("rejected").cast("int")
        return make_entry(field, key, prob * (1 - rejected), prob * rejected)

    suffixes = F.array(
        [F.col("gram").bitwiseAND(mask) for mask in _suffix_masks(order)]
    )
    is_frequent = F.col("count") >= min_count
    ngram_entries = F.transform(
        "followers",
        lambda ngram: make_prob_entry("shares", ngram["gram"], ngram["count"]),
    )
    return (
        map_batches(
            examples, count_ngrams, "rejected boolean, gram bigint, count bigint"
        )
        .withColumn("gram", F.explode(suffixes))
        .groupBy("rejected", "gram")
        .agg(F.sum("count").alias("count"))
        # Group size is bounded: a context has at most one row per symbol.
        .groupBy("rejected", F.shiftright("gram", _SYMBOL_BITS).alias("context"))
        .agg(
            F.sum(F.col("count") + 1).alias("total"),
            F.sum(F.when(is_frequent, F.col("count"))).alias("spent"),
            F.collect_list(F.when(is_frequent, F.struct("gram", "count"))).alias(
                "followers"
            ),
        )
        .filter("spent > 0")
        .select(
            F.inline(
                F.array_append(
                    ngram_entries,
                    make_prob_entry("spent", F.col("context"), F.col("spent")),
                )
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """URL classifier that calibrates the log-likelihood ratio of two character models into a rejection probability."""

    models: ModelTable
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        order: int = 6,
        min_count: int = 2,
        broadcast_entries: int = MAX_BROADCAST_ROWS,
    ) -> Self:
        """Train on ``url`` and ``rejected`` with contexts of up to `order` bytes, ignoring unlabelled rows.

        Uses 80% of the URLs for training and holds out the rest for calibration. N-grams seen at least `min_count`
        times are kept; the counts of rarer ones back off to shorter contexts. Models with more than
        `broadcast_entries` entries are applied with a join, which gives the same scores. If either class is missing
        from the holdout set, every probability is 0.
        """
        if not 0 <= order < 63 // _SYMBOL_BITS:
            raise ValueError("the order must be between 0 and 6")
        examples = examples.select(
            sanitize_text("url"), F.col("rejected").cast("boolean")
        ).dropna()
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(_HOLDOUT_MODULUS)) == 0
        entries = stored(
            _markov_entries(examples.filter(~is_holdout), order, min_count)
        )
        models = ModelTable(MarkovPair(order), entries, broadcast_entries)
        scored = models.with_log_ratio(
            examples.filter(is_holdout), "log_ratio", "url", keep_text=False
        )
        return cls(
            models, Calibration.fit(ScoreHistogram.of(scored, "log_ratio", "rejected"))
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Set ``log_ratio`` and ``reject_probability`` for each ``url``."""
        scored = self.models.with_log_ratio(pages, "log_ratio", "url")
        return scored.withColumn(
            "reject_probability", self.calibration.probability(F.col("log_ratio"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return the columns of `apply_rules` and `UrlModel.score`, with a ``verdict`` for every page.

    A page with no matching rule is blocked if its rejection probability is at least `block_threshold`. If no `model`
    is given, one is trained on the pages that match a rule.

    Returns one row per input row, including duplicates and null ids; empty input gives empty output. Null URLs are
    treated as empty strings, and long URLs are not truncated. Other columns are ignored.
    """
    rule_results = apply_rules(pages, rules)
    model = model or UrlModel.fit(
        rule_results.withColumn("rejected", F.col("verdict") == BLOCK)
    )
    model_verdict = F.when(
        F.col("reject_probability") >= block_threshold, BLOCK
    ).otherwise(ALLOW)
    return model.score(rule_results).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )
