"""Classify text quality by weak supervision: rules vote or abstain, and are weighted by their estimated accuracy.

No labels are needed. Expectation-maximization finds the accuracies that best explain where the rules agree and
disagree (Dawid and Skene, 1979), and documents are filtered on their posterior probability of being good. A single
failed rule therefore does not reject a document that passes all the others.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    index_array,
    split_on_whitespace,
    select_texts,
)
from wardlight.scratch import stored

GOOD, ABSTAIN, BAD = 1, 0, -1

# Regular expressions whose matches are counted in each text, keyed by output column.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^a-z\x20\p{L}\p{M}\x09-\x0D]",
    "n_letterless_words": r"(?<![^\x20\x09-\x0D])[^a-z\x20\p{L}\x09-\x0D]++(?![^\x20\x09-\x0D])",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_mark_runs": r"[!?#*$%&|<>=_~^]{2,}",
}
_REPEAT_NGRAM_SIZE = 3
# Prior pseudo-counts for each rule's accuracy: 8 correct votes out of 10 on either class.
_PRIOR_RIGHT, _PRIOR_WRONG = 8.0, 2.0
_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """Labeling function that votes good if its SQL `measure` is in `good`, bad if outside `tolerable`, or abstains."""

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "length": Rule("n_words", (50, 100_000), (10, inf)),
    "word_length": Rule("try_divide(word_chars, n_words)", (3, 10), (2, 15)),
    "symbols": Rule("try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    "letters": Rule("try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.2)),
    "letterless_words": Rule(
        "try_divide(n_letterless_words, n_words)", (0, 0.1), (0, 0.2)
    ),
    "capitals": Rule("try_divide(n_capital_runs, n_words)", (0, 0.1), (0, 0.3)),
    "mark_runs": Rule("try_divide(n_mark_runs, n_words)", (0, 0.01), (0, 0.1)),
    "sentence_ends": Rule("try_divide(n_ended_lines, n_lines)", (0.6, 1), (0.15, 1)),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    "repeated_words": Rule("try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)),
}


def _with_repeated_word_count(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent, so each text takes O(n log n) with no explode or shuffle. An initial sort
    of packed integers (hash in the high bits, position in the low bits) leaves few candidates for exact comparison.
    """
    ngram_sql = ", ".join(
        f"words[start + {offset}]" for offset in range(_REPEAT_NGRAM_SIZE)
    )
    # Each array read inside a lambda is referenced at least twice, which stops the optimizer from inlining it there.
    column_exprs = {
        "hashed": f"sort_array(transform(starts, start -> shiftleft(bigint(hash({ngram_sql})), 32) | start))",
        "suspects": """filter(hashed, (this, place) ->
            shiftright(this ^ get(hashed, place - 1), 32) = 0 OR shiftright(this ^ get(hashed, place + 1), 32) = 0
        )""",
        "spelled": f"""sort_array(transform(
            transform(suspects, this -> int(this & 2147483647)),
            start -> named_struct('words', concat_ws(' ', {ngram_sql}), 'start', start)
        ))""",
        "repeats": """sort_array(filter(spelled, (this, place) ->
            this.words IN (get(spelled, place - 1).words, get(spelled, place + 1).words)
        ).start)""",
        "n_repeat_words": f"""aggregate(
            transform(repeats, (start, place) -> least(get(repeats, place + 1) - start, {_REPEAT_NGRAM_SIZE})),
            0L, (total, covered) -> total + covered
        )""",
    }
    texts = texts.withColumn(
        "starts", index_array(F.size("words") - (_REPEAT_NGRAM_SIZE - 1))
    )
    for name, expr in column_exprs.items():
        texts = texts.withColumn(name, F.expr(expr))
    return texts


def measure(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that
    duplicate an earlier line, and ``n_ended_lines`` those that end in terminal punctuation.
    """
    tokenized = select_texts(documents).withColumns(
        {
            "words": split_on_whitespace("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
            ),
        }
    )
    terminated_lines = F.filter(
        "lines",
        lambda line: F.right(F.rtrim(line), F.lit(3)).rlike(
            r"[.!?。！？][\"'”’»)]?\s*$"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_ended_lines": F.size(terminated_lines),
        "n_repeat_words": F.col("n_repeat_words"),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
    }
    return _with_repeated_word_count(tokenized).select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class prior `good_share` and each rule's per-class accuracy, `on_good` and `on_bad`."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, rule_count: int) -> Self:
        """Fit the model to the ``votes`` column, running expectation-maximization until convergence.

        Only the count of each vote pattern is collected to the driver: at most ``3 ** rule_count`` rows.
        Rules are constrained to be no worse than random, which prevents label switching.
        """
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in patterns]).reshape(
            len(patterns), rule_count
        )
        counts = np.array([count for _, count in patterns], float)

        def estimate_accuracies(weights: np.ndarray, label: int) -> np.ndarray:
            n_correct = weights @ (votes == label)
            n_votes = weights @ (votes != ABSTAIN)
            return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)

        # Initialize from a conventional hard filter: a document is good if no rule votes bad.
        posterior = (votes != BAD).all(axis=1).astype(float)
        delta = inf
        while delta > _TOLERANCE:
            sensitivity = estimate_accuracies(counts * posterior, GOOD)
            specificity = np.maximum(
                estimate_accuracies(counts * (1 - posterior), BAD), 1 - sensitivity
            )
            model = cls(
                (counts @ posterior + 1) / (counts.sum() + 2), sensitivity, specificity
            )
            prior, good_llrs, bad_llrs = model._log_odds()
            updated = np.exp(
                -np.logaddexp(
                    0,
                    -(prior + (votes == GOOD) @ good_llrs + (votes == BAD) @ bad_llrs),
                )
            )
            posterior, delta = updated, np.abs(updated - posterior).max(initial=0)
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        prior, good_llrs, bad_llrs = self._log_odds()
        vote_llrs = [
            F.when(votes[i] == GOOD, float(good_llr))
            .when(votes[i] == BAD, float(bad_llr))
            .otherwise(0.0)
            for i, (good_llr, bad_llr) in enumerate(zip(good_llrs, bad_llrs))
        ]
        return 1 / (1 + F.exp(-sum(vote_llrs, F.lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the good class's prior log-odds and per-rule log-likelihood ratios (LLRs) for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )


def classify_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the `measure` columns plus the rules' ``votes``, ``good_probability`` and a ``good`` flag.

    Texts are read once, using only Spark's built-in functions.

    Every input row produces one output row and contributes to the fit, including duplicates and rows with null ids;
    empty input produces empty output. Null text is treated as empty. For a text with no words, all counts are 0,
    ratio-based rules abstain, and the probability is 0. Long texts are not truncated. A probability of at least
    `threshold` is classified as good. Other columns are ignored.
    """
    votes_df = stored(measure(documents)).withColumn(
        "votes", F.array([rule.vote() for rule in rules.values()])
    )
    probability = LabelModel.fit(votes_df, len(rules)).probability(F.col("votes"))
    scored_df = votes_df.withColumn(
        "good_probability", F.when(F.col("n_words") > 0, probability).otherwise(0.0)
    )
    return scored_df.withColumn("good", F.col("good_probability") >= threshold)
