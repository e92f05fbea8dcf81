"""Quality filtering by weak supervision, using only Spark built-in functions.

Each rule votes that a document is good or bad, or abstains. No labels are needed: each rule's
accuracy is estimated from the rules' agreement by expectation-maximisation (Dawid and Skene,
1979). Documents are filtered on their posterior probability of being good given all votes, so one
unreliable rule cannot reject a document that the others accept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.llm.tables import ROW, pack_row, unpack_row, sanitize_text
from showlens.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# In a short text, one or two stray lines or symbols can produce a high ratio by chance.
MIN_VIOLATIONS = 3
# The model is fitted to the counts of the vote patterns, of which there are at most 3 ** rules.
MAX_RULES = 12

# Priors, and their weight as a pseudo-count of documents. They break the symmetry between the good
# and bad classes, and dominate the estimates when there are only a few documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY = {GOOD: 0.99, BAD: 0.5}
PRIOR_WEIGHT = 20

_BLANK = r"\x20\x09-\x0D"
_LOWER_CASE_RUN = r"\p{Ll}[\p{Ll} ]*\p{Ll}"

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Rule:
    """A labelling rule that compares the ratio of two statistics with a good and a bad threshold.

    It abstains if the ratio is between the thresholds or undefined, or if a bad ratio is based on
    fewer than ``MIN_VIOLATIONS`` occurrences.
    """

    counted: str
    per: str
    good_up_to: float
    bad_from: float

    def vote(self, statistics: Column) -> Column:
        ratio = F.try_divide(statistics[self.counted], statistics[self.per])
        is_bad = (ratio >= self.bad_from) & (statistics[self.counted] >= MIN_VIOLATIONS)
        return (
            F.when(ratio <= self.good_up_to, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)
        )


RULES = (
    Rule("n_symbols", "n_words", 0.02, 0.1),
    Rule("n_capitals", "word_chars", 0.1, 0.4),
    Rule("n_non_letters", "word_chars", 0.08, 0.25),
    Rule("n_letterless_words", "n_words", 0.05, 0.2),
    Rule("n_doubled_signs", "n_words", 0.02, 0.2),
    Rule("n_dup_lines", "n_lines", 0.05, 0.3),
    Rule("n_repeat_words", "n_words", 0.02, 0.15),
    Rule("n_echoed_words", "n_words", 0.08, 0.3),
    Rule("word_chars", "n_words", 10, 15),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[Votes, int], rule_count: int, max_iter: int = 100
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count per vote pattern."""
        prior = {
            label: [accuracy] * rule_count for label, accuracy in PRIOR_ACCURACY.items()
        }
        model = cls(PRIOR_GOOD_SHARE, prior)
        for _ in range(max_iter):
            good_counts = {
                votes: n * model.probability(votes)
                for votes, n in pattern_counts.items()
            }
            bad_counts = {
                votes: n - good_counts[votes] for votes, n in pattern_counts.items()
            }
            good_share = _smoothed_rate(
                sum(good_counts.values()),
                sum(pattern_counts.values()),
                PRIOR_GOOD_SHARE,
            )
            accuracy = {
                label: [_rule_accuracy(counts, i, label) for i in range(rule_count)]
                for label, counts in ((GOOD, good_counts), (BAD, bad_counts))
            }
            converged = abs(good_share - model.good_share) < 1e-10
            model = cls(good_share, accuracy)
            if converged:
                break
        return model

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, clamped so it never favours the opposite class."""
        if vote == ABSTAIN:
            return 0.0
        p_correct = self.accuracy[vote][rule_index]
        p_error = 1 - self.accuracy[-vote][rule_index]
        return vote * max(math.log(p_correct / p_error), 0.0)

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def posterior(self, votes: Column) -> Column:
        """Return ``probability`` as a column expression."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index in range(len(self.accuracy[GOOD])):
            evidence = F.lit(
                [self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``text_statistics`` fields, plus votes, good_probability, base_failed and kept.

    ``base_failed`` flags documents with under 10 words, or with over 20% of their words in repeated
    windows. These are always rejected; the rest are kept if they reach ``min_probability``. The
    statistics are computed once and materialized with the ``carry`` columns (all by default).

    Null or empty text has all-zero statistics and fails. Each row is evaluated and counted
    separately, so null IDs and duplicate rows need no special handling. An empty input returns an
    empty result.
    """
    votes = _rule_votes(rules)
    statistics = F.col("statistics")
    row = pack_row() if carry is None else F.struct(*carry).alias(ROW)
    votes_df = materialize(
        _with_statistics(documents, row), "text-statistics"
    ).withColumn("votes", votes)
    return unpack_row(
        votes_df,
        **{
            name: statistics[name]
            for name in votes_df.schema["statistics"].dataType.names
        },
        votes=F.col("votes"),
        **_fit_and_score_votes(votes_df, len(rules), min_probability),
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with only their original columns.

    Statistics are computed twice, once to fit the rule weights and once to apply them. This avoids
    shuffling the corpus or copying it to the shared folder.
    """
    votes_df = _with_statistics(documents, pack_row()).withColumn(
        "votes", _rule_votes(rules)
    )
    return unpack_row(
        votes_df.filter(
            _fit_and_score_votes(votes_df, len(rules), min_probability)["kept"]
        )
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - n_words, and word_chars: the number of code points in those words
    - n_symbols (any of ``#*$%&|<>``), n_capitals and n_non_letters: characters in words
    - n_doubled_signs: runs of punctuation or symbols such as ``!!`` or ``$$$``
    - n_letterless_words, and n_echoed_words: words equal to the previous word
    - n_lines: non-blank lines, and n_dup_lines: those that duplicate an earlier line
    - n_repeat_words: words in a five-word window that occurs more than once
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(parts["outline"], F.lit(pattern))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{_BLANK}]"),
            "n_doubled_signs": count_matches("[!?#*$%&|]{2,}"),
            "n_letterless_words": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
            "n_echoed_words": F.size(
                F.filter(words, lambda w, i: w == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_text(full_text: Column) -> Column:
        words = F.array_remove(F.split(full_text, f"[{_BLANK}]"), "")
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(f"[^{_BLANK}]")
        )
        # Most text is lowercase words. Collapsing each run of them to one letter greatly shortens
        # the regex input while preserving all capitals, symbols and letterless words.
        collapsed = F.regexp_replace(full_text, _LOWER_CASE_RUN, "a")
        return F.struct(
            collapsed.alias("outline"), words.alias("words"), lines.alias("lines")
        )

    return _eval_once(_eval_once(text, split_text), compute_counts)


def _with_statistics(documents: DataFrame, row: Column) -> DataFrame:
    """Add statistics via ``explode`` so the optimizer cannot inline them into each filter."""
    statistics = F.explode(F.array(text_statistics(sanitize_text())))
    return documents.select(row, statistics.alias("statistics"))


def _rule_votes(rules: Sequence[Rule]) -> Column:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules, got {len(rules)}")
    return F.array(*(rule.vote(F.col("statistics")) for rule in rules))


def _fit_and_score_votes(
    votes_df: DataFrame, rule_count: int, min_probability: float
) -> dict[str, Column]:
    """Fit the label model to the votes of all rows and return the result columns by name."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, rule_count
    )
    probability = model.posterior(F.col("votes"))
    n_words = F.col("statistics.n_words")
    n_repeat_words = F.col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~base_failed & (probability >= min_probability)
    return {
        "good_probability": probability,
        "base_failed": base_failed,
        "kept": passes_filter,
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting within each row to avoid a shuffle.

    If all window hashes are distinct there are no repeats, so the window strings are never built.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            previous, following = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (item["window"] == previous) | (item["window"] == following)

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return F.least(F.get(repeat_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(repeat_starts, count_until_next),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window_words(start)))
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", *get_window_words(start))
    )
    indexed = F.arrays_zip(windows.alias("window"), starts.alias("start"))
    return (
        F.when(F.size(words) < REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            _eval_once(
                _eval_once(F.sort_array(indexed), find_repeat_starts),
                count_covered_words,
            )
        )
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark otherwise recomputes it per lambda element."""
    return F.transform(F.array(value), func)[0]


def _rule_accuracy(
    pattern_counts: Mapping[Votes, float], rule_index: int, label: int
) -> float:
    """Return a rule's smoothed accuracy on one class, ignoring abstentions."""
    n_correct = sum(
        n for votes, n in pattern_counts.items() if votes[rule_index] == label
    )
    n_votes = sum(
        n for votes, n in pattern_counts.items() if votes[rule_index] != ABSTAIN
    )
    return _smoothed_rate(n_correct, n_votes, PRIOR_ACCURACY[label])


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * PRIOR_WEIGHT) / (trials + PRIOR_WEIGHT)
