"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes for a document, votes against it, or abstains. Rule
accuracies are not configured: expectation-maximisation estimates them from rule agreement across
the corpus (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). Documents are filtered
on their posterior probability of being good, so one unreliable rule cannot veto a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from daypanel.llm.expressions import (
    WHITESPACE_CHARS,
    select_id_and_text,
    bind_once,
    split_words,
    sliding_windows,
)
from daypanel.sources.storage import materialize

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)
VotePattern = tuple[int, ...]

REPEAT_WINDOW = 8
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over :func:`compute_text_signals`. The rule abstains if neither holds."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.against), AGAINST)
            .when(expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 50", "n_words >= 200"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words", "100 * n_symbols < n_words"),
    Rule(
        "letters",
        "10 * n_letters < 8 * word_chars",
        "100 * n_letters > 93 * word_chars",
    ),
    Rule("letterless_words", "5 * n_letterless_words > n_words"),
    Rule("capitals", "10 * n_capitals > 3 * n_letters"),
    Rule("punctuation_runs", "10 * n_punctuation_runs > n_words"),
    Rule(
        "line_ends",
        "10 * n_ended_lines < 3 * n_lines",
        "10 * n_ended_lines > 8 * n_lines",
    ),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_windows", "5 * n_repeat_words > n_words"),
    Rule("variety", "n_distinct_words < 2.5 * sqrt(n_words)"),
)

# Prior probability of each vote on good and bad documents, shared by all rules. The priors break
# the symmetry between the two classes and prevent division by zero when a rule never fires.
_PRIOR_IF_GOOD = {AGAINST: 0.05, ABSTAIN: 0.50, FOR: 0.45}
_PRIOR_IF_BAD = {AGAINST: 0.40, ABSTAIN: 0.45, FOR: 0.15}
_PRIOR_WEIGHT = 0.001


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.key.isin(
                get(sorted_ngrams, index - 1).key, get(sorted_ngrams, index + 1).key
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_from_ngram_keys(keys: Column) -> Column:
        ngrams = transform(
            keys, lambda key, index: struct(key.alias("key"), index.alias("start"))
        )
        n_repeated = bind_once(
            bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(keys)) < size(keys), n_repeated).otherwise(0)

    hashes = transform(words, lambda word: xxhash64(word))
    return bind_once(
        sliding_windows(hashes, REPEAT_WINDOW, xxhash64), count_from_ngram_keys
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules, in one scan without a shuffle.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by repeated 8-grams, including the first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS)) != ""
    )
    split_docs = select_id_and_text(docs).withColumns(
        {"words": split_words("text"), "lines": lines}
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_ended_lines": count_matches(r"""[.!?…。]["'”»)]?[ \t\r]*(?:\n|\z)"""),
        "n_distinct_words": size(array_distinct("words")),
        "n_letterless_words": count_matches(r"(?:\A|\s)[^\s\p{L}]++(?!\S)"),
        "n_letters": length("text") - length(regexp_replace("text", r"\p{L}+", "")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"\p{Punct}{2,}"),
    }
    return split_docs.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in signals.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    @classmethod
    def fit(
        cls, counts: Mapping[VotePattern, int], n_rules: int, max_steps: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on document counts per vote pattern."""
        n_docs = sum(counts.values())
        frequencies = {pattern: counts[pattern] / n_docs for pattern in sorted(counts)}

        def estimate_vote_probs(
            weights: Mapping[VotePattern, float], prior: Mapping[int, float]
        ) -> list[dict]:
            tallies = [
                {v: _PRIOR_WEIGHT * prior[v] for v in VOTES} for _ in range(n_rules)
            ]
            for pattern, weight in weights.items():
                for tally, vote in zip(tallies, pattern, strict=True):
                    tally[vote] += weight
            total = sum(weights.values()) + _PRIOR_WEIGHT
            return [{vote: tally[vote] / total for vote in VOTES} for tally in tallies]

        model = cls(0.5, [_PRIOR_IF_GOOD] * n_rules, [_PRIOR_IF_BAD] * n_rules)
        for _ in range(max_steps):
            good_weights = {
                pattern: freq * model.posterior(pattern)
                for pattern, freq in frequencies.items()
            }
            bad_weights = {
                pattern: freq - good_weights[pattern]
                for pattern, freq in frequencies.items()
            }
            previous, model = model, cls(
                (sum(good_weights.values()) + _PRIOR_WEIGHT)
                / (sum(frequencies.values()) + 2 * _PRIOR_WEIGHT),
                estimate_vote_probs(good_weights, _PRIOR_IF_GOOD),
                estimate_vote_probs(bad_weights, _PRIOR_IF_BAD),
            )
            if abs(model.good_share - previous.good_share) < 1e-9:
                break
        return model

    def accuracy(self, rule_index: int) -> float:
        """Return the estimated probability that a rule is correct when it does not abstain."""
        good_probs = self.if_good[rule_index]
        bad_probs = self.if_bad[rule_index]
        p_good = self.good_share
        p_correct = p_good * good_probs[FOR] + (1 - p_good) * bad_probs[AGAINST]
        return p_correct / (
            p_correct + p_good * good_probs[AGAINST] + (1 - p_good) * bad_probs[FOR]
        )

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_index: int, vote: int) -> float:
        return math.log(self.if_good[rule_index][vote] / self.if_bad[rule_index][vote])

    def posterior(self, pattern: VotePattern) -> float:
        """Return the probability that a document with this vote pattern is good."""
        log_odds = self._prior_odds() + sum(
            self._evidence(*rule_vote) for rule_vote in enumerate(pattern)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """Return :meth:`posterior` as a column expression."""
        log_odds = lit(self._prior_odds())
        for rule_index, vote in enumerate(votes):
            log_odds += lit([self._evidence(rule_index, v) for v in VOTES])[
                vote - AGAINST
            ]
        return (1 + tanh(log_odds / 2)) / 2


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the text signals plus ``base_failed`` and a ``votes`` struct with one field per rule."""
    votes = struct(*(rule.vote().alias(rule.name) for rule in rules))
    return compute_text_signals(docs).withColumns(
        {"base_failed": expr(BASE_FAILURE_CONDITION), "votes": votes}
    )


def fit_label_model(votes_df: DataFrame) -> LabelModel:
    """Fit a label model on the full output of :func:`apply_quality_rules`.

    Only one count per vote pattern is collected to the driver. The number of patterns is bounded
    by the rule set, regardless of corpus size.
    """
    counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    return LabelModel.fit(counts, len(votes_df.schema["votes"].dataType))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the columns of :func:`apply_quality_rules` plus ``kept`` and ``quality_probability``.

    A document is kept if its probability is at least ``min_probability``, unless it fails the base
    check by having fewer than 20 words or more than 30% of its words in repeated n-grams.

    A null text is treated as empty: all its counts are 0 and it is not kept. Runtime is linear in
    text length. Rows with a null or duplicate id are scored and counted individually, identical
    texts get identical results, extra columns are ignored, and empty input returns no rows.
    """
    votes_df = materialize(apply_quality_rules(docs, rules))
    probability = fit_label_model(votes_df).posterior_column(
        [votes_df.votes[r.name] for r in rules]
    )
    is_kept = ~col("base_failed") & (probability >= min_probability)
    return votes_df.withColumns({"kept": is_kept, "quality_probability": probability})
