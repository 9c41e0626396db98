"""Quality filtering by weak supervision, with rule accuracies estimated from their agreement.

Each rule is a labelling function that votes good, votes bad or abstains. No single rule decides the
outcome, and no labelled data is needed. Expectation-maximisation (EM) estimates the fraction of good
documents and each rule's accuracy from the votes on the whole corpus. The fitted model then maps a
document's votes to the probability that it is good.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.frames import select_id_and_text, filter_by_doc_keys, text_hash
from topuplens.llm.text_signals import with_signals
from topuplens.workspace import staged


@dataclass(frozen=True)
class Rule:
    """Labelling function defined by SQL predicates on `with_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_distinct_stop_words < 2",
        good="n_distinct_stop_words >= 5",
    ),
    Rule("sentence_ends", bad="n_ended_lines < 0.2 * n_lines"),
    Rule("separators", bad="n_bare_marks > 0.2 * n_words"),
    Rule(
        "symbols",
        bad="n_symbols > 0.1 * n_words",
        good="n_symbols = 0 AND n_outbursts = 0",
    ),
    Rule("word_length", bad="word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("outbursts", bad="n_outbursts > 0.05 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.35 * n_words"),
)

# Reject texts that are too short to score or mostly repetition, regardless of their votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Fitting collects one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Accuracy prior, equivalent to pseudo-counts of 7 correct votes out of 10 for each rule.
PRIOR_ACCURACY, PRIOR_VOTES = 0.7, 10
MOST_ITERATIONS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Label model that assumes independent rule errors and a fixed accuracy per rule when it votes."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the document counts per vote pattern."""
        model = cls(0.5, (PRIOR_ACCURACY,) * n_rules)
        for _ in range(MOST_ITERATIONS):
            prev_model = model
            model = model._improved(sorted(pattern_counts.items()))
            if (
                math.dist(
                    (prev_model.good_share, *prev_model.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Column) -> Column:
        return 1 / (1 + F.exp(-self._log_odds(votes)))

    def _log_odds(self, votes: Column | Sequence[int]) -> Column | float:
        return _logit(self.good_share) + sum(
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> "LabelModel":
        n_good, n_documents = 1.0, 2
        n_correct = [PRIOR_ACCURACY * PRIOR_VOTES] * len(self.accuracies)
        n_votes = [PRIOR_VOTES] * len(self.accuracies)
        for votes, count in pattern_counts:
            p_good = 1 / (1 + math.exp(-self._log_odds(votes)))
            n_good = n_good + count * p_good
            n_documents = n_documents + count
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_correct[rule_index] += count * (
                        p_good if vote > 0 else 1 - p_good
                    )
                    n_votes[rule_index] += count
        # Floor accuracy at 0.5 so that a worse-than-chance rule is ignored rather than inverted.
        accuracies = tuple(
            max(correct / total, 0.5) for correct, total in zip(n_correct, n_votes)
        )
        return LabelModel(n_good / n_documents, accuracies)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `text_hash`, signal counts, `votes`, `quality`, `base_failed` and `kept` per row.

    `quality` is the posterior probability that the document is good. A row is kept if its quality is
    at least `threshold` and it passes the base check, which null or empty text always fails. Duplicate
    rows each count in the fit and get the same result. `doc_id` is passed through and may be null or
    duplicated; other columns are ignored. Long texts are not truncated. Empty input returns an empty
    result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals_df = staged(
        with_signals(select_id_and_text(docs, text_hash().alias("text_hash")))
    )
    votes_df = signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    return votes_df.withColumns(
        {
            "quality": model.probability(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `judge_quality`, preserving all input columns."""
    return filter_by_doc_keys(
        docs, judge_quality(docs, rules, threshold).filter("NOT kept"), "left_anti"
    )
