"""Score document quality with weak supervision, combining heuristic rules without labelled data.

Each rule votes for a text, votes against it or abstains. Expectation-maximisation then uses vote co-occurrence across
the corpus to estimate each rule's vote distribution on high- and low-quality texts (Dawid and Skene, 1979). Fitting
needs only the number of texts per vote pattern, and there are at most 3 ** len(rules) patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.training import sigmoid
from tillhouse.llm.words import split_words
from tillhouse.scratch import materialize

AGAINST, ABSTAIN, FOR = -1, 0, 1

# With more rules, the vote patterns might not fit in driver memory.
MAX_RULES = 12


class Rule(NamedTuple):
    """SQL predicates on the text statistics. ``against`` takes precedence, and the rule abstains if neither holds."""

    name: str
    against: str
    in_favour: str


RULES = (
    Rule("symbols", "n_symbols > 2 + 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule(
        "letters", "n_letters < 0.87 * word_chars - 20", "n_letters > 0.92 * word_chars"
    ),
    Rule(
        "prose_words",
        "n_prose_words < 0.6 * n_words - 3",
        "n_prose_words > 0.85 * n_words",
    ),
    Rule(
        "capitals",
        "n_shouted_words > 3 + 0.4 * n_words",
        "n_shouted_words < 0.1 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words - 20 AND 10 * n_words + 20",
        "word_chars BETWEEN 3.5 * n_words + 1 AND 7 * n_words",
    ),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words - 2",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "sentences",
        "n_sentence_ends NOT BETWEEN n_words / 100 - 0.5 AND n_words / 2 + 3",
        "n_sentence_ends BETWEEN n_words / 50 + 1 AND n_words / 4",
    ),
    Rule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words) - 3",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 20 + 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 3 + 0.5 * n_lines",
        "n_dup_lines < 0.1 * n_lines",
    ),
)

# Hard filter: texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Regular expressions for the character-level and word-level counts, applied to each word.
_CHAR_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_other_chars": r"[^\p{L}\p{M}]",
}
_WORD_PATTERNS = {
    "n_prose_words": r"""^[(\["'\p{Pi}¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*[)\]"'\p{Pf}]?[.,;:!?]?["\p{Pf}]?$""",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_short_words": r"^\p{L}{1,3}[.,]?$",
    "n_sentence_ends": r"""[.!?。][)"'\p{Pf}]?$""",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_WORD_PATTERNS,
)

_SLICE_BYTES = 2**20

# Prior vote distribution (against, abstain, for) on low- and high-quality texts. Its pseudocount is a few texts plus a
# fraction of the corpus. This keeps the latent classes aligned with quality even when another split would fit better.
_EXPECTED_VOTES = np.array([[0.45, 0.2, 0.35], [0.005, 0.2, 0.795]])
_BELIEF_TEXTS, _BELIEF_SHARE = 5, 0.005


@dataclass(frozen=True)
class LabelModel:
    """The high-quality class prior ``good_share`` and the conditional vote probabilities ``voting[class, rule, vote]``."""

    good_share: float
    voting: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each rule, excluding abstentions."""
        negative, positive = (
            self.voting
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = negative[:, 0] + positive[:, 2]
        incorrect = negative[:, 2] + positive[:, 0]
        return correct / (correct + incorrect)

    @property
    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log-odds that a text is high quality, and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(
            self.voting[1] / self.voting[0]
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is high quality given its votes."""
        prior, log_ratios = self.log_odds
        contributions = (
            F.lit(rule_ratios)[votes[rule_index] - AGAINST]
            for rule_index, rule_ratios in enumerate(log_ratios)
        )
        return 1 / (1 + F.exp(-sum(contributions, F.lit(prior))))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns in ``STATISTICS``, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in any trigram that occurs more than once in the text.
    """
    return with_text_columns(
        docs,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        lambda: _compute_text_statistics,
        _SLICE_BYTES,
    )


def rule_votes(rules: Sequence[Rule]) -> Column:
    """Build an array column with each rule's vote on a row of text statistics."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_exprs = (
        F.when(F.expr(rule.against), AGAINST).when(F.expr(rule.in_favour), FOR)
        for rule in rules
    )
    return F.array(*(vote.otherwise(ABSTAIN) for vote in vote_exprs))


def fit_label_model(
    votes_df: DataFrame, rule_count: int, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model to the ``votes`` column by expectation-maximisation. Empty input returns the prior."""
    patterns = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    votes = (
        pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, rule_count) - AGAINST
    )
    counts = patterns["count"].to_numpy()
    pseudocount = _BELIEF_TEXTS + _BELIEF_SHARE * counts.sum()

    model = LabelModel(0.5, _EXPECTED_VOTES[:, None, :].repeat(rule_count, axis=1))
    for _ in range(max_iterations):
        prior, log_ratios = model.log_odds
        positive_counts = counts * sigmoid(
            prior + log_ratios[np.arange(rule_count), votes].sum(axis=1)
        )
        vote_counts = [
            [np.bincount(vote_column, weights, 3) for vote_column in votes.T]
            for weights in (counts - positive_counts, positive_counts)
        ]
        vote_counts = np.array(vote_counts) + pseudocount * _EXPECTED_VOTES[:, None, :]
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        previous_probs = model.voting
        model = LabelModel(
            (positive_counts.sum() + pseudocount) / (counts.sum() + 2 * pseudocount),
            vote_probs,
        )
        if np.abs(vote_probs - previous_probs).max() < 1e-10:
            break
    return model


def judge_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, statistics, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A text is kept if it does not match ``BASE_FAILURE`` and its quality probability is at least ``min_probability``.
    Null and empty texts fail the base filter. Duplicate rows each count towards the fit.
    """
    stats_df = with_text_statistics(docs.select("doc_id", "text")).drop("text")
    votes_df = materialize(stats_df.withColumn("votes", rule_votes(rules)))
    probability = fit_label_model(votes_df, len(rules)).probability(F.col("votes"))
    scored_df = votes_df.withColumns(
        {"quality_probability": probability, "base_failed": F.expr(BASE_FAILURE)}
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = split_words(texts)
    vocabulary_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        **{
            name: pc.count_substring_regex(words.vocabulary, pattern)
            for name, pattern in _CHAR_PATTERNS.items()
        },
        **{
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    counts = {
        name: words.total(np.asarray(values)[words.ids])
        for name, values in vocabulary_stats.items()
    }
    text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in text_bytes
    ]
    return {
        **counts,
        "n_words": words.per_text,
        "n_letters": counts["word_chars"] - counts["n_other_chars"],
        "n_distinct_words": words.total(words.first_in(words.text_index)),
        "n_repeat_words": words.total(words.in_repeated_window(3)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }
