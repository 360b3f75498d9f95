"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The built-in lexicon contains English function words and a few insults. Additional insults, in any language, and the
mapping from clause weights to a probability are learned from labelled documents.
"""

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.clause_grammar import ClauseGrammar, Symbol
from tillhouse.llm.training import labelled_sample, sigmoid
from tillhouse.scratch import materialize, measure

# English words by grammar symbol.
ENGLISH_WORDS = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass halfwit idiot idiots imbecile moron morons scumbag stupid",
    Symbol.INTENT: "going gonna i'll shall should wanna will we'll",
    Symbol.VIOLENCE: "hurt kill murder punch rape shoot slaughter stab strangle torture",
    Symbol.TARGET: "he he's her him she she's them they they're u ur you you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't cannot can't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    Symbol.REPORT: "alleged called claimed claims posted quoted reported said says shouted told tweeted wrote yelled",
    Symbol.QUOTE: '" « » “ ” „',
    Symbol.BREAK: ", : although but however yet",
}

_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|[",:«»“”„]""")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_DEFAULT_LEXICON_ENTRY = (Symbol.OTHER, 1.0)

# A word is a candidate insult only if at least this fraction of the distinct sampled texts containing it are toxic.
_MIN_PRECISION = 0.75
_MIN_GAIN = 1.25

# Number of candidate words collected to the driver per page. Does not affect which insults are learned.
_PAGE_WORDS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of each word's symbol and weight, plus logistic coefficients. The defaults work without training."""

    lexicon: dict[str, tuple[Symbol, float]] = field(
        default_factory=lambda: {
            word: (symbol, 1.0)
            for symbol, words in ENGLISH_WORDS.items()
            for word in words.split()
        }
    )
    coefficients: tuple[float, ...] = (-5.0, 4.0, 4.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Learn insults and coefficients from at most ``sample_size`` documents that have a ``toxic`` value in ``labels``.

    Every word in the sample is evaluated as a possible insult, with duplicate texts counted once. Returns the default
    model if there are no labelled documents.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_size)
    model = ToxicityModel()
    learned_lexicon = {
        word: (Symbol.INSULT, weight) for word, weight in _learn_insults(sample).items()
    }
    model = replace(model, lexicon={**learned_lexicon, **model.lexicon})
    scored = (
        score_toxicity(sample, model).select("evidence", "n_words", "label").toArrow()
    )
    evidence, n_words, is_toxic = (column.to_numpy() for column in scored.columns)
    return replace(
        model,
        coefficients=_calibrate(
            _build_features(evidence, n_words), is_toxic, np.array(model.coefficients)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and the columns that explain it.

    ``clauses`` lists the matched clauses as code point offsets ``start`` and ``stop`` with a ``weight``, ``evidence``
    is the sum of those weights, and ``n_words`` is the word count used to normalize it. Null and empty texts have no
    evidence and therefore get the lowest score.
    """
    schema = "score double, evidence double, n_words bigint, clauses array<struct<start:int, stop:int, weight:double>>"
    return with_text_columns(docs, schema, lambda: _Scorer(model))


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._grammar = ClauseGrammar()
        self._cues = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word, (symbol, _) in model.lexicon.items():
            if symbol in (Symbol.INSULT, Symbol.VIOLENCE):
                self._cues.add_word(word)
        self._cues.make_automaton()

    def _has_cue(self, text: str) -> bool:
        """Return whether the text contains an insult or a violent verb, which every grammar match requires."""
        return (
            len(self._cues) > 0
            and next(self._cues.iter(_normalize_text(text)), None) is not None
        )

    def _clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        for clause in _CLAUSE_PATTERN.finditer(text):
            if self._has_cue(clause[0]):
                entries = (
                    self._model.lexicon.get(token, _DEFAULT_LEXICON_ENTRY)
                    for token in _tokenize(clause[0])
                )
                if weight := self._grammar.weight(entries):
                    yield *clause.span(), weight

    def __call__(self, texts: pa.Array) -> dict:
        texts = texts.fill_null("").to_pylist()
        clauses = [
            list(self._clauses(text)) if self._has_cue(text) else [] for text in texts
        ]
        evidence = np.array(
            [sum(weight for *_, weight in matches) for matches in clauses], float
        )
        n_words = np.array([len(text.split()) for text in texts])
        score = sigmoid(_build_features(evidence, n_words) @ self._model.coefficients)
        return {
            "score": score,
            "evidence": evidence,
            "n_words": n_words,
            "clauses": clauses,
        }


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_normalize_text(text))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log-scaled evidence, and evidence density between 0 and 1."""
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            evidence / (evidence + 1 + n_words / 100),
        ]
    )


def _explode_distinct_words(sample: DataFrame) -> DataFrame:
    """Return one row for each distinct ``word`` in each document."""

    def get_distinct_words(texts: pa.Array) -> dict:
        return {
            "words": [
                [token for token in set(_tokenize(text)) if token[0].isalnum()]
                for text in texts.to_pylist()
            ]
        }

    tokenized = with_text_columns(
        sample, "words array<string>", lambda: get_distinct_words
    )
    return tokenized.select("doc_id", "label", F.explode("words").alias("word"))


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the lowest id. A text is toxic if at least half of its copies are labelled toxic."""
    text_stats = sample.groupBy(F.sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("share")
    )
    majority_labels = text_stats.select(
        "doc_id", (F.col("share") >= 0.5).cast("int").alias("label")
    )
    return sample.drop("label").join(F.broadcast(majority_labels), "doc_id")


def _find_candidate_words(texts: DataFrame) -> DataFrame:
    """Return each candidate ``word``, its smoothed ``precision`` and the ``doc_ids`` of toxic texts containing it."""
    counts = (
        _explode_distinct_words(texts)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
    )
    candidates = counts.filter(
        (F.col("toxic") > 1) & (F.col("toxic") >= _MIN_PRECISION * F.col("docs"))
    )
    words = measure(
        candidates.select(
            "word", (F.col("toxic") / (F.col("docs") + 0.5)).alias("precision")
        )
    )
    postings = _explode_distinct_words(texts.filter("label = 1")).join(
        words.broadcast_if_small(), "word"
    )
    return postings.groupBy("word", "precision").agg(
        F.collect_list("doc_id").alias("doc_ids")
    )


def _marginal_gain(
    precision: float, doc_ids: list[int], doc_weights: dict[int, float]
) -> float:
    """Return precision times the total weight of ``doc_ids``, independent of their order. Weights default to 1."""
    return precision * math.fsum(doc_weights.get(doc_id, 1.0) for doc_id in doc_ids)


def _fetch_top_candidates(
    candidates: DataFrame, selected: set[str], doc_weights: dict[int, float]
) -> list[Row]:
    """Collect the top page of unselected candidates with a ``gain`` of at least ``_MIN_GAIN``, highest first."""

    @F.arrow_udf("double")
    def gain_udf(words: pa.Array, precisions: pa.Array, doc_ids: pa.Array) -> pa.Array:
        values = [
            (
                0.0
                if word in selected
                else _marginal_gain(
                    precision, ids.values.to_numpy().tolist(), doc_weights
                )
            )
            for word, precision, ids in zip(
                words.to_pylist(), precisions.to_pylist(), doc_ids
            )
        ]
        return pa.array(values, pa.float64())

    # Mark the UDF nondeterministic so that filter pushdown cannot make Spark evaluate it twice.
    scored = candidates.withColumn(
        "gain", gain_udf.asNondeterministic()("word", "precision", "doc_ids")
    )
    return (
        scored.filter(F.col("gain") >= _MIN_GAIN)
        .orderBy(F.desc("gain"), "word")
        .take(_PAGE_WORDS)
    )


def _learn_insults(sample: DataFrame) -> dict[str, float]:
    """Select words that cover the distinct toxic texts, each weighted by its smoothed precision.

    Selection is greedy by marginal gain, with ties broken by word, and each selected word halves the weight of its
    texts. Rare words that only co-occur with insults, such as those in a toxic text with many near-duplicates, quickly
    lose their gain.

    Gains never increase, so the best word on a page is the global best as long as it ranks no lower than the page's
    last entry originally did. Spark then rescores all candidates for the next page, until none reaches ``_MIN_GAIN``.
    """
    candidates = materialize(_find_candidate_words(_deduplicate_texts(sample)))
    insults, doc_weights, has_more = {}, {}, True
    while has_more:
        heap = [
            ((-row.gain, row.word), row)
            for row in _fetch_top_candidates(candidates, set(insults), doc_weights)
        ]
        has_more = len(heap) == _PAGE_WORDS
        cutoff_rank = heap[-1][0] if has_more else (math.inf, "")
        while heap and heap[0][0] <= cutoff_rank:
            rank, row = heapq.heappop(heap)
            gain = _marginal_gain(row.precision, row.doc_ids, doc_weights)
            if (-gain, row.word) == rank:
                insults[row.word] = row.precision
                doc_weights |= {
                    doc_id: doc_weights.get(doc_id, 1.0) / 2 for doc_id in row.doc_ids
                }
            elif gain >= _MIN_GAIN:
                heapq.heappush(heap, ((-gain, row.word), row))
    return insults


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``prior``. Steps use a Hessian bound to avoid overshooting."""
    reg_param = 0.25
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + reg_param * np.eye(len(prior))
    )
    coefficients = prior.copy()
    for _ in range(500):
        errors = sigmoid(features @ coefficients) - labels
        coefficients -= inv_hessian_bound @ (
            features.T @ errors + reg_param * (coefficients - prior)
        )
    return tuple(coefficients.tolist())
