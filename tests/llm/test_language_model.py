"""Test the distributed n-gram automaton against a recursive reference implementation of the model."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    lower_ascii,
    prose,
    make_docs_df,
    extract_words,
)
from tillhouse.llm import language_model
from tillhouse.llm.backoff import Smoothing
from tillhouse.llm.language_model import score_texts

END = None


def brute_force_scores(texts, train_mask, order):
    padded = [[END, *extract_words(lower_ascii(text)), END] for text in texts]
    ngrams = [
        [tuple(tokens[max(0, i - order + 1) : i + 1]) for i in range(1, len(tokens))]
        for tokens in padded
    ]
    train_ngrams = (
        ngram
        for doc_ngrams, is_train in zip(ngrams, train_mask)
        if is_train
        for ngram in doc_ngrams
    )
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
        context_count = counts[ngram[:-1]]
        prior_mass = Smoothing.prior_scale * context_count**Smoothing.prior_growth
        return (
            (counts[ngram] + prior_mass * probability(ngram[1:]))
            / (context_count + prior_mass)
            if context_count
            else probability(ngram[1:])
        )

    return [
        (
            len(doc_ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            sum(unigram_counts),
            sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_ngrams in ngrams
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_blocks_shards_and_lanes(
    spark_at_scale, monkeypatch, order
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 700)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices("abcde", k=rng.randint(0, 700))) for _ in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *(prose(seed % 9) for seed in range(15)),
    ]
    scored_df = score_texts(
        make_docs_df(spark_at_scale, texts), F.col("doc_id") % 4 != 1, order
    )
    expected = brute_force_scores(
        texts, [doc_id % 4 != 1 for doc_id in range(len(texts))], order
    )
    assert [row[1:6] for row in collect_sorted_by_id(scored_df)] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["a", "a a", "", "", "", "", "", "", "", "", "", ""]
    bit_strings = (format(number, "b")[1:] for number in range(1, 2**12))
    all_texts = [
        " ".join("a" if bit == "1" else "unknown" for bit in bits)
        for bits in bit_strings
    ]
    scored_df = score_texts(
        make_docs_df(spark, train_texts + all_texts), F.col("doc_id") < len(train_texts)
    )
    total = sum(
        10**row.score for row in collect_sorted_by_id(scored_df)[len(train_texts) :]
    )
    assert total == pytest.approx(1, abs=1e-6)


def test_seen_word_order_scores_higher_than_reversed(spark):
    sentence = "the quick brown fox jumps over a lazy dog"
    texts = [sentence, " ".join(reversed(sentence.split())), *[sentence] * 30]
    seen_row, reversed_row, *_ = collect_sorted_by_id(
        score_texts(make_docs_df(spark, texts), F.col("doc_id") > 1)
    )
    assert seen_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert seen_row.score > seen_row.unigram_score > reversed_row.score
    assert seen_row.perplexity == pytest.approx(10 ** (-seen_row.score / 10))


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_texts(
        make_docs_df(spark, ["a b a", None]), F.lit(None).cast("boolean")
    )
    assert [row[1:6] for row in collect_sorted_by_id(scored_df)] == [
        (4, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
