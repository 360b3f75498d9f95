"""Tests for the gated-attention quality classifier: gradients, held-out accuracy and passage attention weights."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    junk,
    prose,
    make_docs_df,
)
from tillhouse.llm.attention import train_attention
from tillhouse.llm.passages import NUM_FEATURES, PASSAGE_WORDS, encode_passages
from tillhouse.llm.quality_classifier import fit_quality, score_quality

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    instances = np.random.default_rng(0).normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])
    model = train_attention(instances, bag_sizes, labels, steps=5, seed=0)

    def compute_loss():
        probs = model.forward(instances, bag_sizes).probability
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            ), name
            model.weights[name][index] -= 1e-7


def test_batch_encoding_matches_individual_encoding():
    texts = [*EDGE_CASE_TEXTS, prose(1, 64), prose(2, 65), junk(3, 600)]
    features, passage_counts = encode_passages(pa.array(texts))
    individual_features = [
        encode_passages(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert passage_counts.tolist() == [1] * len(EDGE_CASE_TEXTS) + [1, 2, 10]
    assert (
        features.shape[1] == NUM_FEATURES
        and 0 <= features.min()
        and features.max() <= 1
    )
    np.testing.assert_array_equal(features, np.concatenate(individual_features))


def test_classifies_held_out_junk_and_prose(spark):
    docs_df = make_docs_df(
        spark,
        [(prose if doc_id % 3 else junk)(doc_id, 60 + doc_id) for doc_id in range(300)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = fit_quality(
        docs_df, labels_df, sample_docs=150, sample_passages=2, steps=300
    )
    held_out_rows = collect_sorted_by_id(score_quality(docs_df, model))[200:]
    assert [row.score >= 0.7 for row in held_out_rows] == [
        row.doc_id % 3 > 0 for row in held_out_rows
    ]


def test_junk_passage_gets_highest_attention_weight(spark):
    def make_text(doc_id):
        passages = [prose(10 * doc_id + i, PASSAGE_WORDS) for i in range(7)]
        if doc_id % 2:
            passages[doc_id % 7] = junk(4 * doc_id, PASSAGE_WORDS)
        return " ".join(passages)

    docs_df = make_docs_df(spark, [make_text(doc_id) for doc_id in range(240)])
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    for row in collect_sorted_by_id(
        score_quality(docs_df, fit_quality(docs_df, labels_df, steps=400))
    )[200:]:
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert (row.score < 0.5) == row.doc_id % 2
        assert row.score > 0.5 or np.argmax(row.attention) == row.doc_id % 7


def test_training_uses_all_passages_of_long_texts(spark):
    clean_passages = [prose(seed, PASSAGE_WORDS) for seed in range(200)]

    def make_text(doc_id):
        passages = clean_passages[doc_id : doc_id + 96]
        if doc_id % 2:
            # Deliberately replace one passage with synthetic junk, always at an odd index.
            passages[doc_id] = junk(4 * doc_id, PASSAGE_WORDS)
        return " ".join(passages)

    texts = [make_text(doc_id) for doc_id in range(80)]
    docs_df = make_docs_df(spark, texts)
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )
    model = fit_quality(docs_df, labels_df, steps=400)
    for row in collect_sorted_by_id(score_quality(docs_df, model))[60:]:
        assert (row.score < 0.5) == row.doc_id % 2
        assert row.score > 0.5 or np.argmax(row.attention) == row.doc_id
    np.testing.assert_allclose(
        model.center, encode_passages(pa.array(texts[:60]))[0].mean(axis=0)
    )


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs_df = make_docs_df(spark, [None, "", prose(1)])
    model = fit_quality(
        docs_df, spark.createDataFrame([(0, None), (7, 1)], LABEL_SCHEMA)
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5] * 3
