"""Test the jobs and the pipeline on the sample corpus, evaluating models on held-out documents."""

import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tillhouse.llm import jobs
from tillhouse.llm.pieces import decode_pieces
from tillhouse.llm.settings import PSEUDONYM_KEY_SETTING, get_pseudonym_key
from tillhouse.scratch import materialize
from tillhouse.session import clone_session


@pytest.fixture(scope="module")
def keyed(spark):
    return clone_session(spark, {PSEUDONYM_KEY_SETTING: "made-up test key"})


@pytest.fixture(scope="module")
def truth(spark, larger_sample_dir):
    docs = jobs.read_documents(spark, larger_sample_dir)
    labels = jobs.read_labels(spark, larger_sample_dir)
    return {row.doc_id: row for row in docs.join(labels, "doc_id", "left").collect()}


def held_out(result_df, truth, num_folds, test_fold):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % num_folds == test_fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def accuracy(pairs):
    labelled_pairs = [
        (predicted, actual) for predicted, actual in pairs if actual is not None
    ]
    return sum(predicted == actual for predicted, actual in labelled_pairs) / len(
        labelled_pairs
    )


def test_ngram_context_improves_held_out_scores(spark, larger_sample_dir, truth):
    rows = held_out(jobs.language_model_scores(spark, larger_sample_dir), truth, 5, 1)
    assert accuracy((row.score > row.base_score, True) for row in rows) > 0.8


def test_language_id_held_out_accuracy(spark, larger_sample_dir, truth):
    rows = held_out(jobs.document_languages(spark, larger_sample_dir), truth, 3, 1)
    assert accuracy((row.lang_pred, truth[row.doc_id].lang) for row in rows) > 0.98


def test_toxicity_classifier_held_out_accuracy(spark, larger_sample_dir, truth):
    rows = held_out(jobs.toxicity_scores(spark, larger_sample_dir), truth, 5, 0)
    assert accuracy((row.predicted, truth[row.doc_id].toxic) for row in rows) > 0.92


def test_quality_classifier_held_out_accuracy(spark, larger_sample_dir, truth):
    rows = held_out(jobs.quality_scores(spark, larger_sample_dir), truth, 4, 2)
    assert accuracy((row.predicted, truth[row.doc_id].quality) for row in rows) > 0.97


def test_quality_rules_agree_with_labels(spark, larger_sample_dir, truth):
    rows = (
        jobs.quality_verdicts(spark, larger_sample_dir)
        .filter("NOT base_failed")
        .collect()
    )
    assert accuracy((row.kept, truth[row.doc_id].quality) for row in rows) > 0.98


def test_replaces_pii_and_leaves_other_texts_unchanged(keyed, larger_sample_dir, truth):
    pii_pattern = re.compile(r"\S+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}")
    rows = jobs.pseudonymized_texts(keyed, larger_sample_dir).collect()
    matches = [
        (value, row.text)
        for row in rows
        for value in pii_pattern.findall(truth[row.doc_id].text)
    ]
    assert matches and not any(value in text for value, text in matches)
    assert all(
        (row.text == truth[row.doc_id].text) == (row.n_pseudonyms == 0) for row in rows
    )


def test_warns_when_pseudonym_key_is_missing(spark):
    with pytest.warns(UserWarning, match="anybody can undo"):
        get_pseudonym_key(spark)


def test_mix_matches_domain_weights_without_python_udfs_or_text_shuffle(
    spark, larger_sample_dir, capsys
):
    mix_df = jobs.training_mix(spark, larger_sample_dir)
    token_counts = Counter()
    for row in mix_df.collect():
        token_counts[row.domain] += row.tokens_taken
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.3, "reference": 0.2}, abs=1e-4
    )
    mix_df.explain()
    assert not re.search(
        "Python|Arrow|Exchange hashpartitioning", capsys.readouterr().out
    )


def test_pipeline_applies_every_stage(keyed, larger_sample_dir, truth, piece_model):
    docs = jobs.read_documents(keyed, larger_sample_dir)
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(keyed, docs, larger_sample_dir))
        texts[name] = dict(docs.select("doc_id", "text").collect())
        assert len(texts[name]) == docs.count()

    assert 0.99 * len(truth) < len(texts["language_id"]) <= len(truth)
    distinct_count = len(set(texts["language_id"].values()))
    assert (
        0.99 * distinct_count
        < len(set(texts["near_dedup"].values()))
        == len(texts["near_dedup"])
    )
    assert (
        texts["pii"].keys() == texts["near_dedup"].keys()
        and texts["pii"] != texts["near_dedup"]
    )
    assert texts["mixing"].items() < texts["pii"].items()
    decoded_df = decode_pieces(
        corpus_pipeline.run(keyed, larger_sample_dir), piece_model
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == texts["mixing"]
