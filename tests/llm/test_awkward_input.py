"""Test all operators and pipeline stages on nulls, duplicates, long texts, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, prose, extract_words
from tillhouse.llm import settings
from tillhouse.llm.fingerprints import with_fingerprints
from tillhouse.llm.language_id import fit_dictionaries, identify_languages
from tillhouse.llm.language_model import score_texts
from tillhouse.llm.mixing import MixLevel, MixConfig, mix_documents
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.scratch import materialize

pytestmark = pytest.mark.filterwarnings("ignore:.*anybody can undo the pseudonyms")

CONFLICTING_COLUMNS = (
    "score Margin rejected lang_pred label toxic quality count position computed _computed row doc path identity "
    "copies copy simhash fingerprint epoch epochs n_tokens tokens domain votes kept training block pseudonyms "
    "token_ids _salt _pieces _key_hash with.dot"
).split()


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality"
    )


OPERATORS = {
    "language model": lambda docs: score_texts(docs, F.col("lang") == "en"),
    "language id": lambda docs: identify_languages(docs, fit_dictionaries(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "quality classifier": lambda docs: score_quality(
        docs, fit_quality(docs, make_labels(docs), steps=20)
    ),
    "quality rules": judge_by_rules,
    "pseudonyms": lambda docs: pseudonymize(docs, b"made-up test key"),
    "fingerprints": with_fingerprints,
    "mixing": lambda docs: mix_documents(
        docs, MixConfig([MixLevel("lang"), MixLevel("source")])
    ),
    "pieces": lambda docs: encode_pieces(
        docs, settings.get_piece_model_path(docs.sparkSession), verify=True
    ),
    "simhash": near_duplicate_groups,
}


@pytest.fixture(scope="module")
def awkward(spark_at_scale):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), prose(2), prose(3, lang="de")]
    rows = [
        (doc_id, text, "en" if doc_id % 2 else "de", "src1", 1)
        for doc_id, text in enumerate(texts)
    ]
    edge_rows = [
        (None,) * 5,
        (None, prose(4), None, None, None),
        (-(2**63), prose(5), "", "", 0),
        (2**63 - 1, *rows[-2][1:]),
    ]
    docs = spark_at_scale.createDataFrame(
        [*rows, *rows[-2:], *edge_rows], DOCUMENT_SCHEMA
    )
    # The bytes FF FE are deliberately invalid UTF-8.
    corrupt_df = docs.limit(1).withColumns(
        {"doc_id": F.lit(99), "text": F.expr("string(X'6120FFFE2062')")}
    )
    return materialize(
        docs.union(corrupt_df).select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(awkward, name):
    input_rows = awkward.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).collect()
    expected = Counter(
        row.doc_id for row in input_rows if name != "mixing" or extract_words(row.text)
    )
    result_df = OPERATORS[name](awkward)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = result_df.drop("text").collect()
    assert Counter(row.doc_id for row in rows) == expected
    assert all(value == value for row in rows for value in row), "no value may be NaN"


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_empty_result_for_empty_input(awkward, name):
    assert OPERATORS[name](materialize(awkward.limit(0))).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_all_null_columns(spark, name):
    rows = OPERATORS[name](
        spark.createDataFrame([(1, None, None, None, None)], DOCUMENT_SCHEMA)
    ).collect()
    assert len(rows) == (name != "mixing")


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_preserves_extra_columns(spark_at_scale, awkward, name, stage):
    result_df = stage(spark_at_scale, awkward, "")
    rows = result_df.drop("text").collect()
    assert rows
    if name != STAGES[-1][0]:
        assert result_df.dtypes == awkward.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "extra"
        }
    assert stage(spark_at_scale, materialize(awkward.limit(0)), "").collect() == []
