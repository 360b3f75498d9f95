"""Corpus pipeline from raw documents to token IDs: language ID, near-deduplication, pseudonymization, mixing, encoding.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. Run it as ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import settings
from tillhouse.llm.jobs import read_documents
from tillhouse.llm.language_id import fit_dictionaries, identify_languages
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import materialize
from tillhouse.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and set ``lang`` to that prediction.

    The model is trained on the input's own ``lang`` column, so the result is empty if that column is all null. Null
    texts and texts with no letters are dropped.
    """
    predictions_df = identify_languages(_pack_row(docs), fit_dictionaries(docs))
    return _unpack_row(predictions_df.filter("NOT rejected"), lang="lang_pred")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    pseudonymized_df = pseudonymize(_pack_row(docs), settings.get_pseudonym_key(spark))
    return _unpack_row(pseudonymized_df, text="text", n_chars="bigint(length(text))")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents without replacement. Texts with no words are dropped; null counts as its own source."""
    with_domain_df = _pack_row(docs, "lang", "source").withColumn(
        "domain", settings.source_to_domain(F.col("source"))
    )
    return _unpack_row(mix_documents(with_domain_df, settings.SINGLE_EPOCH_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count and round-trip check result. Null texts get null IDs."""
    texts_df = docs.select("doc_id", "lang", "source", "text")
    return encode_pieces(
        texts_df, settings.get_piece_model_path(spark), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, plus the full row as a struct so the operator cannot overwrite its columns."""
    return docs.select("doc_id", "text", *extra_columns, F.struct("*").alias("row"))


def _unpack_row(df: DataFrame, **overrides: str) -> DataFrame:
    names = df.schema["row"].dataType.names
    columns = (
        F.expr(overrides[name]) if name in overrides else df["row"][name]
        for name in names
    )
    return df.select(*columns).toDF(*names)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
