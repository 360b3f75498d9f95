"""Jobs that run each operator on a corpus directory containing ``documents.parquet`` and ``labels.parquet``.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``, so results can be
evaluated on unseen data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import settings
from tillhouse.llm.language_id import fit_dictionaries, identify_languages
from tillhouse.llm.language_model import score_texts
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.training import in_fold


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each text with a trigram model trained on 80% of the corpus. ``base_score`` is the unigram baseline."""
    held_out = in_fold(5, 1)
    return score_texts(read_documents(spark, corpus_dir), training=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each text's language using compression dictionaries built from two thirds of the corpus."""
    docs = read_documents(spark, corpus_dir)
    held_out = in_fold(3, 1)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_dictionaries(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each text for toxicity with a model trained on 80% of the labels, and list the abusive clauses."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    held_out = in_fold(5, 0)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, corpus_dir).filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence", "clauses"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each text for quality with a model trained on 75% of the labels, and include passage attention weights."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    held_out = in_fold(4, 2)
    scored_df = score_quality(
        docs, fit_quality(docs, read_labels(spark, corpus_dir).filter(~held_out))
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "attention"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Decide without labels which texts to keep, from the votes of the quality rules."""
    cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return judge_by_rules(read_documents(spark, corpus_dir)).select(
        "doc_id", *cols, "kept", "quality_probability", "votes"
    )


def pseudonymized_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with their positions."""
    df = pseudonymize(
        read_documents(spark, corpus_dir).select("doc_id", "text"),
        settings.get_pseudonym_key(spark),
    )
    return df.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def training_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per sampled document and epoch."""
    docs = read_documents(spark, corpus_dir).withColumn(
        "domain", settings.source_to_domain(F.col("source"))
    )
    sampled_df = mix_documents(docs, settings.TRAINING_MIX)
    return sampled_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )


def token_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each text as SentencePiece IDs and report whether it round-trips."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    return encode_pieces(docs, settings.get_piece_model_path(spark), verify=True).drop(
        "text"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id", "component_size")
