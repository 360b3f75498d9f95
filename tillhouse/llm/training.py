"""Shared classifier utilities: fold assignment, bounded sampling of labelled texts, and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_earliest_records
from tillhouse.scratch import materialize
from tillhouse.session import estimate_partition_count

# Sampling takes the lowest hashes. Only about this multiple of the sample size is sorted, regardless of corpus size.
OVERSAMPLING_FACTOR = 2


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform_hash(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample at most ``size`` documents by a hash of their ids, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. For duplicate ids, the first text in sort
    order is used. Only the sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    candidates = valid_labels.filter(
        uniform_hash("doc_id") * valid_labels.count() < OVERSAMPLING_FACTOR * size
    )
    sampled = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(uniform_hash("doc_id"))
        .limit(size)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return materialize(
        get_earliest_records(texts, ["doc_id"], ["text"]).coalesce(
            estimate_partition_count(docs.sparkSession, size)
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
