"""Classify document quality with multiple-instance learning: a text is a bag of passages, labelled at the bag level."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.attention import GatedAttention, train_attention
from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.passages import NUM_FEATURES, encode_passages
from tillhouse.llm.training import labelled_sample
from tillhouse.llm.words import positions_in_runs

_SLICE_BYTES = 2**20


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_passages: int | None = None,
    steps: int = 1000,
    seed: int = 0,
) -> GatedAttention:
    """Train the passage encoder, attention and output layers on the ``quality`` values in ``labels``.

    Training uses at most ``sample_docs`` documents and by default all of their passages, since a single passage may
    explain a label. If no document is labelled, the model scores every text 0.5.

    For homogeneous texts, set ``sample_passages`` to use at most that many evenly spaced passages per document.
    """

    def encode_bags(texts: pa.Array) -> dict:
        features, sizes = encode_passages(texts)
        sample_sizes = (
            sizes if sample_passages is None else np.minimum(sizes, sample_passages)
        )
        sample_offsets = (
            positions_in_runs(sample_sizes)
            * sizes.repeat(sample_sizes)
            // sample_sizes.repeat(sample_sizes)
        )
        row_indices = (np.cumsum(sizes) - sizes).repeat(sample_sizes) + sample_offsets
        return {
            "bag": np.split(
                features[row_indices].ravel(),
                np.cumsum(sample_sizes)[:-1] * NUM_FEATURES,
            )
        }

    sample_df = labelled_sample(docs, labels, "quality", sample_docs)
    encoded_df = with_text_columns(
        sample_df, "bag array<float>", lambda: encode_bags, _SLICE_BYTES
    )
    table = encoded_df.select("doc_id", "bag", "label").toArrow().sort_by("doc_id")
    instances = pc.list_flatten(table["bag"]).to_numpy().reshape(-1, NUM_FEATURES)
    bag_sizes = pc.list_value_length(table["bag"]).to_numpy() // NUM_FEATURES
    return train_attention(instances, bag_sizes, table["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the probability that each text is high quality, predicted from all of its passages.

    ``attention`` lists each passage's weight in the prediction; the weights sum to 1. A null or empty
    text is scored as one empty passage.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, sizes = encode_passages(texts)
        output = model.forward(features, sizes)
        attention = np.split(output.attention.astype(np.float32), np.cumsum(sizes)[:-1])
        return {"score": output.probability, "attention": attention}

    return with_text_columns(
        docs, "score double, attention array<float>", lambda: score_batch, _SLICE_BYTES
    )
