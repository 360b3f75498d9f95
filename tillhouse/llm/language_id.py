"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.training import OVERSAMPLING_FACTOR, uniform_hash
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.scratch import measure

UNDETERMINED = "und"

# Limit on the combined size of the dictionaries, since they are shipped to every task.
MODEL_BYTES = 128 * 2**20

_LETTER = r"\p{L}"
_NEUTRAL_BYTES = (string.digits + string.punctuation).encode()
_SAMPLE_CHARS = 256

# The lowest level that searches the dictionary thoroughly. Faster levels have four times the error rate.
_COMPRESSION_LEVEL = 5

# Compress texts in chunks, because a long text would otherwise act as its own dictionary.
_CHUNK_BYTES = 2048

# Without compressible padding, zstandard stores short chunks uncompressed, at the same size for every dictionary.
_PADDING = bytes(64)

# Softmax temperature: saving this many bytes makes a language e times more likely.
_BYTES_PER_NAT = 1.5


def fit_dictionaries(
    docs: DataFrame, sample_size: int = 512, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` value, ordered by descending document count.

    Each dictionary is filled round-robin with excerpts from at most ``sample_size`` documents. Rows with a null
    language or no letters are ignored. Raises ValueError if there are too many languages to fit in ``MODEL_BYTES``.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select("doc_id", "lang", "text")
    lang_counts = measure(labelled_df.groupBy("lang").count())
    if lang_counts.count * dictionary_bytes > MODEL_BYTES:
        raise ValueError(
            f"{lang_counts.count} languages are too many for dictionaries of {dictionary_bytes} bytes"
        )

    joined_df = labelled_df.join(F.broadcast(lang_counts.rows), "lang").withColumn(
        "lot", uniform_hash("doc_id", "text")
    )
    sampled_df = get_top_n_per_group(
        joined_df.filter(f"lot * count < {OVERSAMPLING_FACTOR * sample_size}"),
        ["lang"],
        ["lot"],
        sample_size,
    )
    chunks = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(f"(?s).{{1,{_SAMPLE_CHARS}}}"), 0
    )
    shuffled = F.array_sort(
        F.transform(
            chunks, lambda chunk: F.struct(F.xxhash64(chunk), chunk.alias("excerpt"))
        )
    )
    exploded_df = sampled_df.select(
        "lang", F.posexplode(shuffled["excerpt"]).alias("turn", "excerpt")
    )
    deduped_df = exploded_df.groupBy("lang", "excerpt").agg(F.min("turn").alias("turn"))
    selected_df = get_top_n_per_group(
        deduped_df,
        ["lang"],
        ["turn", F.xxhash64("excerpt")],
        -(-dictionary_bytes // _SAMPLE_CHARS),
    )
    content = F.array_join(
        F.array_sort(F.collect_list(F.struct("position", "excerpt")))["excerpt"], " "
    )
    samples = dict(selected_df.groupBy("lang").agg(content).collect())

    ranked_langs = sorted(
        lang_counts.rows.collect(), key=lambda row: (-row["count"], row.lang)
    )
    normalized_samples = _normalize_texts(
        pa.array([samples[row.lang] for row in ranked_langs], pa.large_string())
    )
    return {
        row.lang: sample[:dictionary_bytes]
        for row, sample in zip(ranked_langs, normalized_samples)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add document-level language predictions to ``docs``.

    ``lang_pred`` is the language that compresses the text best, with ties broken by order in ``dictionaries``.
    ``score`` is the confidence, from 0 to 1. ``margin`` is the fraction of bytes saved relative to the runner-up, or 1
    if there is only one language. ``rejected`` is true when the margin is below ``min_margin``.

    If a text is null or has no letters, or if ``dictionaries`` is empty, the text is labelled ``und`` and rejected,
    with a score and margin of 0.
    """
    schema = "lang_pred string, score double, margin double, rejected boolean"
    model = dict(dictionaries)
    return with_text_columns(
        docs,
        schema,
        lambda: partial(_identify_batch, _build_compressors(model), min_margin),
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and remove digits, ASCII punctuation and duplicate words, which carry little language signal."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join(
            [b"", *dict.fromkeys(text.translate(None, _NEUTRAL_BYTES).split()), b""]
        )
        for text in lowered
    ]


def _build_compressors(
    dictionaries: Mapping[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    compressors = {}
    for language, content in dictionaries.items():
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            dict_size=len(content),
            source_size=_CHUNK_BYTES,
            min_match=4,
            write_content_size=0,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors[language] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
    return compressors


def _compressed_sizes(
    compressors: list[zstandard.ZstdCompressor], texts: list[bytes]
) -> np.ndarray:
    """Return each text's compressed size in bytes per dictionary, excluding per-chunk frame and padding overhead."""
    overhead = len(compressors[0].compress(_PADDING))
    sizes = np.empty((len(texts), len(compressors)))
    for i, text in enumerate(texts):
        chunks = [
            text[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        sizes[i] = [
            sum(len(compressor.compress(chunk)) - overhead for chunk in chunks)
            for compressor in compressors
        ]
    return np.maximum(sizes, 1)


def _identify_batch(
    compressors: dict[str, zstandard.ZstdCompressor], min_margin: float, texts: pa.Array
) -> dict:
    language = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    margin = np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    if compressors:
        has_letters = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        sizes = _compressed_sizes(
            list(compressors.values()), _normalize_texts(texts.filter(has_letters))
        )
        language[has_letters] = np.array(list(compressors), object)[
            sizes.argmin(axis=1)
        ]
        sizes.sort(axis=1)
        score[has_letters] = 1 / np.exp((sizes[:, :1] - sizes) / _BYTES_PER_NAT).sum(
            axis=1
        )
        margin[has_letters] = (
            1 - sizes[:, 0] / sizes[:, 1] if len(compressors) > 1 else 1
        )
        rejected[has_letters] = margin[has_letters] < min_margin
    return {
        "lang_pred": language,
        "score": score,
        "margin": margin,
        "rejected": rejected,
    }
