"""Document fingerprints based on scaled MinHash (FracMinHash) sketches, using only built-in Spark SQL functions.

A sketch retains every shingle hash within a fixed fraction of the hash range (Broder, 1997; Irber et al., 2022). Its
size scales with the text, and shingles are sampled consistently across texts. The sketch of a union is therefore the
union of the sketches, and, unlike fixed-size sketches, it can estimate the containment of a short text in a long one.

A fingerprint is a struct of the sorted ``hashes`` and a ``digest`` of all the words. The digest provides an exact-match
fallback for texts too short to retain any hashes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import WORD_PATTERN

_MAX_HASH = 2**63 - 1


def fingerprint(
    text: Column, shingle_words: int = 5, fraction: float = 1 / 8
) -> Column:
    """Compute a fingerprint of the full text, sampling about ``fraction`` of its distinct shingles.

    Case and spacing are ignored. A text with fewer than ``shingle_words`` words forms a single shingle, and a text that
    is null or has no words has none. Fingerprints are only comparable if computed with the same parameters.
    """
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "shingles have at least one word, and the fraction lies in (0, 1]"
        )
    threshold = min(int(fraction * _MAX_HASH), _MAX_HASH)

    def build_sketch(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda i: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, i, shingle_words)), 1
            ),
        )
        sampled_hashes = F.sort_array(
            F.array_distinct(F.filter(hashes, lambda value: value <= threshold))
        )
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.when(F.size(words) > 0, sampled_hashes)
            .otherwise(F.array())
            .alias("hashes"),
        )

    return _let(
        F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        ),
        build_sketch,
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 5, fraction: float = 1 / 8
) -> DataFrame:
    """Add a ``fingerprint`` column with the :func:`fingerprint` of each text. Does not shuffle."""
    return docs.withColumn(
        "fingerprint", fingerprint(F.col("text"), shingle_words, fraction)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts from their fingerprints, as scores from 0 to 1.

    ``resemblance`` is the Jaccard similarity of the shingle sets, and ``containment`` is the fraction of shingles in
    ``left`` that are also in ``right``. With no hashes to compare, scores are 1 if the digests match and 0 otherwise.
    """

    def compute_ratios(overlap: Column) -> Column:
        left_size = F.size(left["hashes"])
        right_size = F.size(right["hashes"])
        totals = {
            "resemblance": left_size + right_size - overlap,
            "containment": left_size,
        }
        fallback = (left["digest"] == right["digest"]).cast("double")
        ratios = (
            F.coalesce(F.try_divide(overlap, total), fallback).alias(name)
            for name, total in totals.items()
        )
        return F.struct(*ratios)

    return _let(
        F.size(F.array_intersect(left["hashes"], right["hashes"])), compute_ratios
    )


def merge(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of two shingle sets. Merging is commutative, associative and idempotent."""
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(
        F.least(left["digest"], right["digest"]).alias("digest"), hashes.alias("hashes")
    )


def merge_group_sketches(
    fingerprints_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge sketches by group. Return one row per group and ``hash``, as a sketch may be too large for an array."""
    return fingerprints_df.select(
        *group_cols, F.explode("fingerprint.hashes").alias("hash")
    ).distinct()


def fingerprint_to_hex(col: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    return F.concat(
        F.hex(col["digest"]),
        F.lit(":"),
        F.array_join(F.transform(col["hashes"], F.hex), ","),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often lambdas in ``body`` reference it."""
    return F.transform(F.array(value), body)[0]
