"""Test scaled MinHash sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, extract_words
from tillhouse.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    estimate_similarity,
    merge,
    merge_group_sketches,
    with_fingerprints,
)


def shingles(text):
    words = extract_words((text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def fingerprint_pairs(spark, pairs, **kwargs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return pairs_df.select(
        *(fingerprint(F.col(name), **kwargs).alias(name) for name in "ab")
    )


def compute_similarities(spark, pairs, **kwargs):
    return [
        row[0]
        for row in fingerprint_pairs(spark, pairs, **kwargs)
        .select(estimate_similarity(F.col("a"), F.col("b")))
        .collect()
    ]


def test_similarity_is_exact_when_all_hashes_are_sampled(spark):
    texts = [*filter(shingles, EDGE_CASE_TEXTS), prose(1), prose(1, 60), prose(2)]
    pairs = [(a, b) for a in texts for b in texts]
    sets = [(shingles(a), shingles(b)) for a, b in pairs]
    assert compute_similarities(spark, pairs, fraction=1) == [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in sets
    ]


def test_containment_detects_short_text_in_much_longer_text(spark):
    short = prose(1, 1500)
    other = prose(2, 1500)
    long = prose(3, 150_000)
    contained, partial, disjoint = compute_similarities(
        spark,
        [(text, f"{long} {short}") for text in (short, f"{short} {other}", other)],
    )
    assert contained.containment == 1 and contained.resemblance == pytest.approx(
        0.01, abs=0.004
    )
    assert partial.containment == pytest.approx(0.5, abs=0.08)
    assert disjoint.containment < 0.02


def test_smaller_fraction_samples_proportional_subset_of_hashes(spark):
    pairs = [(prose(1, 20_000), "")]
    all_hashes, sampled_hashes = (
        fingerprint_pairs(spark, pairs, fraction=fraction).first().a.hashes
        for fraction in (1, 1 / 8)
    )
    assert sampled_hashes == [value for value in all_hashes if value <= 2**60]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.1)


def test_empty_sketches_match_only_when_normalized_texts_are_equal(spark):
    pairs = [
        (None, ""),
        ("One two", "one\tTWO"),
        ("one two", "one three"),
        ("", prose(1)),
    ]
    assert compute_similarities(spark, pairs, fraction=1e-9) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]
    hex_matches_df = fingerprint_pairs(spark, pairs).select(
        fingerprint_to_hex(F.col("a")) == fingerprint_to_hex(F.col("b"))
    )
    assert [row[0] for row in hex_matches_df.collect()] == [True, True, False, False]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = extract_words(prose(1, 3000))
    chunks = (" ".join(words[:1004]), " ".join(words[1000:]))
    expected_hashes = fingerprint_pairs(spark, [(" ".join(words), "")]).first().a.hashes
    a, b = F.col("a"), F.col("b")
    merged_ab, merged_ba = (
        fingerprint_pairs(spark, [chunks])
        .select(merge(a, b), merge(b, merge(a, a)))
        .first()
    )
    assert merged_ab == merged_ba and merged_ab.hashes == expected_hashes
    docs = with_fingerprints(
        spark.createDataFrame(
            [("book", chunk) for chunk in chunks], "source string, text string"
        )
    )
    assert (
        sorted(row.hash for row in merge_group_sketches(docs, ["source"]).collect())
        == expected_hashes
    )
