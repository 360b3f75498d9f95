"""Tests for SimHash against a reference implementation, and for multi-index search against all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    lower_ascii,
    prose,
    make_docs_df,
    extract_words,
)
from tillhouse.llm.simhash import (
    HOT_BUCKET_THRESHOLD,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tillhouse.scratch import measure


def simhash(text):
    words = extract_words(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def edited_copies(count):
    words = extract_words(prose(1, 1500))
    return [
        " ".join([*words[:pos], "edit", *words[pos + 1 :]])
        for pos in range(0, 7 * count, 7)
    ]


def test_near_duplicate_groups_match_all_pairs_comparison(either_session):
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_copies(150),
        prose(2, 70_000),
        *(prose(i % 20) for i in range(50)),
    ]
    hashes = list(map(simhash, texts))
    ids = range(len(texts))
    roots = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if hamming_distance(hashes[a], hashes[b]) <= 2
        ],
    )
    expected = [
        (
            doc_id,
            hashes[doc_id],
            roots[doc_id],
            list(roots.values()).count(roots[doc_id]),
        )
        for doc_id in ids
    ]
    assert (
        collect_sorted_by_id(near_duplicate_groups(make_docs_df(either_session, texts)))
        == expected
    )
    assert len(set(hashes)) > len(set(roots.values())) + 10


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_preserve_connected_components_for_chains_and_hot_buckets(
    spark_at_scale, max_distance
):
    rng, values = random.Random(max_distance), {0, 2**63, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    for bit_range in (range(20, 44), range(32, 56), range(24)):
        center = rng.getrandbits(64)
        bit_flips = [
            rng.sample(bit_range, rng.randint(1, 5))
            for _ in range(5 * HOT_BUCKET_THRESHOLD)
        ]
        cluster = [
            center ^ sum(1 << bit for bit in flipped_bits) for flipped_bits in bit_flips
        ]
        values |= {
            *cluster,
            *(
                member ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
                for member in cluster[:40]
            ),
        }
    values = list(map(signed, values))

    fingerprints_df = spark_at_scale.createDataFrame(
        [(value,) for value in values], "simhash bigint"
    )
    edges = find_hamming_edges(measure(fingerprints_df), max_distance).collect()
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in edges)
    all_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(values, edges) == reference_components(
        values, all_edges
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(either_session):
    first_text, second_text = prose(1), prose(2)
    rows = [
        (5, first_text, "later copy"),
        (3, first_text.upper(), "kept"),
        (None, first_text, "no id"),
        (7, second_text, "kept"),
        (7, second_text, "kept"),
        (7, prose(3), "kept"),
        (None, prose(4), "kept"),
        (8, None, "kept"),
        (9, "", "no words either"),
    ]
    deduped_df = drop_near_duplicates(
        either_session.createDataFrame(
            rows, "doc_id bigint, text string, copies string"
        )
    )
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        {row for row in rows if row[2] == "kept"}, key=repr
    )
