"""SimHash near-duplicate detection using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each fingerprint is split into two segments, each used as a hash table key. Two fingerprints within a few bits of each
other are very close in at least one segment, so probing a small Hamming ball around each segment finds every neighbour.
Candidates are then verified on the full Hamming distance. Texts are read once and never shuffled, and fingerprints are
deduplicated before the search.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_columns
from tillhouse.operators.columns import coalesce_for_row_count
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_earliest_records, get_top_n_per_group
from tillhouse.scratch import Measured, measure

# Buckets with more fingerprints than this skip pairwise comparison and are searched on the full fingerprint instead.
HOT_BUCKET_THRESHOLD = 32

_BITS = 64
_SEGMENT_BITS = 32
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``simhash`` column. A bit is set if it is set in over half of the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces, and every occurrence counts. A
    shorter text forms a single shingle. Null texts and texts without words get the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return {"simhash": [_simhash(text, shingle_words) for text in encoded]}

    return with_text_columns(docs, "simhash bigint", lambda: compute_fingerprints)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``simhash``, ``component_id`` and ``component_size``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Texts without words get no special handling. Duplicate rows are
    preserved, and a component's id is null only if all its documents have null ids.
    """
    hashed = with_simhash(docs.select("doc_id", "text"), shingle_words).drop("text")
    return _assign_duplicate_groups(hashed, max_distance).drop("group_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on the id are broken by a hash, and only one copy of a duplicated row is kept.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")
    ).alias("identity")
    hashed = with_simhash(docs.select("doc_id", "text", doc_key), shingle_words).drop(
        "text"
    )
    candidates = (
        _assign_duplicate_groups(hashed, max_distance)
        .groupBy("group_id", "identity")
        .agg(F.count("*").alias("copies"))
    )
    canonical = measure(
        get_earliest_records(candidates, ["group_id"], ["identity"]).drop("group_id"),
        most=F.max("copies"),
    )

    deduped = join_lookup(
        docs.select(F.struct("*").alias("row"), doc_key),
        canonical,
        ["identity"],
        ["identity"],
        how="inner",
    )
    if (canonical.observed["most"] or 1) > 1:
        duplicates = deduped.filter("copies > 1")
        deduped = deduped.filter("copies = 1").union(
            get_earliest_records(
                duplicates, ["identity"], [F.xxhash64(F.to_json("row"))]
            )
        )
    return deduped.select("row.*")


def find_hamming_edges(fingerprints: Measured, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``simhash`` values that differ in at most ``max_distance`` bits.

    Redundant edges are omitted in hot buckets, but the connected components are the same as with all such pairs.
    """
    if not 0 <= max_distance < _SEGMENT_BITS:
        raise ValueError(f"fingerprints cannot be searched within {max_distance} bits")
    # Fingerprints outside both Hamming balls differ in more than max_distance bits.
    radii = [
        radius for radius in (max_distance // 2, (max_distance - 1) // 2) if radius >= 0
    ]
    entries = fingerprints.rows.select(
        "simhash", _explode_probe_buckets([0] * len(radii)).alias("bucket")
    )
    probes = fingerprints.rows.select(
        "simhash", _explode_probe_buckets(radii).alias("bucket")
    )

    # One fingerprint over the threshold is enough to detect a hot bucket, so no task needs to collect more.
    capped_entries = get_top_n_per_group(
        entries, ["bucket"], ["simhash"], HOT_BUCKET_THRESHOLD + 1
    )
    buckets = capped_entries.groupBy("bucket").agg(
        F.collect_list("simhash").alias("members")
    )
    bucket_index = measure(
        coalesce_for_row_count(buckets, len(radii) * fingerprints.count)
    )
    is_hot = F.size("members") > HOT_BUCKET_THRESHOLD
    neighbours = F.filter(
        "members",
        lambda member: _hamming_distance(member, F.col("simhash")).between(
            1, max_distance
        ),
    )
    candidates = join_lookup(
        probes, bucket_index, ["bucket"], spread_by=["simhash"], how="inner"
    )
    verified = candidates.select(
        "simhash", is_hot.alias("crowded"), F.when(~is_hot, neighbours).alias("near")
    )
    matches = measure(
        verified.filter("crowded OR size(near) > 0"), crowded=F.count_if("crowded")
    )

    edges = matches.rows.select(
        F.col("simhash").alias("a"), F.explode("near").alias("b")
    )
    hot_hashes = matches.rows.filter("crowded").select("simhash").distinct()
    return (
        edges.union(_find_hot_bucket_edges(hot_hashes, max_distance))
        if matches.observed["crowded"]
        else edges
    )


def _find_hot_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by joining fingerprints on their Hamming midpoints, at a cost independent of bucket size.

    ``max_distance`` is split into two radii, its half rounded up and down. Two fingerprints are neighbours if and only
    if the larger Hamming ball of one intersects the smaller ball of the other. Each point is represented by the
    smallest fingerprint whose smaller ball contains it, which is a neighbour of every fingerprint joined to that point.
    """

    def explode_hamming_balls(radius: int) -> DataFrame:
        with_masks = fingerprints.select(
            "simhash", F.explode(_bit_flip_masks(_BITS, radius)).alias("flip")
        )
        return with_masks.selectExpr("simhash", "simhash ^ flip AS point")

    representatives = (
        explode_hamming_balls(max_distance // 2)
        .groupBy("point")
        .agg(F.min("simhash").alias("a"))
    )
    matches = explode_hamming_balls(max_distance - max_distance // 2).join(
        representatives, "point"
    )
    return matches.filter("a != simhash").select("a", F.col("simhash").alias("b"))


def _assign_duplicate_groups(hashed: DataFrame, max_distance: int) -> DataFrame:
    materialized = measure(hashed)
    fingerprints = materialized.rows.groupBy("simhash").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("docs")
    )
    fingerprints = measure(coalesce_for_row_count(fingerprints, materialized.count))
    edges = find_hamming_edges(fingerprints.select("simhash"), max_distance)
    nodes = fingerprints.rows.withColumnRenamed("simhash", "node")
    components = connected_components(
        nodes, edges, sums=["docs"], minima=["doc_id"]
    ).selectExpr(
        "node AS simhash",
        "group_id",
        "group_doc_id AS component_id",
        "group_docs AS component_size",
    )
    grouped = join_lookup(
        materialized.rows,
        measure(coalesce_for_row_count(components, fingerprints.count)),
        ["simhash"],
        ["doc_id"],
        how="inner",
    )
    return grouped.select(*hashed.columns, "group_id", "component_id", "component_size")


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _bit_flip_masks(num_bits: int, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``num_bits`` bits."""
    single_bits = [1 << bit for bit in range(num_bits)]
    masks = [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(single_bits, size)
    ]
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _explode_probe_buckets(radii: list[int]) -> Column:
    """Explode each segment of ``simhash`` into one row per bucket within that segment's radius.

    Hamming distance is symmetric, so buckets above the fingerprint's own are skipped: their members probe this one.
    """

    def get_probe_buckets(segment: int, radius: int) -> Column:
        value = F.shiftrightunsigned("simhash", segment * _SEGMENT_BITS).bitwiseAND(
            2**_SEGMENT_BITS - 1
        )
        home_bucket = value + (segment << _SEGMENT_BITS)
        nearby_buckets = F.transform(
            _bit_flip_masks(_SEGMENT_BITS, radius),
            lambda mask: home_bucket.bitwiseXOR(mask),
        )
        return F.filter(nearby_buckets, lambda bucket: bucket <= home_bucket)

    return F.explode(
        F.concat(
            *(
                get_probe_buckets(segment, radius)
                for segment, radius in enumerate(radii)
            )
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
