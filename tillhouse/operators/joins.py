"""Joins that broadcast only tables measured to be small, and otherwise handle key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.comparison import null_safe_equal
from tillhouse.scratch import Measured, measure, measure_in_place

_SAMPLE_FRACTION = 0.02
_SALT_BUCKETS_PER_PARTITION = 4

# Limits the size of a cell (a join partition): its rows are wide and may need sorting for a partitioned write.
_ROWS_PER_CELL = 750_000

# The Bloom filter uses 32 bits per key, capped at this many 64-bit words (24 MB as a table).
_BLOOM_FILTER_WORDS = 2**20


def join_lookup(
    facts: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup table with few rows per key.

    Small tables are broadcast. Larger ones use :func:`salted_join`, which documents the arguments.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if lookup.small:
        return facts.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(facts, lookup.rows, keys, spread_by, how, key_source)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    hint: str | None = "merge",
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, salting hot keys to keep partitions balanced.

    Fact rows with a hot key are salted by the hash of ``spread_by``, and only the lookup rows for those keys
    are replicated. Hot keys are estimated from a sample of ``key_source``, which defaults to ``facts`` but can be
    a cheaper DataFrame with roughly the same keys. The estimate affects partition balance, never the result.
    If ``hint`` is None, Spark chooses the join strategy.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType.simpleString()) for key in keys)
    )
    hot_keys = F.broadcast(
        _find_hot_keys(facts if key_source is None else key_source, key_hash)
    )
    salt_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_buckets = rows.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_buckets.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*spread_by), salt_buckets))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), salt_buckets - 1)))
    return salted_facts.join(
        salted_lookup.hint(hint) if hint else salted_lookup, [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Estimate which keys would skew a shuffle partition and how many salt buckets each needs.

    Key frequencies sum to one, so there are fewer hot keys than total buckets regardless of input size.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = rows.select(key_hash.alias("_key_hash")).sample(_SAMPLE_FRACTION, seed=1)
    counts = measure(sample.groupBy("_key_hash").count(), sampled=F.sum("count"))
    frequency = F.col("count") / (counts.observed["sampled"] or 1)
    return counts.rows.select(
        "_key_hash", F.ceil(frequency * total_buckets).alias("_pieces")
    ).filter("_pieces > 1")


def join_lookups(
    facts: DataFrame,
    lookups: Mapping[str, Measured],
    spread_by: Sequence[str],
    superset: DataFrame | None = None,
    gather_by: Column | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``lookups``, a mapping of join key to table, shuffling the facts at most once.

    For large tables, the facts are split into partitions of bounded size (cells), and each cell receives only the
    lookup rows its facts reference. A cell holds one value of ``gather_by``, which must have low cardinality, or by
    default one hash bucket of the first large table's key. Oversized cells are split by the hash of ``spread_by``.
    A table with more rows than the facts is first Bloom-filtered by their keys, so a small batch does not shuffle
    the whole table.

    ``superset`` is a cheaper DataFrame that covers every fact row on the join keys, ``spread_by`` and ``gather_by``.
    """
    if large_lookup_keys := [
        key for key, lookup in lookups.items() if not lookup.small
    ]:
        source = facts if superset is None else superset
        row_count = source.count()
        num_cores = facts.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(num_cores, row_count // _ROWS_PER_CELL)
        bucket = (
            F.pmod(F.xxhash64(large_lookup_keys[0]), F.lit(num_partitions))
            if gather_by is None
            else F.xxhash64(gather_by)
        )
        cells_per_bucket = (
            F.greatest(
                F.round(F.count("*") * num_partitions / max(row_count, 1)), F.lit(1)
            )
            .cast("int")
            .alias("_pieces")
        )
        buckets = source.groupBy(bucket.alias("_zone")).agg(cells_per_bucket)
        cell_ranges = measure(
            buckets.withColumn("_end", F.sum("_pieces").over(Window.orderBy("_zone"))),
            count=F.max("_end"),
        )
        cell_count = cell_ranges.observed["count"] or 1

        def assign_cells(rows: DataFrame) -> DataFrame:
            cell_id = (
                F.col("_end") - 1 - F.pmod(F.xxhash64(*spread_by), "_pieces")
            ).cast("int")
            bucketed = rows.withColumn("_zone", bucket).join(
                F.broadcast(cell_ranges.rows), "_zone", "left"
            )
            return bucketed.withColumn("_cell", F.coalesce(cell_id, F.lit(0))).drop(
                *cell_ranges.rows.columns
            )

        def repartition_by_cell(rows: DataFrame) -> DataFrame:
            return rows.repartitionById(cell_count, "_cell")

        facts = repartition_by_cell(assign_cells(facts))
        for key in large_lookup_keys:
            lookup = lookups[key]
            if row_count < lookup.count:
                lookup = lookup.bounding(
                    apply_bloom_filter(
                        lookup.rows, lookup.select(key).bounding(source.select(key))
                    )
                )
            replicated_lookup = repartition_by_cell(
                _replicate_to_cells(lookup.rows, key, assign_cells(source), cell_count)
            )
            facts = facts.join(
                replicated_lookup.hint("shuffle_hash"), ["_cell", key], "left"
            )
        facts = facts.drop("_cell")
    for key, lookup in lookups.items():
        if key not in large_lookup_keys:
            facts = join_lookup(facts, lookup, [key], spread_by)
    return facts


def _replicate_to_cells(
    lookup: DataFrame, key: str, facts: DataFrame, cell_count: int
) -> DataFrame:
    """Replicate each lookup row to every ``_cell`` whose facts reference its key.

    The cells that need a key are encoded as bitmasks, so the key is shuffled once per 64 cells.
    """
    cell_bit = F.expr("shiftleft(1L, _cell % 64)")
    cell_masks = facts.groupBy(
        key, F.expr("_cell - _cell % 64").alias("_first_cell")
    ).agg(F.bit_or(cell_bit).alias("_cells"))
    exploded = cell_masks.join(lookup.hint("merge"), key).withColumn(
        "_bit", F.explode(F.lit([*range(min(cell_count, 64))]))
    )
    return exploded.filter("bit_get(_cells, _bit) = 1").select(
        F.expr("_first_cell + _bit AS _cell"), *lookup.columns
    )


def flag_bloom_matches(rows: DataFrame, keys: Measured, flag_col: str) -> DataFrame:
    """Set ``flag_col`` on every row that matches ``keys``, plus some false positives, without shuffling the rows.

    Uses a single-hash Bloom filter whose size is capped so that it can always be broadcast. The false positive
    rate rises beyond a few million keys.
    """
    key_hash = F.xxhash64(
        *(
            F.col(key).try_cast(rows.schema[key].dataType.simpleString())
            for key in keys.rows.columns
        )
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 6), F.lit(min(keys.count // 2 + 1, _BLOOM_FILTER_WORDS))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = keys.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        flag_col, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def apply_bloom_filter(rows: DataFrame, keys: Measured) -> DataFrame:
    """Return the rows flagged by :func:`flag_bloom_matches`."""
    return (
        flag_bloom_matches(rows, keys, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, treating nulls as equal."""
    return rows.alias("kept").join(
        other.alias("wanted"), null_safe_equal("kept", "wanted", keys), "left_semi"
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, treating nulls as equal."""
    return rows.alias("kept").join(
        other.alias("unwanted"), null_safe_equal("kept", "unwanted", keys), "left_anti"
    )


def measure_keys(batch: DataFrame, keys: Sequence[str]) -> Measured:
    """Measure a batch's keys, including the min and max of the first key column, for :func:`prefilter_by_keys`."""
    bounds = {
        "lowest": F.expr(f"string(min({keys[0]}))"),
        "highest": F.expr(f"string(max({keys[0]}))"),
    }
    return measure_in_place(batch.select(*keys), **bounds)


def prefilter_by_keys(existing: DataFrame, batch_keys: Measured) -> DataFrame:
    """Filter a large table to the rows that may match a batch's keys, without shuffling it.

    The key range is pushed down to the scan for file skipping. If the key set is small, a broadcast
    semi join then keeps exactly the matching rows. Otherwise a Bloom filter is applied, so the result
    may include false positives.
    """
    first_key = batch_keys.rows.schema[0]
    lower_bound, upper_bound = (
        F.lit(batch_keys.observed[bound]).cast(first_key.dataType)
        for bound in ("lowest", "highest")
    )
    in_range = existing.filter(F.col(first_key.name).between(lower_bound, upper_bound))
    if not batch_keys.small:
        return apply_bloom_filter(in_range, batch_keys)
    return in_range.join(
        F.broadcast(batch_keys.rows), batch_keys.rows.columns, "left_semi"
    )


def filter_by_exact_keys(prefiltered: DataFrame, batch_keys: Measured) -> DataFrame:
    """Remove false positives left by :func:`prefilter_by_keys`. Reduce to one row per key first to avoid skew."""
    if batch_keys.small:
        return prefiltered
    return prefiltered.join(
        batch_keys.rows.distinct(), batch_keys.rows.columns, "left_semi"
    )


def filter_new_records(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return the batch rows whose key is not in the much larger ``existing`` table. Keys must not be null.

    A plain anti join would shuffle every existing key. When the batch's key set is small, the matching existing
    keys, which are a subset of it, are broadcast instead. ``key_source`` is a DataFrame that contains all of
    the batch's keys and is cheaper to compute.
    """
    batch_keys = measure_keys(batch if key_source is None else key_source, keys)
    existing_keys = prefilter_by_keys(existing.select(*keys), batch_keys)
    return batch.join(
        F.broadcast(existing_keys.distinct()) if batch_keys.small else existing_keys,
        list(keys),
        "left_anti",
    )
