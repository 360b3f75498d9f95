"""Exact item co-occurrence for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so a single bulk order would dominate every job
here. Only ordinary baskets, whose size is bounded, are fully expanded into pairs. Sums are aggregated per
basket, and where explicit pairs are needed, each item's largest baskets are only probed for candidate
pairs found in other baskets.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.scratch import (
    Measured,
    materialize,
    measure,
    new_scratch_path,
    scratch_scope,
)
from tillhouse.session import (
    get_broadcast_limit,
    run_concurrently,
    estimate_partition_count,
)

# Baskets with more lines than this are bulk orders, which are split into tiles of about this many items.
TILE_ITEMS = 256

_ITERATIONS_PER_PLAN = 5
_SHARES_PER_ARRAY = 256
_SHARE_BYTES = 8


@dataclass(frozen=True)
class Baskets:
    """A collection of ``count`` baskets, split by size into two representations.

    ``ordinary`` has one row per ``basket``, with its distinct ``items`` as an array. ``bulk`` has one row per
    ``basket`` and distinct ``item``, with the basket's ``size``. ``tasks`` is the suggested partition count.
    """

    ordinary: DataFrame
    bulk: Measured
    count: int
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, basket: str, item: str) -> "Baskets":
        """Build baskets from ``rows``, dropping duplicates and rows with a null id."""
        spark = rows.sparkSession
        lines = measure(
            rows.select(
                F.col(basket).alias("basket"), F.col(item).alias("item")
            ).dropna()
        )
        bulk_orders = measure(
            lines.rows.groupBy("basket").count().filter(F.col("count") > TILE_ITEMS)
        )

        def build_ordinary() -> DataFrame:
            ordinary_lines = join_lookup(
                lines.rows, bulk_orders, ["basket"], spread_by=["item"], how="left_anti"
            )
            return materialize(
                ordinary_lines.groupBy("basket").agg(
                    F.collect_set("item").alias("items")
                )
            )

        def build_bulk() -> Measured:
            basket_items = join_lookup(
                lines.rows, bulk_orders, ["basket"], spread_by=["item"], how="left_semi"
            ).distinct()
            sizes = bulk_orders.bounding(
                basket_items.groupBy("basket").agg(F.count("*").alias("size"))
            )
            return measure(
                join_lookup(
                    basket_items, sizes, ["basket"], spread_by=["item"], how="inner"
                )
            )

        ordinary, bulk = run_concurrently(spark, [build_ordinary, build_bulk])
        return cls(
            ordinary,
            bulk,
            ordinary.count() + bulk_orders.count,
            estimate_partition_count(spark, lines.count),
        )

    def members(self) -> DataFrame:
        """Return one row per basket and item for all baskets, with the same columns as ``bulk``."""
        exploded = self.ordinary.selectExpr(
            "basket", "explode(items) AS item", "size(items) AS size"
        )
        return exploded.unionByName(self.bulk.rows)

    def frequent_items(self, min_support: int) -> Measured:
        """Return each ``item`` found in at least ``min_support`` baskets, with its count as ``baskets``."""
        counts = self.members().groupBy("item").agg(F.count("*").alias("baskets"))
        return measure(counts.filter(F.col("baskets") >= min_support))

    def largest_bulk(self, baskets_per_item: int) -> tuple[Measured, DataFrame]:
        """Split ``bulk`` into each item's largest baskets and the rest. All items use the same basket ordering."""
        ranked = get_top_n_per_group(
            self.bulk.rows, ["item"], [F.desc("size"), "basket"], baskets_per_item
        )
        largest = measure(ranked.drop("position")) if self.bulk.count else self.bulk
        return largest, self.bulk.rows.join(
            largest.broadcast_if_small(), ["item", "basket"], "left_anti"
        )

    def probe(self, pairs: DataFrame, largest: Measured, how: str) -> DataFrame:
        """Look up each pair's ``partner`` in its ``item``'s ``largest`` baskets, using a semi or anti join."""
        item_join_type = "left" if how == "left_anti" else "inner"
        probes = join_lookup(
            pairs,
            largest.select("item", "basket"),
            ["item"],
            spread_by=["partner"],
            how=item_join_type,
        )
        bulk_partners = self.bulk.select("basket", "item").rename(item="partner")
        return join_lookup(
            probes, bulk_partners, ["basket", "partner"], spread_by=["item"], how=how
        )


def _pack_tiles(basket_items: DataFrame) -> DataFrame:
    """Hash each bulk order's items into tiles and collect one ``items`` array per tile."""
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / TILE_ITEMS)).alias("tile")
    return basket_items.groupBy("basket", tile).agg(
        F.collect_list("item").alias("items")
    )


def _generate_item_pairs(
    baskets: Baskets, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return ``(basket, item, partner)`` rows for ordinary baskets and between the ``left`` and ``right`` bulk rows.

    Bulk rows are joined as tiles, and the tile pairs are repartitioned before being exploded.
    """
    item_arrays = baskets.ordinary.withColumn("partners", F.col("items"))
    if baskets.bulk.count:
        partner_tiles = _pack_tiles(right).withColumnsRenamed(
            {"tile": "partner_tile", "items": "partners"}
        )
        tile_pairs = _pack_tiles(left).join(partner_tiles.hint("merge"), "basket")
        repartitioned = tile_pairs.repartition(
            baskets.tasks, "basket", "tile", "partner_tile"
        )
        item_arrays = item_arrays.union(repartitioned.select(*item_arrays.columns))
    return item_arrays.selectExpr(
        "basket", "explode(items) AS item", "explode(partners) AS partner"
    )


def _generate_candidate_pairs(
    baskets: Baskets, frequent_items: Measured, min_support: int
) -> DataFrame:
    """Return ``(basket, a, b)`` rows with a < b, including every occurrence of each pair that meets ``min_support``.

    Uses prefix filtering: each item defers up to ``min_support - 1`` of its largest bulk orders. Because all
    items use the same basket ordering, a frequent pair still co-occurs in a basket that neither item deferred.
    Only these candidate pairs are then looked up in the deferred baskets.
    """
    deferred, prefix = baskets.largest_bulk(min_support - 1)
    candidates = (
        _generate_item_pairs(baskets, prefix, prefix)
        .toDF("basket", "a", "b")
        .filter("a < b")
    )
    if frequent_items.small:
        for item_col in ("a", "b"):
            candidates = candidates.join(
                F.broadcast(frequent_items.rows),
                F.col(item_col) == F.col("item"),
                "left_semi",
            )
    if not deferred.count:
        return candidates

    both_directions_expr = "inline(array(struct(a AS item, b AS partner), struct(b AS item, a AS partner)))"
    matches = baskets.probe(
        candidates.selectExpr(both_directions_expr), deferred, "left_semi"
    )
    deferred_pairs = matches.selectExpr(
        "basket", "least(item, partner) AS a", "greatest(item, partner) AS b"
    )
    return candidates.unionByName(deferred_pairs.distinct())


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs ``a`` < ``b`` found in at least ``min_support`` baskets, with pair and per-item basket counts."""
    items = baskets.frequent_items(min_support)
    pair_counts = (
        _generate_candidate_pairs(baskets, items, min_support)
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    pairs = materialize(pair_counts.filter(F.col("baskets") >= min_support))
    with_a_counts = join_lookup(
        pairs, items.rename(item="a", baskets="baskets_a"), ["a"], spread_by=["b"]
    )
    return join_lookup(
        with_a_counts,
        items.rename(item="b", baskets="baskets_b"),
        ["b"],
        spread_by=["a"],
        key_source=pairs,
    )


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return all itemsets of two or more ``items`` (a sorted array) found in at least ``min_support`` ``baskets``.

    Itemsets grow one item at a time. Within a basket, a frequent itemset is extended only with frequent pairs,
    so the cost scales with the output size rather than the basket size.
    """

    def filter_frequent(occurrences: DataFrame) -> tuple[Measured, DataFrame]:
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        itemsets = measure(counts.filter(F.col("baskets") >= min_support))
        return itemsets, join_lookup(
            occurrences,
            itemsets.select("items"),
            ["items"],
            spread_by=["basket"],
            how="left_semi",
        )

    items = baskets.frequent_items(min_support)
    pairs = _generate_candidate_pairs(baskets, items, min_support).selectExpr(
        "basket", "array(a, b) AS items"
    )
    itemsets, occurrences = filter_frequent(materialize(pairs))
    extensions = measure(
        occurrences.selectExpr("basket", "items[0] AS last", "items[1] AS next")
    )
    occurrences = extensions.rows.selectExpr("basket", "array(last, next) AS items")
    levels = [itemsets]
    # A frequent (k + 1)-itemset has k + 1 frequent subsets of size k, so stop once a level has fewer than that.
    while itemsets.count > len(levels) + 1:
        with_last_item = occurrences.withColumn("last", F.element_at("items", -1))
        with_next_item = join_lookup(
            with_last_item,
            extensions,
            ["basket", "last"],
            spread_by=["items"],
            how="inner",
        )
        extended = materialize(
            with_next_item.selectExpr("basket", "array_append(items, next) AS items")
        )
        itemsets, occurrences = filter_frequent(extended)
        levels.append(itemsets)
    return reduce(DataFrame.unionByName, (level.rows for level in levels))


def count_cooccurring_items(baskets: Baskets) -> DataFrame:
    """Count the distinct items that co-occur with each ``item`` as ``partners``, omitting items that have none.

    An item's largest bulk order contributes its count from its size, without enumerating pairs. Partners from
    the item's other baskets are added unless they also appear in that order.
    """
    largest, remaining = baskets.largest_bulk(1)
    pairs = (
        _generate_item_pairs(baskets, remaining, baskets.bulk.rows)
        .filter("item != partner")
        .select("item", "partner")
        .distinct()
    )
    additional_pairs = baskets.probe(pairs, largest, "left_anti")
    partial_counts = largest.rows.selectExpr("item", "size - 1 AS partners").union(
        additional_pairs.selectExpr("item", "1L")
    )
    return (
        partial_counts.groupBy("item")
        .agg(F.sum("partners").alias("partners"))
        .filter("partners > 0")
    )


def compute_page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Compute each ``item``'s PageRank ``score`` on the co-occurrence graph, weighted by shared basket count.

    Edges are never materialized. An item splits its score equally across its co-occurrences, so it
    receives the sum of the contributions in each of its baskets, minus its own.

    Items are indexed so that each iteration broadcasts plain arrays of contributions, without ids. If these fit
    the broadcast limit, so does any single basket. The basket items are then cached, partitioned and sorted by
    basket, and only per-item sums are shuffled. Otherwise both steps use salted joins.
    """
    multi_item_rows = baskets.members().filter("size > 1")
    degrees = multi_item_rows.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("places")
    )
    # Ids are consecutive within each partition and start at a multiple of the array length.
    indexed_items = measure(
        degrees.withColumn("number", F.monotonically_increasing_id())
    )
    initial_score = 1.0 / max(indexed_items.count, 1)
    scores = indexed_items.with_column("score", F.lit(initial_score))
    basket_items = multi_item_rows.select("basket", "item")
    if indexed_items.count * _SHARE_BYTES > get_broadcast_limit(
        basket_items.sparkSession
    ):
        return _compute_page_rank_with_joins(
            basket_items,
            scores.select("item", "places", "score"),
            iterations,
            damping,
            initial_score,
        )

    indexed_basket_items = join_lookup(
        basket_items,
        indexed_items.select("item", "number"),
        ["item"],
        spread_by=["basket"],
    ).drop("item")
    basket_items = (
        indexed_basket_items.repartition(baskets.tasks, "basket")
        .sortWithinPartitions("basket")
        .persist()
    )
    basket_items.count()
    array_id = F.expr(f"number DIV {_SHARES_PER_ARRAY}")

    def update_scores(current_scores: DataFrame) -> DataFrame:
        entries = F.collect_list(
            F.struct("number", (F.col("score") / F.col("places")).alias("share"))
        )
        contribution_arrays = current_scores.groupBy(array_id.alias("array")).agg(
            F.sort_array(entries)["share"].alias("shares")
        )
        contributions = basket_items.join(
            F.broadcast(contribution_arrays), array_id == F.col("array"), "left"
        ).selectExpr(
            "basket", "number", f"shares[int(number % {_SHARES_PER_ARRAY})] AS share"
        )
        with_basket_totals = contributions.withColumn(
            "pool", F.sum("share").over(Window.partitionBy("basket"))
        )
        score = (1 - damping) * initial_score + damping * F.sum(
            F.col("pool") - F.col("share")
        )
        return (
            with_basket_totals.groupBy("number")
            .agg(score.alias("score"))
            .join(indexed_items.rows.hint("shuffle_hash"), "number")
        )

    latest_scores = scores.rows
    for remaining_iterations in reversed(range(iterations)):
        latest_scores = update_scores(latest_scores)
        if remaining_iterations % _ITERATIONS_PER_PLAN == 0:
            latest_scores = materialize(latest_scores)
    basket_items.unpersist()
    return latest_scores.select("item", "score")


def _compute_page_rank_with_joins(
    basket_items: DataFrame,
    scores: Measured,
    iterations: int,
    damping: float,
    initial_score: float,
) -> DataFrame:
    """Compute PageRank with joins, for scores that are too large to broadcast.

    Basket items are materialized once. Each iteration writes one row per basket, which it then deletes, and
    one row per item.
    """
    spark = basket_items.sparkSession
    contribution = F.col("score") / F.col("places")
    score = (1 - damping) * initial_score + damping * (
        F.col("pools") - F.col("baskets") * contribution
    )
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        basket_items = materialize(basket_items)
        for _ in range(iterations):
            scores_path = new_scratch_path(spark)
            with scratch_scope(spark):
                with_scores = join_lookup(
                    basket_items, scores, ["item"], spread_by=["basket"], how="inner"
                )
                basket_totals = measure(
                    with_scores.groupBy("basket").agg(F.sum(contribution).alias("pool"))
                )
                with_basket_totals = join_lookup(
                    basket_items,
                    basket_totals,
                    ["basket"],
                    spread_by=["item"],
                    how="inner",
                )
                item_totals = with_basket_totals.groupBy("item").agg(
                    F.sum("pool").alias("pools"), F.count("*").alias("baskets")
                )
                updated_scores = item_totals.join(scores.rows, "item").select(
                    "item", "places", score.alias("score")
                )
                scores = scores.bounding(materialize(updated_scores, scores_path))
        return materialize(scores.rows.drop("places"), result_path)
