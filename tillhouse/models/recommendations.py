"""Product recommendations based on clusters of customers with similar purchases.

Customers and products are clustered by label propagation on the purchase graph, with each step
maximizing bipartite modularity (Barber and Clark, Phys. Rev. E 80, 2009). A product's score for a customer
is the fraction of their cluster who bought it, smoothed towards its global popularity. Every step is
linear in the number of purchases: customers are never compared pairwise or against the full catalog.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.holdout import with_holdout
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.operators.sequences import in_sequence
from tillhouse.plans.silver_view import open_silver
from tillhouse.scratch import Measured, materialize, measure
from tillhouse.session import run_concurrently, estimate_partition_count

NUM_RECOMMENDATIONS = 5
PROPAGATION_STEPS = 3

# Smoothing prior: a product's global popularity has the weight of this many cluster members.
PRIOR_CUSTOMERS = 5

_CUSTOMER, _PRODUCT = "customer_id", "product_id"
_RANKS_PER_CHUNK = 10_000
_LINES_PER_PIECE = 10_000


def _materialize_labels(nodes: DataFrame) -> Measured:
    """Materialize customers or products with their cluster label (``taste``) and order line count (``degree``)."""
    return measure(nodes, all_lines=F.sum("degree"))


def _can_broadcast_labels(labels: Measured) -> bool:
    """Return whether the labels can be broadcast, allowing for the two numeric columns each step adds."""
    return labels.with_column("size", F.lit(0), words=2).small


def _hot_key_salt(degree_col: str, spread_by: str) -> Column:
    """Return a salt that splits a high-degree customer or product across tasks. Other keys get a single bucket."""
    return F.pmod(F.xxhash64(spread_by), F.ceil(F.col(degree_col) / _LINES_PER_PIECE))


@contextmanager
def _prepare_edges(
    purchases: DataFrame, source: str, target: str, in_place: bool
) -> Iterator[DataFrame]:
    """Yield the purchases as salted edges from ``source`` to ``target``.

    With ``in_place``, the edges are partitioned by join key and cached, so each step's join shuffles only the labels.
    """
    salt = _hot_key_salt(f"{source}_lines", target).alias("piece")
    edges = purchases.select(
        source, salt, target, F.col(f"{target}_lines").alias("degree"), "lines"
    )
    if not in_place:
        yield edges
        return
    shuffle_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edges = edges.repartition(
        max(
            shuffle_partitions,
            estimate_partition_count(edges.sparkSession, purchases.count()),
        ),
        source,
        "piece",
    ).persist()
    try:
        edges.count()
        yield edges
    finally:
        edges.unpersist()


def _propagate_labels(
    edges: DataFrame, labels: Measured, source: str, target: str
) -> Measured:
    """Assign each ``target`` to the ``source`` cluster with the highest modularity gain (actual minus expected lines).

    Votes are shuffled once, and each task emits only its best label per target.
    """
    cluster_sizes = labels.rows.groupBy("taste").agg(F.sum("degree").alias("size"))
    labels_with_size = join_lookup(
        labels.rows, labels.bounding(cluster_sizes), ["taste"], spread_by=[source]
    )
    salt_expr = f"explode(sequence(0L, ceil(degree / {_LINES_PER_PIECE}) - 1)) AS piece"
    salted_labels = labels_with_size.selectExpr(
        source, "taste", "size", salt_expr
    ).hint("broadcast" if _can_broadcast_labels(labels) else "shuffle_hash")
    expected_fraction = F.max("size") / (labels.observed["all_lines"] or 1)
    votes = (
        edges.join(salted_labels, [source, "piece"])
        .select(
            target,
            _hot_key_salt("degree", "taste").alias("piece"),
            "degree",
            "taste",
            "size",
            "lines",
        )
        .repartition(target, "piece")
        .groupBy(target, "piece", "degree", "taste")
        .agg((F.sum("lines") - F.col("degree") * expected_fraction).alias("gain"))
    )
    return _materialize_labels(
        get_top_n_per_group(votes, [target], [F.desc("gain"), "taste"], 1).select(
            target, "degree", "taste"
        )
    )


def taste_groups(purchases: DataFrame) -> Measured:
    """Assign each customer a cluster label (``taste``), seeded with their most characteristic product.

    Propagation uses numeric surrogate keys, which are cheaper to shuffle than ids and have the same sort order.
    """
    surrogate_keys = {key: F.col(f"{key}_number") for key in (_CUSTOMER, _PRODUCT)}
    purchases = purchases.withColumn("id", F.col(_CUSTOMER)).withColumns(surrogate_keys)
    affinity = F.col("lines") * F.col("lines") / F.sqrt("buyers")
    top_products = get_top_n_per_group(purchases, [_CUSTOMER], [-affinity, _PRODUCT], 1)
    seeds = _materialize_labels(
        top_products.selectExpr(
            "id", _CUSTOMER, f"{_CUSTOMER}_lines AS degree", f"{_PRODUCT} AS taste"
        )
    )
    customers = seeds.select(_CUSTOMER, "degree", "taste")
    with (
        _prepare_edges(
            purchases,
            _CUSTOMER,
            _PRODUCT,
            in_place=not _can_broadcast_labels(customers),
        ) as customer_edges,
        _prepare_edges(
            purchases,
            _PRODUCT,
            _CUSTOMER,
            in_place=not _can_broadcast_labels(customers),
        ) as product_edges,
    ):
        for _ in range(PROPAGATION_STEPS):
            products = _propagate_labels(customer_edges, customers, _CUSTOMER, _PRODUCT)
            customers = _propagate_labels(product_edges, products, _PRODUCT, _CUSTOMER)
    labels_with_ids = customers.rows.join(seeds.rows.select(_CUSTOMER, "id"), _CUSTOMER)
    return measure(labels_with_ids.selectExpr(f"id AS {_CUSTOMER}", "taste"))


def _rank_products(products: DataFrame, partition_by: list[str]) -> Measured:
    return measure(
        in_sequence(
            products,
            partition_by,
            [F.desc("support"), _PRODUCT],
            totals={"place": F.lit(1)},
        )
    )


def _explode_ranks(customers: DataFrame, last: str, num_partitions: int) -> DataFrame:
    """Repeat each row for every rank (``place``) from 1 to ``last``, splitting long ranges across partitions."""
    chunks = customers.selectExpr(
        "*", f"explode(sequence(1L, {last}, {_RANKS_PER_CHUNK}L)) AS run"
    )
    rank_expr = (
        f"explode(sequence(run, least(run + {_RANKS_PER_CHUNK - 1}, {last}))) AS place"
    )
    return chunks.repartition(num_partitions, _CUSTOMER, "run").selectExpr(
        *customers.columns, rank_expr
    )


def recommend(lines: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each customer's ``count`` highest-scoring unpurchased products, among the products in ``lines``."""
    spark = lines.sparkSession
    line_counts = materialize(
        lines.groupBy(_CUSTOMER, _PRODUCT).agg(F.count("*").alias("lines"))
    )

    def compute_totals(key: str, count_col: str) -> Measured:
        aggregated = line_counts.groupBy(key).agg(
            F.sum("lines").alias(f"{key}_lines"), F.count("*").alias(count_col)
        )
        return measure(
            in_sequence(aggregated, [], [key], totals={f"{key}_number": F.lit(1)})
        )

    customers, products = run_concurrently(
        spark,
        [
            lambda: compute_totals(_CUSTOMER, "owned"),
            lambda: compute_totals(_PRODUCT, "buyers"),
        ],
    )
    purchases = join_lookup(
        line_counts, customers, [_CUSTOMER], spread_by=[_PRODUCT]
    ).drop("owned")
    purchases = materialize(
        join_lookup(
            purchases,
            products,
            [_PRODUCT],
            spread_by=[_CUSTOMER],
            key_source=line_counts,
        )
    )

    prior = F.col("buyers") * PRIOR_CUSTOMERS / max(customers.count, 1)
    popularity = products.rows.select(_PRODUCT, prior.alias("support"))
    customer_clusters, global_ranking = run_concurrently(
        spark, [lambda: taste_groups(purchases), lambda: _rank_products(popularity, [])]
    )
    buyer_counts = (
        join_lookup(purchases, customer_clusters, [_CUSTOMER], [_PRODUCT])
        .groupBy("taste", _PRODUCT, "buyers")
        .count()
    )
    cluster_ranking = _rank_products(
        buyer_counts.select(
            "taste", _PRODUCT, (F.col("count") + prior).alias("support")
        ),
        ["taste"],
    )

    cluster_sizes = customer_clusters.rows.groupBy("taste").agg(
        F.count("*").alias("members")
    )
    cluster_stats = measure(
        cluster_sizes.join(
            cluster_ranking.rows.groupBy("taste").agg(F.count("*").alias("range")),
            "taste",
        )
    )
    customer_stats = join_lookup(
        customer_clusters.rows.join(customers.rows, _CUSTOMER),
        cluster_stats,
        ["taste"],
        [_CUSTOMER],
    )
    return _top_unpurchased_products(
        customer_stats, cluster_ranking, global_ranking, purchases, count
    )


def _top_unpurchased_products(
    customer_stats: DataFrame,
    cluster_ranking: Measured,
    global_ranking: Measured,
    purchases: DataFrame,
    count: int,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products from the cluster and global rankings.

    For a customer who bought n products (``owned``), looking up the top n + ``count`` of each ranking gives the
    same result as scoring every product. Every product bought within a cluster has support above 1, so global
    candidates with lower support matter only when the cluster has too few products (``range``).
    """
    ranks = _explode_ranks(
        customer_stats,
        f"owned + {count}",
        estimate_partition_count(purchases.sparkSession, purchases.count()),
    )
    cluster_candidates = join_lookup(
        ranks, cluster_ranking, ["taste", "place"], [_CUSTOMER], "inner"
    )
    high_support_count = global_ranking.rows.filter("support > 1").count()
    eligible_ranks = ranks.filter(
        f"place <= {high_support_count} OR owned + {count} > range"
    )
    global_candidates = join_lookup(
        eligible_ranks, global_ranking, ["place"], [_CUSTOMER], "inner"
    )
    combined = cluster_candidates.unionByName(global_candidates).unionByName(
        purchases, allowMissingColumns=True
    )
    salted = combined.withColumn(
        "piece", _hot_key_salt(f"{_CUSTOMER}_lines", _PRODUCT)
    ).repartition(_CUSTOMER, "piece")
    scored = salted.groupBy(_CUSTOMER, "piece", _PRODUCT).agg(
        F.max(F.col("support") / (F.col("members") + PRIOR_CUSTOMERS)).alias("score"),
        F.max("lines").alias("lines"),
    )
    top_products = get_top_n_per_group(
        scored.filter("lines IS NULL"), [_CUSTOMER], [F.desc("score"), _PRODUCT], count
    )
    return top_products.select(_CUSTOMER, "position", _PRODUCT, "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, holding out the last 90 days for evaluation."""
    lines = with_holdout(
        open_silver(spark, data_dir).select(_CUSTOMER, _PRODUCT, "order_date")
    )
    return recommend(lines.filter("NOT holdout").dropna())
