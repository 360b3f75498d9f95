"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative, the first among itself and its neighbours in a
pseudo-random order, and relabels the edges accordingly. The graph shrinks by a constant factor each time,
so a chain of n nodes takes about log n iterations, and the total cost is a small multiple of the first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import coalesce_for_row_count
from tillhouse.operators.joins import join_lookup
from tillhouse.scratch import Measured, measure


def build_edges_by_shared_key(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` linking each ``node`` to the smallest node with the same key, rather than all pairs."""
    min_nodes = (
        nodes.groupBy(*keys)
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter("a < last")
    )
    joined = join_lookup(
        nodes, measure(min_nodes.drop("last")), keys, spread_by=["node"], how="inner"
    )
    return joined.filter("a != node").select("a", F.col("node").alias("b"))


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group_id``) and node count (``group_size``).

    ``nodes`` has one row per node, and ``edges`` has node pairs in columns ``a`` and ``b``. The
    ``nodes`` columns listed in ``sums`` and ``minima`` are aggregated per component with sum and min
    respectively, and returned as ``group_<column>``.
    """
    mappings = []
    remaining_edges = measure(_normalize_edges(edges))
    while remaining_edges.count:
        mappings.append(
            measure(
                coalesce_for_row_count(
                    _compute_contraction_mapping(
                        remaining_edges.rows, seed=len(mappings)
                    ),
                    2 * remaining_edges.count,
                )
            )
        )
        remaining_edges = measure(
            coalesce_for_row_count(
                _normalize_edges(_relabel_edges(remaining_edges.rows, mappings[-1])),
                remaining_edges.count,
            )
        )

    # Compose the mappings in reverse so that each join is bounded by the size of its own iteration's mapping.
    roots = mappings.pop() if mappings else None
    for mapping in reversed(mappings):
        roots = measure(_remap_targets(mapping.rows, roots))
    labeled_nodes = nodes.withColumns({"target": F.col("node"), "size": F.lit(1)})
    labeled_nodes = measure(
        _remap_targets(labeled_nodes, roots) if roots else labeled_nodes
    )

    agg_cols = ["size", *sums, *minima]
    agg_exprs = (
        (F.min if name in minima else F.sum)(name).alias(f"group_{name}")
        for name in agg_cols
    )
    components = (
        labeled_nodes.rows.groupBy("target")
        .agg(F.min("node").alias("group_id"), *agg_exprs)
        .filter("group_size > 1")
    )
    return join_lookup(
        labeled_nodes.rows,
        measure(coalesce_for_row_count(components, labeled_nodes.count)),
        ["target"],
        spread_by=["node"],
    ).select(
        "node",
        F.coalesce("group_id", "node").alias("group_id"),
        *(
            F.coalesce(f"group_{name}", name).alias(f"group_{name}")
            for name in agg_cols
        ),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to its representative (``target``).

    The first iteration (seed 0) uses the natural node order, which contracts a star around its smallest node in one step.
    """
    endpoints = [F.col("a"), F.col("b")]
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        for endpoint in endpoints
    ]
    min_endpoint = F.least(
        *(
            F.struct(rank, endpoint.alias("node"))
            for rank, endpoint in zip(ranks, endpoints)
        )
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_edges(edges: DataFrame, mapping: Measured) -> DataFrame:
    relabeled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_mapping = mapping.rename(node=endpoint, target=f"new_{endpoint}")
        relabeled = join_lookup(
            relabeled,
            endpoint_mapping,
            [endpoint],
            spread_by=[other_endpoint],
            key_source=edges,
        )
    return relabeled.selectExpr("new_a AS a", "new_b AS b")


def _remap_targets(df: DataFrame, mapping: Measured) -> DataFrame:
    """Replace each ``target`` with its representative in ``mapping``, leaving unmapped targets unchanged."""
    joined = join_lookup(
        df,
        mapping.rename(node="target", target="onward"),
        ["target"],
        spread_by=["node"],
    )
    return joined.withColumn("target", F.coalesce("onward", "target")).drop("onward")
