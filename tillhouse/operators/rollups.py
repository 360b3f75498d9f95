"""Exact distinct counts at every level of a hierarchy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rollup_with_distinct(
    df: DataFrame,
    hierarchy: Sequence[str],
    distinct: Mapping[str, str],
    sums: Sequence[str],
) -> DataFrame:
    """Compute a ``ROLLUP`` over ``hierarchy`` with totals of the ``sums`` columns and exact distinct counts.

    ``distinct`` maps output names to id columns, which must share a type. ``depth`` is the number of hierarchy
    columns a row is grouped by. Spark's built-in rollup duplicates every input row per level and distinct column.
    This instead aggregates to one row per id and leaf, so the hierarchy bounds the rows per id, and counts each
    id at its first leaf under each node.
    """
    id_structs = (
        F.expr(f"struct({index} AS kind, {name} AS id)")
        for index, name in enumerate(distinct.values())
    )
    per_id = (
        df.select(*hierarchy, *sums, F.inline(F.array(*id_structs)))
        .groupBy("kind", "id", *hierarchy)
        .agg(
            *(
                F.sum(F.when(F.col("kind") == 0, F.col(name))).alias(name)
                for name in sums
            )
        )
    )

    # The depth at which a leaf's path diverges from the id's previous leaf, or 0 for the id's first leaf.
    previous_path = F.lag(F.struct(*hierarchy)).over(
        Window.partitionBy("kind", "id").orderBy(*hierarchy)
    )
    mismatch_depths = (
        F.expr(f"if(previous.{name} <=> {name}, NULL, {depth})")
        for depth, name in enumerate(hierarchy, 1)
    )
    fork_depth = F.coalesce(F.when(F.isnull("previous"), 0), *mismatch_depths).alias(
        "fork_depth"
    )
    leaves = (
        per_id.withColumn("previous", previous_path)
        .groupBy(*hierarchy, "kind", fork_depth)
        .agg(F.count("id").alias("ids"), *(F.sum(name).alias(name) for name in sums))
    )

    nodes = leaves.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(hierarchy))))
    )
    grouping_cols = (
        F.when(F.col("depth") >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(hierarchy, 1)
    )
    distinct_counts = (
        F.expr(f"sum(if(kind = {index} AND fork_depth <= depth, ids, 0))").alias(name)
        for index, name in enumerate(distinct)
    )
    return nodes.groupBy("depth", *grouping_cols).agg(
        *distinct_counts, *(F.sum(name).alias(name) for name in sums)
    )
