"""Reports that compare the cost of join strategies using metrics from executed plans."""

import time
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, Snapshots
from tillhouse.plans.silver_view import LINE_KEY, open_silver
from tillhouse.reports.regions import get_region_markets
from tillhouse.scratch import Measured, materialize, measure


class JoinCost(NamedTuple):
    """Metrics for one join. ``broadcast_bytes`` is the lookup table's size if a broadcast was used or refused."""

    variant: str
    strategy: str | None
    output_rows: int | None = None
    checksum: int | None = None
    shuffles: int | None = None
    shuffled_rows: int | None = None
    shuffled_bytes: int | None = None
    broadcast_bytes: int | None = None
    seconds: float | None = None


_JOIN_COST_SCHEMA = (
    "variant string, strategy string, output_rows bigint, checksum bigint, shuffles int, "
    "shuffled_rows bigint, shuffled_bytes bigint, broadcast_bytes bigint, seconds double"
)


def _iter_plan_operators(node) -> Iterator:
    """Yield the operators of a physical plan, including those nested in adaptive query execution (AQE) stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_operators(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_operators(node.plan())
    for index in range(node.children().size()):
        yield from _iter_plan_operators(node.children().apply(index))


def _sum_metric(operators: list, metric: str) -> int:
    return sum(operator.metrics().apply(metric).value() for operator in operators)


def measure_join_cost(variant: str, joined: DataFrame) -> JoinCost:
    """Execute a join and return its metrics, with a checksum of all rows to verify that variants agree."""
    checksum_df = joined.agg(F.count("*"), F.bit_xor(F.xxhash64(*joined.columns)))
    start_time = time.perf_counter()
    [(output_rows, checksum)] = checksum_df.collect()
    seconds = time.perf_counter() - start_time

    operators = list(
        _iter_plan_operators(checksum_df._jdf.queryExecution().executedPlan())
    )
    exchanges = [node for node in operators if node.nodeName() == "Exchange"]
    shuffles = [
        node
        for node in exchanges
        if node.outputPartitioning().toString().startswith("hashpartitioning")
    ]
    strategy = next(
        (node.nodeName() for node in operators if "Join" in node.nodeName()), None
    )
    broadcasts = [node for node in operators if node.nodeName() == "BroadcastExchange"]
    return JoinCost(
        variant,
        strategy=strategy,
        output_rows=output_rows,
        checksum=checksum,
        shuffles=len(shuffles),
        shuffled_rows=_sum_metric(shuffles, "shuffleRecordsWritten"),
        shuffled_bytes=_sum_metric(shuffles, "shuffleBytesWritten"),
        broadcast_bytes=(
            _sum_metric(broadcasts, "dataSize")
            if strategy == "BroadcastHashJoin"
            else 0
        ),
        seconds=round(seconds, 3),
    )


def _has_broadcast_join(joined: DataFrame) -> bool:
    operators = _iter_plan_operators(joined._jdf.queryExecution().sparkPlan())
    return any(node.nodeName() == "BroadcastHashJoin" for node in operators)


def compare_left_joins(lines: DataFrame, lookup: Measured, join_key: str) -> DataFrame:
    """One row each for a salted shuffle, Spark's own choice of strategy and a broadcast hint, at any size.

    Where Spark chooses to shuffle, hot keys are salted there too, or a few tasks would do all the work. A table over
    the broadcast limit is not broadcast: its row says 'refused' and gives the measured size.
    """
    unhinted = lines.join(lookup.rows, join_key, "left")
    if not _has_broadcast_join(unhinted):
        unhinted = salted_join(
            lines, lookup.rows, [join_key], spread_by=LINE_KEY, hint=None
        )
    costs = [
        measure_join_cost(
            "salted shuffle",
            salted_join(lines, lookup.rows, [join_key], spread_by=LINE_KEY),
        ),
        measure_join_cost("no hint", unhinted),
        (
            measure_join_cost(
                "broadcast hint", lines.join(F.broadcast(lookup.rows), join_key, "left")
            )
            if lookup.small
            else JoinCost(
                "broadcast hint", "refused", broadcast_bytes=lookup.size_bytes
            )
        ),
    ]
    report = lines.sparkSession.createDataFrame(costs, _JOIN_COST_SCHEMA)
    return report.withColumn(
        "shuffled_bytes_saved", costs[0].shuffled_bytes - F.col("shuffled_bytes")
    )


def region_join_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver to the regions lookup with and without hints, and report shuffle and broadcast sizes."""
    silver = open_silver(spark, data_dir)
    lines = materialize(
        silver.select("row_id", "order_id", "sales", "region", "market")
    )
    return compare_left_joins(
        lines, measure(get_region_markets(silver.feeds)), "region"
    )


def dimension_join_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver to each of the three dimensions with and without hints, to show which benefit from a broadcast."""
    silver = open_silver(spark, data_dir)
    lines = materialize(
        silver.select("row_id", "sales", *(dimension.key for dimension in DIMENSIONS))
    )
    snapshots = Snapshots.take(silver.feeds).by_key

    def compare_dimension_joins(dimension: Dimension) -> DataFrame:
        costs = compare_left_joins(lines, snapshots[dimension.key], dimension.key)
        return costs.select(F.lit(dimension.feed).alias("dimension"), "*")

    return reduce(DataFrame.union, map(compare_dimension_joins, DIMENSIONS))
