from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.plans.gold_layer import GoldLayer
from tillhouse.plans.silver import SilverTables


def test_publish_reports_shuffles_product_totals_once(spark, warehouse):
    gold = GoldLayer(SilverTables(warehouse))
    key_exprs = [
        "string(id % 100) AS region",
        "string(id DIV 100) AS product_name",
        "'' AS category",
        "'' AS customer",
    ]
    value_exprs = [
        "DATE '2024-01-01' AS date",
        "decimal(id) AS sales",
        "1 AS line_count",
        "1 AS orders",
    ]
    for table, totals in gold.totals.items():
        totals.start(
            spark.range(LINES if "product_name" in table.keys else 1).selectExpr(
                *key_exprs, *value_exprs
            )
        )
    with stages_run(spark) as stages:
        assert gold.publish_reports()["report_top_product_per_region"] == 100
    assert count_large_shuffles(stages) == 1
