"""Check sketches, samples and measurements, whose results can vary, against exact reference values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparison import assert_matches_sql, query_layers
from tests.feeds import make_order_line, write_feeds
from tillhouse.audits.raw_lines import approx_key_check, rejected_audit_sample
from tillhouse.plans.compaction import silver_month_rewrite
from tillhouse.reports.join_cost import (
    dimension_join_cost_report,
    region_join_cost_report,
)
from tillhouse.reports.sketches import (
    SALES_PERCENTILES,
    approx_active_customers,
    approx_sales_quantiles,
)
from tillhouse.specs import with_layer_ctes


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_keys_are_within_three_percent(spark, folder):
    exact = query_layers(
        folder,
        """
        SELECT scope, scope_name, count(*), count(*) - count(row_id), count(DISTINCT row_id)
        FROM (
            SELECT row_id, unnest(['file', 'table', 'all']) AS scope,
                unnest([source_file_name, feed, 'all']) AS scope_name
            FROM delivered
        )
        GROUP BY ALL
        """,
    )
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.03, abs=2)) for row in sorted(exact)
    ]
    assert sorted(approx_key_check(spark, folder).collect()) == expected


def test_approx_active_customers_are_within_five_percent(spark, folder):
    exact = query_layers(
        folder,
        """
        SELECT region, period, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period FROM silver
        )
        GROUP BY ALL
        """,
    )
    estimated = {
        row[:3]: row[3:] for row in approx_active_customers(spark, folder).collect()
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    amounts = dict(
        query_layers(
            folder,
            "SELECT category, list(sales ORDER BY sales) FROM silver GROUP BY ALL",
        )
    )
    rows = approx_sales_quantiles(spark, folder).collect()
    assert Counter(row.category for row in rows) == dict.fromkeys(
        amounts, len(SALES_PERCENTILES)
    )
    for category, percentile, line_count, quantile in rows:
        min_rank = bisect_left(amounts[category], quantile) + 1
        max_rank = bisect_right(amounts[category], quantile)
        tolerance = 0.002 * line_count + 1
        assert line_count == len(amounts[category])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= line_count * percentile / 100
            <= max_rank + tolerance
        )


def test_audit_sample_is_unbiased_and_independent_of_input_order(
    spark, tmp_path_factory
):
    rows = [
        *(make_order_line(key, sales=-1) for key in range(1000)),
        *(make_order_line(key, 1, quantity=0) for key in range(7)),
        make_order_line(1, 2),
    ]
    folders = [
        write_feeds(tmp_path_factory.mktemp("feeds"), order_items=input_rows)
        for input_rows in (rows, rows[::-1] * 2)
    ]
    first, second = (
        sorted(rejected_audit_sample(spark, folder).collect()) for folder in folders
    )
    assert first == second
    assert Counter(row[3:] for row in set(first)) == {
        ("sales < 0", 1000): 100,
        ("quantity <= 0", 7): 7,
    }
    assert 35 <= sum(row.line_no >= 500 for row in first) <= 65


def test_compaction_preserves_every_month_and_never_increases_file_count(
    spark, odd_dir
):
    months_df = silver_month_rewrite(spark, odd_dir)
    expected_sql = """
        SELECT strftime(order_date, '%Y-%m') AS the_month, count(*) AS row_count,
            count(*) FILTER (feed = 'daily_items') AS added_rows, added_rows > 0 AS rewritten,
            round(sum(sales), 2)::DOUBLE AS revenue
        FROM silver GROUP BY the_month
    """
    assert_matches_sql(
        months_df.drop("files_before", "files_after"),
        odd_dir,
        with_layer_ctes(expected_sql),
    )
    assert all(1 == row.files_after <= row.files_before for row in months_df.collect())


def test_broadcast_join_returns_same_rows_without_shuffle(spark, sample_dir):
    costs = {
        row.variant: row for row in region_join_cost_report(spark, sample_dir).collect()
    }
    shuffled = costs["salted shuffle"]
    broadcast = costs["broadcast hint"]
    assert len({(row.output_rows, row.checksum) for row in costs.values()}) == 1
    assert (shuffled.strategy, shuffled.shuffles, shuffled.broadcast_bytes) == (
        "SortMergeJoin",
        2,
        0,
    )
    assert (broadcast.strategy, broadcast.shuffles, broadcast.shuffled_bytes) == (
        "BroadcastHashJoin",
        0,
        0,
    )
    assert shuffled.shuffled_rows > shuffled.output_rows > 0
    assert broadcast.shuffled_bytes_saved == shuffled.shuffled_bytes > 0


@pytest.mark.parametrize(
    ("job", "joins"), [(region_join_cost_report, 1), (dimension_join_cost_report, 3)]
)
def test_oversized_broadcast_is_refused_and_all_variants_are_reported(
    spark_at_scale, sample_dir, job, joins
):
    costs = job(spark_at_scale, sample_dir).collect()
    [(line_count,)] = query_layers(sample_dir, "SELECT count(*) FROM silver")
    assert Counter(
        (row.variant, row.strategy, row.output_rows, row.broadcast_bytes > 0)
        for row in costs
    ) == {
        ("salted shuffle", "SortMergeJoin", line_count, False): joins,
        ("no hint", "SortMergeJoin", line_count, False): joins,
        ("broadcast hint", "refused", None, True): joins,
    }
