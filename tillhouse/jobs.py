"""Registry of batch jobs, keyed by name.

Each job takes a Spark session and the directory of landed feeds, and returns a DataFrame. Jobs that write
tables also accept a target ``warehouse``; if it is omitted, they write to a temporary schema.
"""

from tillhouse.audits import (
    deliveries,
    dimensions,
    files,
    identity,
    loads,
    orders,
    raw_lines,
)
from tillhouse.models import (
    categories,
    clusters,
    forecast,
    losses,
    recommendations,
    shipping,
)
from tillhouse.plans import (
    backfill,
    compaction,
    corrections,
    csv_intake,
    daily,
    dimension_tables,
    gold,
    gold_incremental,
    silver,
)
from tillhouse.reports import (
    affinity,
    customers,
    fulfilment,
    join_cost,
    products,
    regions,
    revenue,
    sketches,
)

JOBS = {
    job.__name__: job
    for job in (
        backfill.late_dimension_backfill,
        compaction.silver_month_rewrite,
        corrections.daily_upsert_latest,
        corrections.daily_load_rollback,
        corrections.rejected_rows_replay,
        csv_intake.bronze_csv_ingest,
        csv_intake.daily_csv_to_silver,
        csv_intake.append_schema_evolution,
        daily.daily_merge,
        daily.daily_rejects_append,
        daily.load_quality_gate,
        daily.silver_key_check,
        daily.daily_merge_restart,
        dimension_tables.product_dimension_upsert,
        dimension_tables.customer_history_scd2,
        gold.gold_sales_daily,
        gold.gold_sales_region,
        gold.gold_sales_category,
        gold.gold_customer_metrics,
        gold.gold_revenue_ranking,
        gold_incremental.gold_daily_incremental,
        gold_incremental.gold_customer_incremental,
        gold_incremental.gold_region_restatement,
        silver.silver_orders_build,
        silver.silver_rejected_build,
        silver.silver_preview,
        deliveries.bronze_preview,
        deliveries.redelivered_loads,
        deliveries.silent_region_periods,
        dimensions.dimension_key_audit,
        dimensions.orphan_key_audit,
        dimensions.lookup_conformance,
        dimensions.customer_name_collisions,
        files.csv_schema_inference,
        files.csv_schema_drift,
        identity.product_identity_groups,
        identity.customer_identity_groups,
        loads.daily_load_report,
        loads.late_arrival_profile,
        loads.rejection_reason_counts,
        loads.layer_reconciliation,
        loads.resend_conflicts,
        orders.double_booked_lines,
        orders.order_header_reconciliation,
        orders.unit_price_outliers,
        raw_lines.bronze_column_profile,
        raw_lines.rule_failure_profile,
        raw_lines.approx_key_check,
        raw_lines.approx_hot_keys,
        raw_lines.rejected_audit_sample,
        affinity.product_pair_affinity,
        affinity.frequent_product_sets,
        affinity.product_copurchase_rank,
        customers.customer_rfm_scores,
        customers.customer_order_history,
        customers.customer_cohort_retention,
        customers.segment_revenue_as_of,
        fulfilment.shipping_delay_stats,
        fulfilment.open_order_backlog,
        join_cost.region_join_cost_report,
        join_cost.dimension_join_cost_report,
        products.daily_revenue_moving_average,
        products.top_products_per_category_month,
        products.product_abc_classes,
        products.discount_profitability,
        regions.region_market_join,
        regions.geography_revenue_rollup,
        regions.region_monthly_trend,
        revenue.top_five_products,
        revenue.top_region,
        revenue.monthly_revenue_trend,
        revenue.top_product_per_region,
        sketches.approx_active_customers,
        sketches.approx_sales_quantiles,
        categories.product_category_imputation,
        clusters.customer_value_clusters,
        forecast.category_revenue_forecast,
        losses.loss_line_classifier,
        recommendations.product_recommendations,
        shipping.shipping_cost_model,
    )
}
