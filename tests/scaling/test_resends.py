from tests.feeds import make_order_line, write_feeds
from tests.scaling.traffic import LINES, count_large_shuffles, stages_run
from tillhouse.audits.loads import resend_conflicts


def test_detects_conflicts_without_shuffling_unmatched_history_in_key_range(
    spark_at_scale, plain_dir
):
    with stages_run(spark_at_scale) as stages:
        conflicts = (
            resend_conflicts(spark_at_scale, plain_dir)
            .select("row_id", "changed_columns")
            .collect()
        )
    assert conflicts == [(0, "sales")]
    assert count_large_shuffles(stages) == 0


def test_daily_rows_with_unique_keys_are_counted_but_not_materialized(
    either_session, tmp_path
):
    resent_rows = [
        make_order_line(0, 2, sales=3),
        make_order_line(LINES, 2, quantity=99),
        make_order_line(7, 2),
    ]
    daily_rows = [
        *(make_order_line(row_id, 1) for row_id in range(1, LINES + 1)),
        *resent_rows,
    ]
    feed_dir = write_feeds(
        tmp_path,
        order_items=[
            make_order_line(0),
            make_order_line(-1),
            make_order_line(-1, 1, sales=4),
        ],
        daily_items=daily_rows,
    )
    with stages_run(either_session) as stages:
        conflicts = (
            resend_conflicts(either_session, feed_dir)
            .select("row_id", "changed_columns")
            .collect()
        )
    assert sorted(conflicts) == [(0, "sales"), (LINES, "quantity")]
    assert max(stage.outputRecords() for stage in stages) == len(resent_rows)
