"""Change detection that converts successive records of a key into numbered versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import (
    in_sequence,
    in_short_sequence,
    split_by_group_size,
)


def detect_new_versions(
    incoming_df: DataFrame,
    current_df: DataFrame | None,
    key: str,
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
    few_per_key: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return incoming records that are the first for their key or differ from the previous one in a tracked column.

    ``current_df`` holds the latest version of each existing key, and numbering continues from its ``version``.
    Incoming records must be newer than that version. The result contains the key, ``order_by``, ``tracked_columns``,
    ``version``, and the previous version's values as the struct ``before``. The ``carried`` columns are passed
    through from ``incoming_df``; they are not compared and need not exist in ``current_df``.

    Regular keys need one shuffle. Hot keys are deduplicated and then compared using range partitioning.
    Set ``few_per_key`` to skip hot key detection when every key is known to have few records.
    """
    columns = [key, *order_by, *tracked_columns]
    timeline_df = incoming_df.select(
        *columns, *carried, F.lit(None).cast("long").alias("_stored_version")
    )
    if current_df is not None:
        stored_df = current_df.select(
            *columns, F.col("version").alias("_stored_version")
        )
        timeline_df = timeline_df.unionByName(stored_df, allowMissingColumns=True)

    def assign_versions(
        df: DataFrame, apply_window: Callable[..., DataFrame]
    ) -> DataFrame:
        tracked_values = F.struct(*tracked_columns)
        with_previous_df = apply_window(
            df, [key], order_by, previous={"before": tracked_values}
        )
        changes_df = with_previous_df.filter(
            ~F.col("before").eqNullSafe(tracked_values)
        )
        versioned_df = apply_window(
            changes_df,
            [key],
            order_by,
            totals={"version": F.coalesce("_stored_version", F.lit(1))},
        )
        return versioned_df.filter("_stored_version IS NULL").drop("_stored_version")

    regular_df, skewed_df = (
        (timeline_df, None)
        if few_per_key
        else split_by_group_size(timeline_df, [key], order_by)
    )
    versions_df = assign_versions(regular_df, in_short_sequence)
    return (
        versions_df
        if skewed_df is None
        else versions_df.unionByName(assign_versions(skewed_df.distinct(), in_sequence))
    )
