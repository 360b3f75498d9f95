"""Stored aggregates that are maintained incrementally instead of being rebuilt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.comparison import null_safe_equal
from tillhouse.functions.money import revenue
from tillhouse.plans.loads import LOAD_TIMESTAMP
from tillhouse.scratch import Measured, measure
from tillhouse.sources.warehouse import ROW_REMOVED, ROW_VERSION, Warehouse

_BASE_MEASURES = ("sales", "line_count")


class RunningTotals:
    """A keyed table of additive measures: unrounded ``sales``, ``line_count`` and any ``extra_measures``.

    It exposes the keys, ``revenue`` and the extra measures. Revenue is always derived from unrounded sales, so
    rounding errors do not accumulate. Changes arrive in ascending steps, such as loads or micro-batches, and only
    affected rows are written. Each row stores its last applied step as a watermark, so reapplying a step is
    idempotent, even after a partial write.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        extra_measures: Sequence[str] = (),
        step: str = LOAD_TIMESTAMP,
        step_type: str = "timestamp_ntz",
    ):
        self.table = warehouse.keyed_table(
            name, keys, private=[*_BASE_MEASURES, "applied_through"]
        )
        self.keys = keys
        self.measures = [*_BASE_MEASURES, *extra_measures]
        self._step = step
        self._step_type = step_type

    def start(self, totals: DataFrame) -> int:
        """Overwrite the table with ``totals``, one row per key, and return the row count.

        The watermark is null unless ``totals`` provides an ``applied_through`` column.
        """
        widened_measures = (
            F.col(name).cast(
                "decimal(38,5)" if data_type.startswith("decimal") else "long"
            )
            for name, data_type in totals.select(*self.measures).dtypes
        )
        watermark = (
            F.col("applied_through")
            if "applied_through" in totals.columns
            else F.lit(None)
        )
        applied_through = watermark.cast(self._step_type).alias("applied_through")
        return self.table.replace(
            totals.select(*self.keys, revenue(), *widened_measures, applied_through)
        )

    def add(self, changes: DataFrame) -> int:
        """Add ``changes``, one row per key and step, in a single write. Return the number of keys that changed."""
        return self._put(self._after_each_step(measure(changes)).filter("is_last"))

    def add_step_by_step(self, changes: DataFrame) -> DataFrame:
        """Like :meth:`add`, but publish the table after every step. All steps are computed together first.

        Return each row's state after each step, with ``is_new`` and an ``added_`` delta column per measure.
        """
        step = F.col("applied_through")
        sorted_steps = F.array_sort(F.collect_set(step)).cast("array<string>")
        staged = measure(self._after_each_step(measure(changes)), steps=sorted_steps)
        for step_value in staged.observed["steps"]:
            self._put(
                staged.rows.filter(step == F.lit(step_value).cast(self._step_type))
            )
        return staged.rows.select("*", revenue())

    def restate(self, totals: DataFrame) -> int:
        """Upsert ``totals``, deleting keys whose ``line_count`` is zero. Return the number of keys that changed."""
        changed_df = self._beside_stored(measure(totals)).filter(
            ~null_safe_equal("change", "stored", self.measures)
        )
        return self._put(
            changed_df.selectExpr(
                *(f"change.{name}" for name in (*self.keys, *self.measures)),
                "stored.applied_through",
                f"coalesce(stored.{ROW_VERSION}, 0) + 1 AS {ROW_VERSION}",
            )
        )

    def _beside_stored(self, changes: Measured) -> DataFrame:
        stored_df = self.table.newest(changes).alias("stored")
        return changes.rows.alias("change").join(
            stored_df, null_safe_equal("change", "stored", self.keys), "left"
        )

    def _after_each_step(self, changes: Measured) -> DataFrame:
        """Compute running totals per key after each unapplied step. Each window partition has one row per step."""
        keys = [f"change.{key}" for key in self.keys]
        step = f"change.{self._step}"
        window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {step})"
        is_unapplied = (
            f"stored.applied_through IS NULL OR {step} > stored.applied_through"
        )
        pending_df = self._beside_stored(changes).filter(is_unapplied)
        return pending_df.selectExpr(
            *keys,
            f"{step} AS applied_through",
            f"coalesce(stored.{ROW_VERSION}, 0) + row_number() {window} AS {ROW_VERSION}",
            f"coalesce(stored.{ROW_REMOVED}, true) AND lag({step}) {window} IS NULL AS is_new",
            f"lead({step}) {window} IS NULL AS is_last",
            *(f"change.{name} AS added_{name}" for name in self.measures),
            *(
                f"sum(change.{name}) {window} + coalesce(stored.{name}, 0) AS {name}"
                for name in self.measures
            ),
        )

    def _put(self, totals: DataFrame) -> int:
        is_removed = (F.col("line_count") == 0).alias(ROW_REMOVED)
        columns = [
            *self.keys,
            ROW_VERSION,
            is_removed,
            revenue(),
            *self.measures,
            "applied_through",
        ]
        return self.table.put(totals.select(*columns))
