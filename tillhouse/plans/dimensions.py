"""Customer, product and location dimensions, and the lookups that enrich order lines with them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import get_latest_records
from tillhouse.plans.cleaning import standardize
from tillhouse.schemas import ARRIVAL_ORDER, SOURCE_SCHEMAS
from tillhouse.scratch import Measured, measure, measure_in_place
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds


@dataclass(frozen=True)
class Dimension:
    """A dimension feed that order lines reference by foreign key."""

    feed: str
    key: str
    attributes: tuple[str, ...]

    @classmethod
    def of_source(cls, feed: str) -> "Dimension":
        """Create a dimension from a source schema, using its first column as the key."""
        key, *attributes = SOURCE_SCHEMAS[feed].names
        return cls(feed, key, tuple(attributes))

    def only(self, columns: Collection[str]) -> "Dimension":
        """Return a copy of this dimension restricted to the attributes in ``columns``."""
        return replace(
            self, attributes=tuple(name for name in self.attributes if name in columns)
        )

    def is_lacking(self) -> Column:
        """Return a predicate for enriched lines whose dimension key is set but whose attributes are all null."""
        return F.isnotnull(self.key) & F.coalesce(*self.attributes).isNull()

    def current(self, feeds: Feeds) -> DataFrame:
        """Return the latest standardized row per key. Keys are unique, so joining to the result cannot fan out."""
        rows = feeds[self.feed].filter(f"{self.key} IS NOT NULL")
        return standardize(
            get_latest_records(rows, [self.key], ARRIVAL_ORDER).select(
                self.key, *self.attributes
            )
        )

    def bounded(self, feeds: Feeds) -> Measured:
        """Return :meth:`current` unmaterialized, for a single use, with the full feed's size as an upper bound."""
        return measure_in_place(
            feeds[self.feed].select(self.key, *self.attributes)
        ).bounding(self.current(feeds))


CUSTOMERS = Dimension.of_source("customers")
PRODUCTS = Dimension.of_source("products")
LOCATIONS = Dimension.of_source("locations")

# Ordered largest first, so joins that may need a shuffle run while the rows are still narrow.
DIMENSIONS = (CUSTOMERS, PRODUCTS, LOCATIONS)

# Dimensions whose rows can arrive after the order lines that reference them, mapped to their name attribute.
LATE_ARRIVING_DIMENSIONS = {CUSTOMERS: "customer_name", PRODUCTS: "product_name"}


@dataclass(frozen=True)
class Snapshots:
    """Dimension snapshots, taken once so that all writes in a run see a consistent state."""

    by_key: Mapping[str, Measured]

    @classmethod
    def take(
        cls, feeds: Feeds, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> "Snapshots":
        """Materialize each dimension's current rows and measure their size."""
        tables = [dimension.current(feeds) for dimension in dimensions]
        snapshots = run_concurrently(
            tables[0].sparkSession, (partial(measure, df) for df in tables)
        )
        return cls(
            {
                dimension.key: snapshot
                for dimension, snapshot in zip(dimensions, snapshots)
            }
        )

    def large_and_small(self) -> tuple["Snapshots", "Snapshots"]:
        """Split the snapshots into those that need a shuffle join and those small enough to broadcast."""
        small = {
            key: snapshot for key, snapshot in self.by_key.items() if snapshot.small
        }
        large = {
            key: snapshot for key, snapshot in self.by_key.items() if key not in small
        }
        return Snapshots(large), Snapshots(small)

    def enrich(self, lines: DataFrame, raw_rows: DataFrame | None = None) -> DataFrame:
        """Left-join the dimension attributes to ``lines``. They are null where the join key is null or unmatched.

        Skewed keys are estimated from ``raw_rows`` if given, which avoids an extra evaluation of ``lines``.
        """
        key_source = lines if raw_rows is None else raw_rows
        salt_columns = [name for name in ("row_id", "line_no") if name in lines.columns]
        for key, snapshot in self.by_key.items():
            lines = join_lookup(
                lines, snapshot, [key], spread_by=salt_columns, key_source=key_source
            )
        return lines


EMPTY_SNAPSHOTS = Snapshots({})
