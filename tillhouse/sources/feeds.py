"""Read landed feeds, each stored as one Parquet table, using their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FEED_SCHEMAS
from tillhouse.sources.folders import exists

# Maps feed names to DataFrames. Either a plain dict or a FeedFolder can be used.
Feeds = Mapping[str, DataFrame]


class FeedFolder(Feeds):
    """A mapping of the feeds in a folder, each loaded lazily on access.

    The folder contains one ``<feed>.parquet`` per feed, or is the location of a warehouse with bronze tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._naming = (
            "bronze_{}"
            if exists(spark, f"{folder}/bronze_order_items")
            else "{}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(FEED_SCHEMAS[name]).parquet(
            f"{self._folder}/{self._naming.format(name)}"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)


def create_empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the feed's schema."""
    return spark.range(0).select().to(FEED_SCHEMAS[name])
