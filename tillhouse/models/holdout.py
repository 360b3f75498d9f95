"""Time-based train/test split of silver data, so models are always tested on rows newer than their training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import measure

HOLDOUT_DAYS = 90


def with_holdout(
    df: DataFrame, date_col: str = "order_date", days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Materialize ``df`` and add a ``holdout`` flag for rows in the ``days`` days ending on its latest date."""
    materialized = measure(df, last_date=F.max(date_col).cast("string"))
    last_date = F.lit(materialized.observed["last_date"]).cast("date")
    return materialized.rows.withColumn(
        "holdout", F.col(date_col) > F.date_sub(last_date, days)
    )
