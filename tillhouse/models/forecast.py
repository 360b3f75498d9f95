"""A top-down forecast of daily revenue per category.

Individual categories are too noisy to estimate weekly or yearly seasonality. Seasonality is therefore
estimated from total revenue, and the forecast is allocated to categories by revenue share:

    forecast = recent daily level x seasonal factor x weekday factor x category share
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.models.holdout import with_holdout
from tillhouse.plans.silver_view import open_silver
from tillhouse.reports.products import daily_category_sales

FORECAST_DAYS = 28

# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
_YEAR_DAYS = 364


def _safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator), F.lit(default)
    )


def forecast_holdout(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Return the last ``days`` days of a gap-free ``sales`` series by ``category`` and ``date``, with a ``forecast``.

    The level is the mean over the window just before the holdout. The seasonal factor is the ratio of mean sales in
    the holdout window to the preceding window in prior years; it defaults to 1 until there is a year of history.
    """
    series = with_holdout(series, "date", days)
    training = series.filter("NOT holdout")
    training = training.withColumn(
        "age", F.datediff(training.select(F.max("date")).scalar(), "date")
    )
    daily_totals = training.groupBy("date", "age").agg(F.sum("sales").alias("sales"))

    def mean_where(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("sales")))

    age = F.col("age")
    season_offset = F.col("age") % _YEAR_DAYS
    level = F.zeroifnull(mean_where(age < days)).cast("double")
    seasonal_factor = _safe_divide(
        mean_where(season_offset >= _YEAR_DAYS - days),
        mean_where((age >= _YEAR_DAYS) & (season_offset < days)),
        1.0,
    )
    weekday_factors = (
        _safe_divide(mean_where(F.weekday("date") == day), F.avg("sales"), 1.0)
        for day in range(7)
    )
    weekday_forecasts = daily_totals.select(
        F.array(*(level * seasonal_factor * factor for factor in weekday_factors))
    ).scalar()

    trailing_year = training.filter(age < _YEAR_DAYS)
    share = _safe_divide(
        F.col("sales"), trailing_year.select(F.sum("sales")).scalar(), 0.0
    ).alias("share")
    shares = (
        trailing_year.groupBy("category")
        .agg(F.sum("sales").alias("sales"))
        .select("category", share)
        .alias("shares")
    )
    holdout = (
        series.filter("holdout")
        .alias("day")
        .join(shares, F.expr("day.category <=> shares.category"), "left")
    )
    forecast = F.zeroifnull("share") * weekday_forecasts[F.weekday("date")]
    return holdout.select("day.category", "date", "sales", forecast.alias("forecast"))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily revenue per category on the last four weeks of silver data, returning forecasts and actuals."""
    backtest = forecast_holdout(daily_category_sales(open_silver(spark, data_dir)))
    return backtest.select("category", "date", revenue(), "forecast")
