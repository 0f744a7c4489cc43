"""Forecast the hourly requests of the coming day, and of each past day from the days before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.access_logs import hourly_traffic, read_lines

DAY = 24 * 3600
# An effect seen this many times counts half; rarer ones count less, so that one odd day doesn't rule a forecast.
HALF_HOUR_EFFECT = 3
HALF_WEEKDAY_EFFECT = 24


def with_earlier_days(hours: DataFrame) -> DataFrame:
    """The hours, and 24 more for the date after the last, each with the number of earlier days and their mean requests.

    A day's hours travel as one row, so the running totals pass over one row a day.
    """
    day = F.floor(F.unix_seconds("hour_start") / DAY)
    hour = F.struct("hour_start", "requests")
    days = hours.groupBy(day.alias("day")).agg(
        F.collect_list(hour).alias("hours"), F.sum("requests").alias("total"), F.count("requests").alias("n")
    )
    in_order = Window.orderBy("day")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def entry(day: Column, hours: Column, days_before: Column, frame) -> Column:
        mean = F.sum("total").over(frame) / F.sum("n").over(frame)
        return F.struct(day.alias("day"), hours.alias("hours"), days_before.alias("days_before"), mean.alias("mean"))

    next_day = F.col("day") + 1
    coming = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.struct(
            F.timestamp_seconds(next_day * DAY + h * 3600).alias("hour_start"), F.lit(None).cast("bigint").alias("requests")
        ),
    )
    number = F.row_number().over(in_order)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entries = F.array(
        entry(F.col("day"), F.col("hours"), number - 1, before),
        F.when(F.lead("day").over(in_order).isNull(), entry(next_day, coming, number, upto)),
    )
    listed = days.select(F.array_compact(entries).alias("entries")).select(F.inline("entries"))
    return listed.select("day", "days_before", "mean", F.inline("hours"))


def forecast_traffic(hours: DataFrame, least_days: int = 7) -> DataFrame:
    """hour_start, requests and forecast for the hours of each day with ``least_days`` earlier ones, and of the coming day.

    ``hours`` holds hour_start and requests, one row per hour with any.  A forecast is the mean of all earlier days'
    hours, plus how far this hour of the day and this day of the week lay above it; effects seen only a few
    times are drawn towards zero.  It depends on earlier days alone, is never negative, and comes with null requests for the
    coming day.  Too few days, or an empty table, give no rows.
    """
    known = with_earlier_days(hours.select("hour_start", "requests")).withColumns(
        {"hour": F.pmod(F.unix_seconds("hour_start"), F.lit(DAY)), "weekday": F.pmod("day", F.lit(7))}
    )

    def effect(by: str, half: int) -> Column:
        earlier = Window.partitionBy(by).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        seen = F.count("requests").over(earlier)
        above = F.avg("requests").over(earlier) - F.col("mean")
        return F.coalesce(above * seen / (seen + half), F.lit(0.0))

    effects = known.withColumns({"by_hour": effect("hour", HALF_HOUR_EFFECT), "by_weekday": effect("weekday", HALF_WEEKDAY_EFFECT)})
    forecast = F.greatest(F.col("mean") + F.col("by_hour") + F.col("by_weekday"), F.lit(0.0))
    return effects.where(F.col("days_before") >= least_days).select("hour_start", "requests", forecast.alias("forecast"))


def access_log_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hourly requests of the coming day, and of past days as a test of the forecasts."""
    return forecast_traffic(hourly_traffic(read_lines(spark, root)))
