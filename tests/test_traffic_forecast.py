import datetime as dt

import numpy as np

from quarry.plans.access_logs import hourly_traffic, read_lines
from quarry.plans.traffic_forecast import forecast_traffic

START = dt.datetime(2026, 3, 2)


def hours_table(spark, days, requests):
    rows = [(START + dt.timedelta(days=d, hours=h), requests(d, h)) for d in days for h in range(24)]
    return spark.createDataFrame(rows, "hour_start timestamp, requests bigint")


def test_forecast_learns_hours_and_weekdays_from_earlier_days_only(spark):
    def busy(day, hour):
        return 100 + 10 * hour + (300 if day % 7 == 5 else 0)

    days = [d for d in range(30) if d != 3]  # a day without requests
    got = forecast_traffic(hours_table(spark, days, busy)).toPandas().sort_values("hour_start")
    assert len(got) == (30 - 8 + 1) * 24 and got.forecast.min() >= 0
    assert got.hour_start.is_unique and got.requests.isna().sum() == 24
    assert got.hour_start.max() == START + dt.timedelta(days=30, hours=23)
    past = got[got.requests.notna()]
    mean = [np.mean([busy(d, h) for d in days if d < (t - START).days for h in range(24)]) for t in past.hour_start]
    assert ((past.requests - past.forecast) ** 2).mean() < 0.5 * ((past.requests - mean) ** 2).mean()
    # a later day changes nothing before it
    changed = forecast_traffic(hours_table(spark, days, lambda d, h: busy(d, h) if d < 20 else 9999)).toPandas()
    both = got.merge(changed, on="hour_start")
    same = both.hour_start < START + dt.timedelta(days=21)
    assert np.allclose(both.forecast_x[same], both.forecast_y[same]) and not np.allclose(both.forecast_x, both.forecast_y)


def test_too_few_days_give_no_forecast(spark):
    week = hours_table(spark, range(7), lambda d, h: 5)
    assert forecast_traffic(week).count() == 24
    assert forecast_traffic(week.where("hour_start >= '2026-03-03'")).count() == 0
    assert forecast_traffic(week.limit(0)).count() == 0


def test_forecast_of_the_access_log_is_no_worse_than_the_mean(spark, data_root):
    hours = hourly_traffic(read_lines(spark, f"{data_root}/sf0.1")).select("hour_start", "requests").toPandas()
    got = forecast_traffic(spark.createDataFrame(hours)).toPandas()
    past = got[got.requests.notna()]
    mean = np.array([hours.requests[hours.hour_start < t.normalize()].mean() for t in past.hour_start])
    assert len(past) and ((past.requests - past.forecast) ** 2).mean() ** 0.5 <= 1.1 * ((past.requests - mean) ** 2).mean() ** 0.5
