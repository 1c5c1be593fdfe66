"""Column expressions: truncating division, calendar boundaries, percent text, bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.functions import (
    age_band,
    calendar_months,
    calendar_years,
    cost_band,
    cost_band_labels,
    idiv,
    rounded_ratio,
    utc_date,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("a,b,q", [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (0, 5, 0), (5, 0, None), (None, 2, None)])
def test_idiv_truncates_toward_zero(spark, a, b, q):
    assert one(spark, idiv(F.lit(a).cast("bigint"), F.lit(b).cast("bigint"))) == q


def test_calendar_boundaries(spark):
    a, b = F.lit(dt.date(2022, 1, 31)), F.lit(dt.date(2023, 1, 1))
    assert one(spark, calendar_months(a, b)) == 12
    assert one(spark, calendar_years(F.lit(dt.date(2005, 12, 31)), F.lit(dt.date(2025, 1, 15)))) == 20
    assert one(spark, calendar_months(b, a)) == -12


def test_rounded_ratio_is_exact_at_half(spark):
    # 7985 / 10 = 798.5 exactly; rounded to 0 digits away from zero
    assert one(spark, rounded_ratio(F.lit(7985), F.lit(10), 0)) == 799
    assert one(spark, rounded_ratio(F.lit(-7985), F.lit(10), 0)) == -799
    assert one(spark, rounded_ratio(F.lit(3993), F.lit(5), 1)) == 7986


def test_bands(spark):
    assert cost_band_labels() == ["Below 100", "100-500", "500-1000", "Above 1000"]
    got = [one(spark, cost_band(F.lit(c).cast("bigint"))) for c in (99, 100, 500, 501, 1000, 1001, None)]
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000"]
    ages = [one(spark, age_band(F.lit(a).cast("bigint"))) for a in (-3, 19, 20, 29, 49, 50, None)]
    assert ages == ["Under 20", "Under 20", "20-29", "20-29", "40-49", "Above 50", "Above 50"]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
