"""Column expressions shared by the analyses.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from salescope.functions.arithmetic import idiv, iavg, rounded_ratio
from salescope.functions.dates import calendar_months, calendar_years, month_start, utc_date
from salescope.functions.labels import (
    age_band,
    cost_band,
    cost_band_labels,
    product_tier,
    spend_segment,
    versus_average,
    versus_previous,
)

__all__ = [
    "idiv",
    "iavg",
    "rounded_ratio",
    "calendar_months",
    "calendar_years",
    "month_start",
    "utc_date",
    "age_band",
    "cost_band",
    "cost_band_labels",
    "product_tier",
    "spend_segment",
    "versus_average",
    "versus_previous",
]
