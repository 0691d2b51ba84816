"""Media-response transforms: weekday indicators, closed GRP intervals and
the logistic S-curve."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday indicator columns in the order the media series stores them
# (Wednesday is the series' baseline and has no stored column).
STORED_DUMMIES = ["seasonality_monday", "seasonality_tuesday", "seasonality_thursday",
                  "seasonality_friday", "seasonality_saturday", "seasonality_sunday"]

# All seven weekdays, Monday first, as English names.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The four GRP intervals, closed at both ends, with their column names.
GRP_BINS = [("bin_0_1_2_5", 0.1, 2.5), ("bin_2_5_5", 2.5, 5.0),
            ("bin_5_7_5", 5.0, 7.5), ("bin_7_5_10", 7.5, 10.0)]


def weekday_name(day: Column) -> Column:
    return F.date_format(day, "EEEE")


def weekday_number(day: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def weekday_indicator(day: Column, weekday: str, baseline: str = "Wednesday") -> Column:
    if weekday == baseline:
        return F.lit(0)
    return (weekday_name(day) == F.lit(weekday)).cast("int")


def interval_indicator(x: Column, low: float, high: float) -> Column:
    """1 when low <= x <= high, 0 otherwise, null for null x."""
    return x.between(F.lit(low), F.lit(high)).cast("int")


def s_curve(x: Column, L: float = 10.0, k: float = 1.25, x0: float = 5.0, zero_at_zero: bool = False) -> Column:
    """L / (1 + exp(-k (x - x0))); overflow of exp gives 0."""
    value = F.lit(L) / (F.lit(1.0) + F.exp(F.lit(-k) * (x - F.lit(x0))))
    if zero_at_zero:
        return F.when(x.isNull(), F.lit(None).cast("double")).when(x <= 0, F.lit(0.0)).otherwise(value)
    return value
