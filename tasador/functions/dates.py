"""Date and age expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_nanos(ts: Column) -> Column:
    """Nanoseconds since 1970-01-01 of a timestamp without time zone (no session time
    zone is involved)."""
    micros = F.timestamp_diff("MICROSECOND",
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return micros * F.lit(1000)


def rebase_age(age: Column, ts: Column, year: int = 2016) -> Column:
    """Age as of ``year``: ``age + (year - year(ts))``."""
    return age + (F.lit(year) - F.year(ts))


def age_band(age: Column) -> Column:
    """Right-closed bands: <=20 -> 1, <=40 -> 2, <=60 -> 3, else 4 (null stays null)."""
    return (F.when(age <= 20, 1).when(age <= 40, 2).when(age <= 60, 3)
            .when(age.isNotNull(), 4).cast("int"))


def age_segment(age: Column) -> Column:
    """Left-closed segments used by age-segmented pricing: <10, 10..39, >=40."""
    return F.when(age < 10, 0).when(age < 40, 1).when(age.isNotNull(), 2).cast("int")
