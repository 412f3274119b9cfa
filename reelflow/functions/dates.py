"""Release-calendar features from date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(text: Column) -> Column:
    """A date only for text that is an existing ``YYYY-MM-DD`` day, else null."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def calendar_columns(release_date: Column) -> dict[str, Column]:
    """Month, year, quarter and season flags; an invalid date gives 0, 0, quarter 1."""
    d = iso_date(release_date)
    month = F.coalesce(F.month(d), F.lit(0)).cast("int")
    return {
        "release_month": month,
        "release_year": F.coalesce(F.year(d), F.lit(0)).cast("int"),
        "release_quarter": F.coalesce(F.quarter(d), F.lit(1)).cast("int"),
        "is_summer_release": month.between(5, 8).cast("int"),
        "is_holiday_release": month.between(11, 12).cast("int"),
    }


def serving_month(release_date: Column) -> Column:
    """Month as the integer between the first and second '-' of text of 7+ characters, else 0."""
    part = F.split(release_date, "-")
    raw = F.when((F.length(release_date) >= 7) & (F.size(part) >= 2), F.get(part, 1))
    return F.coalesce(raw.try_cast("int"), F.lit(0)).cast("int")
