"""Date parsing and calendar arithmetic that never fails on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def strict_date(text: Column, pattern: str, shape: str) -> Column:
    """The date ``text`` names in ``pattern``, or null when it is not a real date of that shape."""
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def first_use(text: Column) -> Column:
    """Date of a first-use value written YYYY-MM-DD or DD/MM/YYYY; null otherwise."""
    t = F.trim(text)
    return F.coalesce(strict_date(t, "yyyy-MM-dd", ISO_DATE), strict_date(t, "dd/MM/yyyy", DMY_DATE))


def first_use_status(text: Column) -> Column:
    """'iso', 'dmy', 'missing' (null or empty) or 'invalid'."""
    t = F.trim(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(strict_date(t, "yyyy-MM-dd", ISO_DATE).isNotNull(), F.lit("iso"))
        .when(strict_date(t, "dd/MM/yyyy", DMY_DATE).isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("invalid"))
    )


def add_years(d: Column, years: int) -> Column:
    """Shift a date by whole calendar years; 29 February becomes 28 February."""
    return F.add_months(d, 12 * years)


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.extract(F.lit("WEEK"), d).cast("int")


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.extract(F.lit("DAYOFWEEK_ISO"), d).cast("int")


def week_start(d: Column) -> Column:
    """The Monday of a date's ISO week."""
    return F.to_date(F.date_trunc("week", d))


def age_years(later: Column, earlier: Column) -> Column:
    """Years between two dates, counted as days / 365.25."""
    return F.datediff(later, earlier) / F.lit(365.25)


def whole_years(later: Column, earlier: Column) -> Column:
    """Whole calendar years between two dates; a 29 February comes round on 28 February."""
    years = F.year(later) - F.year(earlier)
    return (years - F.when(F.add_months(earlier, 12 * years) > later, 1).otherwise(0)).cast("int")
