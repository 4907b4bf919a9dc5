"""Tenure in whole years from a text join date, as of a fixed day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomwork.functions.parsing import strict_date

# Layout of join dates in staff records, and the average year length used for tenure.
JOIN_DATE_FORMAT = "dd-MM-yyyy"
DAYS_PER_YEAR = Decimal("365.25")


def start_date(doj: Column | str, pattern: str = JOIN_DATE_FORMAT) -> Column:
    """The join date parsed strictly; anything else gives NULL."""
    return strict_date(doj, pattern)


def tenure_years(start: Column, as_of: dt.date | None = None) -> Column:
    """``round(days between start and as_of / 365.25)``, half up, as an int.

    ``as_of`` defaults to today. Because the value is rounded before any comparison,
    ``tenure > 10`` really means at least 10.5 years.
    """
    day = F.lit(as_of) if as_of is not None else F.current_date()
    years = F.datediff(day, start).cast("decimal(12,0)") / F.lit(DAYS_PER_YEAR)
    return F.round(years, 0).cast("int")
