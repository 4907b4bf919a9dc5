"""Parsing of raw text fields into typed values, without throwing under ANSI mode.

Raw feeds deliver money and dates as text. Bad text must become NULL (a missing
value), never an error, and never a silently different number: ``'12,50'`` and
``'$20.00'`` are not amounts, while ``' 45.00'`` and ``'1e3'`` are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters removed by strip_space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# A plain numeral: optional sign, digits, optional point with digits, optional exponent.
PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Exact type for parsed amounts: 20 integer and 8 fractional digits. Sums widen to
# decimal(38, 8), so totals stay exact far beyond any realistic ledger.
AMOUNT_TYPE = DecimalType(28, 8)

# Text shapes accepted before a strict calendar parse, per date pattern.
DATE_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (not only blanks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def amount_value(c: Column | str, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Exact decimal value of a money text field, or NULL when it is not a plain numeral.

    Surrounding white space is ignored; thousands separators, currency signs, commas
    as decimal marks and empty text all give NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(PLAIN_NUMERAL), text.try_cast(dtype))


def strict_date(c: Column | str, pattern: str) -> Column:
    """Parse a date text strictly: the exact shape of ``pattern`` and a real calendar day.

    Other layouts, spaces, impossible days such as ``31-02-2020``, empty text and NULL
    all give NULL.
    """
    shape = DATE_SHAPES.get(pattern)
    if shape is None:
        raise ValueError(f"no strict shape known for date pattern {pattern!r}")
    text = _col(c)
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half up and return it as a double."""
    return F.round(_col(c), places).cast("double")


def rounded_quotient(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``places``, exactly.

    ``total`` is a decimal with at most 8 fractional digits and ``count`` a positive
    integer. The rounding is done in integer arithmetic, so no intermediate rounding
    of the quotient can move a value across a half-way point. NULL when ``count`` is
    0 or NULL. Returned as a double.
    """
    scale = 10**8
    t = _col(total)
    n = _col(count).cast("decimal(20,0)")
    units = (t.cast("decimal(38,8)") * F.lit(scale)).cast("decimal(38,0)")
    denom = n * F.lit(scale)
    mult = F.lit(2 * 10**places)
    q = F.call_function("div", F.abs(units) * mult + denom, F.lit(2) * denom)
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(10**places)).cast("double"))


# Body temperatures (Celsius) outside this range are sensor errors, not readings.
PLAUSIBLE_CELSIUS = (30.0, 45.0)


def plausible_temperature(c: Column | str) -> Column:
    """The temperature when it lies in the plausible range (ends included), else NULL."""
    t = _col(c)
    return F.when(t.between(*PLAUSIBLE_CELSIUS), t)
