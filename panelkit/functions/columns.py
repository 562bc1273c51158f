"""Scalar column functions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def id_to_string(c: ColumnOrName, missing: str | None = None) -> Column:
    """An id shipped as a double (``10001.0``) written as integer digits (``'10001'``).

    NULL, NaN and values that do not fit a long become ``missing`` (NULL by default,
    ``''`` for sector codes).
    """
    c = _col(c)
    digits = F.when(~F.isnan(c), c.try_cast("long")).cast("string")
    return digits if missing is None else F.coalesce(digits, F.lit(missing))


def blank_to_null(c: ColumnOrName) -> Column:
    """A string that is empty after trimming becomes NULL."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def is_blank(c: ColumnOrName) -> Column:
    """True for a non-NULL string that is empty after trimming."""
    return F.trim(_col(c)) == ""


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """A date and an ``HH:mm:ss`` time of day as one timestamp in the session's zone."""
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), F.coalesce(_col(time), F.lit("00:00:00")))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def cusip8(c: ColumnOrName) -> Column:
    """Issue prefix: the first 8 characters of a 9-character CUSIP; shorter values stay whole."""
    return F.substring(_col(c), 1, 8)


def cusip6(c: ColumnOrName) -> Column:
    """Issuer prefix: the first 6 characters of a CUSIP."""
    return F.substring(_col(c), 1, 6)


def zero_pad(c: ColumnOrName, width: int = 10) -> Column:
    """Left-pads with zeros to ``width``; longer values are never shortened."""
    c = _col(c).cast("string")
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def composite_key(*cols: ColumnOrName, sep: str = "_") -> Column:
    """Joins parts with ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def archive_year(c: ColumnOrName) -> Column:
    """``'2015q2'`` or ``'2015q2.zip'`` gives 2015."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def archive_order(c: ColumnOrName) -> Column:
    """Sort key of an archive name: year * 10 + quarter."""
    name = F.regexp_replace(_col(c), r"\.zip$", "")
    year = F.regexp_extract(name, r"^(\d{4})", 1).try_cast("int")
    quarter = F.regexp_extract(name, r"[qQ](\d)", 1).try_cast("int")
    return year * 10 + F.coalesce(quarter, F.lit(0))


def period_from_filename(c: ColumnOrName) -> Column:
    """Archive name without its extension: ``'2015q2.zip'`` gives ``'2015q2'``."""
    return F.regexp_replace(_col(c), r"\.[^.]*$", "")


def safe_divide(x: ColumnOrName, y: ColumnOrName) -> Column:
    """x / y, where 0 / 0 is 0 and x / 0 is the sign of x."""
    x, y = _col(x), _col(y)
    return F.when(y == 0, F.signum(x)).otherwise(F.try_divide(x, y))


def is_finite(c: ColumnOrName) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or(c: ColumnOrName, value: float = 0.0) -> Column:
    """Replaces NULL, NaN and infinities by ``value``."""
    c = _col(c)
    return F.when(is_finite(c), c).otherwise(F.lit(value))


def count_with_percent(n: ColumnOrName, total: ColumnOrName, digits: int = 1) -> Column:
    """Text such as ``'3 (37.5%)'``."""
    pct = F.bround(F.try_divide(_col(n) * 100.0, _col(total)), digits)
    return F.format_string("%d (%s%%)", _col(n), pct.cast("string"))


def first_non_empty(*arrays: ColumnOrName) -> Column:
    """The first array with at least one element, else NULL."""
    return F.coalesce(*[F.when(F.size(_col(a)) > 0, _col(a)) for a in arrays])


def sorted_distinct(c: ColumnOrName) -> Column:
    """Aggregate: the sorted distinct non-NULL values, an empty array when there are none."""
    return F.sort_array(F.collect_set(_col(c)))
