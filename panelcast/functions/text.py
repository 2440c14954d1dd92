"""Column builders that read codes, years, dates and numbers out of dirty text.

All of them are native Spark expressions, so they run inside whole-stage
code generation; none raises on bad input, bad input gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int = 2) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never cutting a longer one.

    ``lpad`` alone would truncate ``'1001'`` to ``'10'``, so the target length
    is the larger of the text's length and ``width``.
    """
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def parent_code(c, width: int = 5, prefix: int = 2) -> Column:
    """Region part of a county code: pad to ``width``, keep the first ``prefix`` characters.

    ``'7123'`` gives ``'07'``, ``'41005'`` gives ``'41'``, a region-level ``'41'`` gives ``'00'``.
    """
    return F.substring(pad_code(c, width), 1, prefix)


def year_from_text(c) -> Column:
    """First run of four digits as an int (``'2010-2019'`` gives 2010); null when none."""
    digits = F.regexp_extract(_col(c).cast("string"), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def parse_dirty_number(c) -> Column:
    """Number from dirty rate text.

    Commas become points, then the first run of digits, optionally followed by a
    point and more digits, is read: ``'12,5'`` is 12.5, ``'-3.4'`` is 3.4,
    ``'1.234,5'`` is 1.234 and ``'4.3e-02'`` is 4.3.  Text without digits is null.
    """
    text = F.regexp_replace(_col(c).cast("string"), ",", ".")
    number = F.regexp_extract(text, r"([0-9]+\.?[0-9]*)", 1)
    return F.when(number != "", number.try_cast("double"))


def iso_date(c) -> Column:
    """The date of text written exactly ``yyyy-MM-dd`` and naming a real calendar day, else null."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def lead_year(c) -> Column:
    """Integer value of the first four characters when they are four digits, else null."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def date_status(c) -> Column:
    """``'valid'``, ``'null'`` or ``'invalid'`` for a date text column."""
    s = _col(c)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(iso_date(s).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def split_header(c) -> Column:
    """A raw comma-separated header line as an array of trimmed, lower-cased names."""
    return F.transform(F.split(_col(c), ","), lambda x: F.lower(F.trim(x)))


def year_from_date(c, fallback_leading_digits: bool = False) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date text, else null.

    With ``fallback_leading_digits`` a text whose date does not parse still
    gives the year of its leading four digits.
    """
    s = _col(c)
    year = F.year(iso_date(s))
    if fallback_leading_digits:
        return F.coalesce(year, lead_year(s))
    return year
