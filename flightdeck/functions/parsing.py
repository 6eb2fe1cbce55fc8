"""Text-to-value parsing that turns bad input into NULL instead of failing.

Spark 4 runs with ANSI mode on, where a plain cast of ``'n/a'`` raises. The
raw exports are dirty on purpose, so every parse here yields NULL for text
that is not a well-formed value, and never accepts Spark-only spellings such
as ``1d``, ``NaN`` or ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction, optional exponent,
# surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A strict calendar date with a four-digit year and two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A zone-less date-time: date, 'T' or a space, time, optional fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# A scheduled clock time written as one to four ASCII digits (hhmm).
CLOCK_PATTERN = r"^[0-9]{1,4}$"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a decimal number; NULL text gives NULL."""
    return text.rlike(DECIMAL_PATTERN)


def decimal_or_null(text: Column) -> Column:
    """The double value of decimal-number text, else NULL."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text with two-digit month and day, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_datetime(text: Column) -> Column:
    """Instant of zone-less ``yyyy-MM-dd[T ]HH:mm:ss[.f]`` text read as UTC, else NULL.

    The explicit ``Z`` suffix makes the result independent of the session
    time zone; impossible dates such as February 30th give NULL.
    """
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp"))


def clock_hour(text: Column) -> Column:
    """Hour of an ``hhmm`` clock text of one to four digits (``2400`` gives 24), else NULL."""
    return F.when(text.rlike(CLOCK_PATTERN), F.floor(text.cast("int") / 100).cast("int"))


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``hhmm`` clock text of one to four digits (``2400`` gives 1440), else NULL."""
    value = text.cast("int")
    return F.when(text.rlike(CLOCK_PATTERN), (F.floor(value / 100) * 60 + value % 100).cast("int"))


def clock_minutes(clock: Column) -> Column:
    """Minutes after midnight of a four-digit clock time (0000 to 2359, or 2400); NULL for other text."""
    minutes = F.substring(clock, 1, 2).try_cast("int") * 60 + F.substring(clock, 3, 2).try_cast("int")
    return F.when(clock.rlike(r"\A(([01][0-9]|2[0-3])[0-5][0-9]|2400)\z"), minutes)
