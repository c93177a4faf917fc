"""Parsing of typed-in text: decimals, years, dates, status codes, entity keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.functions.text import strip

# A plain decimal number with '.' as the point, optional sign and surrounding
# white space.  Decimal commas, placeholders such as '#NULO!' and suffixed
# text like '1d' do not match (try_cast alone would read '1d' as a double).
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Lesson and class-history dates: 'YYYY-MM-DD', optionally ' HH:MM:SS'.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Legacy names of the form 'aluno', an optional '-', '_' or space, then digits.
STUDENT_NAME_PATTERN = r"(?i)^aluno[-_ ]?(\d+)$"


def parse_decimal(c: Column) -> Column:
    """Text -> double when it is a plain '.' decimal, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_integral_year(c: Column) -> Column:
    """Text such as '2022' or '2022.0' -> 2022; anything else -> NULL."""
    value = parse_decimal(c)
    return F.when(value == F.floor(value), value.cast("int"))


def date_from_text(c: Column) -> Column:
    """A valid 'YYYY-MM-DD[ HH:MM:SS]' text -> date; anything else -> NULL."""
    return (
        F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
        .when(c.rlike(DATETIME_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        .cast("date")
    )


def year_from_text(c: Column) -> Column:
    return F.year(date_from_text(c))


def normalized_status(c: Column) -> Column:
    return strip(F.upper(c))


def present_flag(status: Column) -> Column:
    """1.0 when the attendance status is 'P', 0.0 otherwise, NULL for no status."""
    s = normalized_status(status)
    return F.when(s.isNotNull(), (s == "P").cast("double"))


def absent_flag(status: Column) -> Column:
    """1.0 when the attendance status starts with 'F' (absent, justified or not)."""
    s = normalized_status(status)
    return F.when(s.isNotNull(), s.startswith("F").cast("double"))


def entity_key_from_name(name: Column) -> Column:
    """'ALUNO-12', 'aluno 007', 'Aluno12' -> 'RA-12', 'RA-007', 'RA-12';
    any other stripped name is its own key."""
    s = strip(name)
    return F.when(
        s.rlike(STUDENT_NAME_PATTERN),
        F.concat(F.lit("RA-"), F.regexp_extract(s, STUDENT_NAME_PATTERN, 1)),
    ).otherwise(s)
