"""Day-first date parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lpad, substring_index, to_date, when

# Supported formats: D/M/YYYY, D/M/YY and YYYY-M-D.
DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2})\z"
YEAR_FIRST_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = "69"
# Supported year range. It spans about 213,000 days, which bounds any group with one row per day.
FIRST_YEAR, LAST_YEAR = "1678", "2261"


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is malformed, invalid or out of range.

    The format is detected per value, so files with different date formats can be unioned.
    """
    year_digits = substring_index(text, "/", -1)
    century = when(year_digits >= CENTURY_PIVOT, "19").otherwise("20")
    year = lpad(year_digits, 4, century)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    day = substring_index(text, "/", 1)
    iso_date = when(
        text.rlike(DAY_FIRST_PATTERN) & year.between(FIRST_YEAR, LAST_YEAR),
        concat_ws("-", year, month, day),
    ).when(
        text.rlike(YEAR_FIRST_PATTERN)
        & text.substr(1, 4).between(FIRST_YEAR, LAST_YEAR),
        text,
    )
    return iso_date.try_cast("date")


def date_key(day: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return to_date(day).cast("string")
