"""Column expressions shared by the operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, crc32, lit, make_valid_utf8, translate


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(key: Column, num_folds: int, fold: int) -> Column:
    """Check whether the stringified key's CRC-32 modulo ``num_folds`` is ``fold``; false for null."""
    return (crc32(key.cast("string")) % num_folds).eqNullSafe(fold)
