"""Normalize free text so that formatting variants of the same value compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces, returning null if the result is empty."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(text), " {2,}", " ")), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so apply the UDF to distinct values only."""

    @F.pandas_udf("string")
    def to_nfc(values):
        return values.map(
            lambda value: unicodedata.normalize("NFC", value), na_action="ignore"
        )

    return to_nfc(text)
