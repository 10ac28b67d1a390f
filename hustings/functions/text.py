"""String concatenation and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    trim,
    when,
)


def concat_non_null(*cols: Column | str) -> Column:
    """Concatenate the non-null values with single spaces, or return null if all are null."""
    return when(coalesce(*cols).isNotNull(), concat_ws(" ", *cols))


def fold_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return lower(nullif(trim(text), lit("")))


def fold_name(name: Column | str) -> Column:
    """Normalise ``name`` with ``fold_text`` and collapse repeated spaces."""
    return regexp_replace(fold_text(name), " {2,}", " ")


def phone_digits(phone: Column | str) -> Column:
    """Extract the digits of a phone number, returning null for placeholders with no non-zero digit."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]+", ""))
