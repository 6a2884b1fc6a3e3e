"""Helpers for missing values, identifier validation, date parsing and safe arithmetic."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    replace,
    sha2,
    struct,
    substring_index,
    to_json,
    try_divide,
    unhex,
    when,
)

# Placeholders that spreadsheets and DataFrame exports write for missing values, matched against the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

PER_MILLION = 1_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def validate_identifiers(names: Sequence[str]) -> Sequence[str]:
    """Require plain identifiers, since labels and measures are used in column names, directory names and SQL."""
    if invalid_names := [
        name for name in names if not re.fullmatch(r"[A-Za-z0-9_]+", name)
    ]:
        raise ValueError(
            f"Names may hold only ASCII letters, digits and underscores: {invalid_names}"
        )
    return names


def marker_as_null(text: Column) -> Column:
    """Replace missing-value markers with null. Matching is exact, including case and whitespace."""
    return when(~text.isin(*MISSING_MARKERS), text)


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def is_finite(number: Column) -> Column:
    """Check that the number is not null, NaN or infinite. Uses a range check to allow Parquet predicate pushdown."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``M/d/yyyy``; return null for other formats and invalid dates."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    reordered = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_US_DATE_PATTERN), reordered)
        .try_cast("date")
    )


def date_string_variants(day: date) -> list[str]:
    """Return every string that :func:`parse_date` parses as ``day``, for filtering without parsing."""
    us_variants = {
        f"{day.month:0{m}d}/{day.day:0{d}d}/{day.year:04d}"
        for m in (1, 2)
        for d in (1, 2)
    }
    return [day.isoformat(), *sorted(us_variants)]


def per_million(count: Column, population: Column) -> Column:
    """Return the rate per million residents, or null if either input is null or the population is 0."""
    return try_divide(count, population) * PER_MILLION


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of a row's values, for use in equality comparisons."""
    return unhex(sha2(to_json(struct(*columns)), 256))
