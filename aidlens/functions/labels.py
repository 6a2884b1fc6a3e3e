"""Column expressions for label names and packed label strings such as ``related-1;plea_for_help-0``.

Expressions with one term per label are built as SQL strings. This takes a single JVM call, whereas the
Column API would make several per label.
"""

from collections.abc import Iterable, Sequence, Sized
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    expr,
    initcap,
    regexp_extract,
    translate,
    zip_with,
)

from aidlens.functions.values import validate_identifiers

SEPARATOR = ";"


def label_array(labels: Sequence[str]) -> Column:
    """Return the label names as an array literal."""
    names = ", ".join(f"'{label}'" for label in validate_identifiers(labels))
    return expr(f"cast(array({names}) as array<string>)")


def is_well_formed(packed: Column, labels: Sequence[str]) -> Column:
    """Check that ``packed`` lists exactly these labels in order, each with one digit. Never returns null."""
    pattern = SEPARATOR.join(f"{label}-[0-9]" for label in validate_identifiers(labels))
    return packed.isNotNull() & packed.rlike(rf"\A{pattern}\z")


def first_invalid_position(items: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the first item not matching ``<expected label>-<digit>``, or 0 if all match."""
    is_valid = zip_with(
        items,
        label_array(labels),
        lambda item, label: regexp_extract(item, r"(?s)\A(.*)-[0-9]\z", 1) == label,
    )
    return array_position(is_valid, False).cast("int")


def extract_label_digits(packed_column: str, labels: Sequence[str]) -> Column:
    """Extract the digits of a well-formed label string (e.g. ``10``) from their fixed byte offsets."""
    item_ends = accumulate(len(f"{label}-0{SEPARATOR}") for label in labels)
    digits = ", ".join(
        f"substring(cast(`{packed_column}` as binary), {end - 1}, 1)"
        for end in item_ends
    )
    return expr(f"cast(concat({digits}) as string)")


def digit_columns(digits_column: str, labels: Sequence[str]) -> list[Column]:
    """Split the result of :func:`extract_label_digits` into one integer column per label."""
    return [
        expr(
            f"try_cast(substring(`{digits_column}`, {position}, 1) as int) as `{label}`"
        )
        for position, label in enumerate(labels, start=1)
    ]


def filter_labels(labels: Sequence[str], conditions: Iterable[str]) -> Column:
    """Return an array of the labels whose SQL condition is true, preserving order."""
    names = ", ".join(
        f"if({condition}, '{label}', '')"
        for label, condition in zip(validate_identifiers(labels), conditions)
    )
    return expr(f"array_remove(cast(array({names}) as array<string>), '')")


def positive_labels(labels: Sequence[str]) -> Column:
    """Return the labels whose column value is greater than 0."""
    return filter_labels(labels, (f"`{label}` > 0" for label in labels))


def labels_meeting_thresholds(
    scores_column: str, labels: Sequence[str], thresholds: Sequence[float]
) -> Column:
    """Return the labels whose entry in the scores array is at least their threshold."""
    return filter_labels(
        labels,
        (
            f"`{scores_column}`[{i}] >= {threshold!r}D"
            for i, threshold in enumerate(thresholds)
        ),
    )


def label_flags(names_column: str, labels: Sequence[str]) -> Column:
    """Multi-hot encode an array of label names: 1 for each label that is present, otherwise 0."""
    flags = ", ".join(
        f"int(array_contains(`{names_column}`, '{label}'))"
        for label in validate_identifiers(labels)
    )
    return expr(f"cast(array({flags}) as array<int>)")


def sum_by_label(
    flags_column: str, labels: Sized, value_column: str | None = None
) -> Column:
    """Aggregate :func:`label_flags` into an array of per-label row counts, or sums of ``value_column`` if given."""
    factor, sql_type = (
        (f"`{value_column}`", "double") if value_column else ("1", "long")
    )
    sums = ", ".join(
        f"coalesce(sum(get(`{flags_column}`, {i}) * {factor}), 0)"
        for i in range(len(labels))
    )
    return expr(f"cast(array({sums}) as array<{sql_type}>)")


def display_name(label: Column) -> Column:
    """Format a label for display, e.g. ``plea_for_help`` becomes ``Plea For Help``."""
    return initcap(translate(label, "_", " "))
