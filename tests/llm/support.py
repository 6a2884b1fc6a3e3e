"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidlens.sources.inputs import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "words",
    "lines",
    "line",
    "removed",
    "fingerprint",
    "score",
    "ids",
    "length",
    "start",
    "block",
    "position",
    "host",
    "rule",
    "scan",
    "overlaps",
    "offset",
)


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


# Null, empty and blank texts, special characters, a very long text, duplicate rows and ids, a null id, int64 limits.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "ÉCOLE École İstanbul ß 漢字 🙂 nul\x00byte\x1fend"),
    (904, generate_text("long", 120_000)),
    (905, "A row that comes twice"),
    (905, "A row that comes twice"),
    (906, "One id with a first text"),
    (906, "and under it something else"),
    (None, "This row has no id"),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest\n"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def check_and_select_retained(result_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Assert that a filter preserved the schema and extra columns, then return the retained ids and texts."""
    assert result_df.dtypes == source_df.dtypes
    table = result_df.toArrow()
    assert all(
        set(table[name].to_pylist()) <= {f"my {name}"} for name in CONFLICTING_COLUMNS
    )
    return table.select(["doc_id", "text"])


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
