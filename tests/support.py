"""Helpers for building inputs and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aidlens.schemas import INPUT_TABLES, LABELS
from aidlens.sources.inputs import create_small_dataframe
from aidlens.workspace import materialize


def encode_categories(**digits: int) -> str:
    """A well-formed categories value with these digits and 0 for every other label."""
    return ";".join(f"{label}-{digits.get(label, 0)}" for label in LABELS)


def write_parquet(path: Path, table: str, rows: Sequence[Mapping]) -> str:
    """Write rows of an input table; the columns they leave out are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table])), path
    )
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_export(
    path: Path,
    table: str,
    rows: Iterable[Mapping],
    renamed: Mapping[str, str] | None = None,
) -> str:
    """Write rows as another tool would export them: one CSV file with an upper-case header."""
    names = INPUT_TABLES[table].names
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_STRINGS)
        writer.writerow(
            (renamed or {}).get(name, name) for name in map(str.upper, names)
        )
        writer.writerows([row.get(name) for name in names] for row in rows)
    return str(path)


def make_sparse_tables(
    spark: SparkSession, values: np.ndarray, topics: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """The documents and the entries of a matrix with a row for each document and a column for each feature."""
    entries = zip(*np.nonzero(values), values[values != 0])
    return [
        materialize(
            create_small_dataframe(
                spark, enumerate(topics), "_doc long, topics array<string>"
            ).coalesce(2)
        ),
        materialize(
            create_small_dataframe(
                spark, entries, "_doc long, feature long, value double"
            ).coalesce(2)
        ),
    ]


def predict_score_matrix(
    fitted, documents: DataFrame, entries: DataFrame
) -> np.ndarray:
    """A fitted learner's estimates, with a row for each document and a column for each label."""
    estimated = fitted.estimate(documents, entries).select("_doc", "_estimates")
    return np.array([row for _, row in sorted(estimated.collect())])


def run_queries(
    spark: SparkSession, data_dirs: Mapping[Callable, str]
) -> dict[str, Future]:
    """Run queries side by side, each on its folder. By name, the outcome is the DataFrame and its rows."""

    def run(query: Callable, data_dir: str) -> tuple[DataFrame, pa.Table]:
        result = query(spark, data_dir)
        return result, result.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            query.__name__: pool.submit(run, query, data_dir)
            for query, data_dir in data_dirs.items()
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """The same rows as often, in any order, with floats equal up to ``tolerance``."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(
            _close(a, b, tolerance) for a, b in zip(got, wanted, strict=True)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    result = _as_arrow(actual)
    expected = run_sql(sql, data_dir)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(result, rows_of(expected))


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """After the block, its jobs' ``shuffled_rows``, ``shuffled_bytes``, ``written_rows`` and ``collected_bytes``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    work = Counter()
    context.listenerBus().waitUntilEmpty()
    earlier = set(tracker.getJobIdsForGroup())
    yield work
    context.listenerBus().waitUntilEmpty()
    jobs = set(tracker.getJobIdsForGroup()) - earlier
    for number in {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }:
        stage = context.statusStore().lastStageAttempt(number)
        work.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        work.update(
            written_rows=stage.outputRecords(), collected_bytes=stage.resultSize()
        )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> list:
    """Floats come last and rounded, so that rounding errors cannot reorder rows."""
    exact = [
        (value is None, value) if not isinstance(value, float) else (True, None)
        for value in row
    ]
    return exact + [
        float(f"{value:.6g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
