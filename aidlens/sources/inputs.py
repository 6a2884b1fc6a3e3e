"""Helpers for reading Parquet input tables and building small DataFrames from Python values."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aidlens.schemas import INPUT_TABLES


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings, names or fitted values, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in spark_schema]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large lookup array from one JSON string, since ``lit`` would make a Py4J call per element."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
