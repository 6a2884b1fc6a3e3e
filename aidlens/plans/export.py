"""Inspect stored tables and export them for use in other tools."""

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators.statistics import describe_columns
from aidlens.sources.catalog import replace_tables
from aidlens.sources.csv import infer_csv, write_csv
from aidlens.sources.store import StoredFolder, StoredTable


def preview_table(spark: SparkSession, path: str, part: str | None = None) -> DataFrame:
    """Show the current rows of a stored table, or of one part of a study or model."""
    if part is None:
        return StoredTable(spark, path).read()
    return spark.read.parquet(f"{StoredFolder(spark, path).location()}/{part}")


def export_table(
    spark: SparkSession, table_path: str, destination: str, kind: str = "parquet"
) -> None:
    """Export a stored table's current rows to a new Parquet or CSV folder, or overwrite a catalog table with them."""
    df = StoredTable(spark, table_path).read()
    match kind:
        case "parquet":
            df.write.parquet(destination)
        case "csv":
            write_csv(df, destination)
        case "catalog":
            replace_tables(spark, {destination: df})
        case _:
            raise ValueError(f"Cannot export as {kind!r}")


def describe_csv(
    spark: SparkSession, path: str, stray_quotes: bool = False
) -> DataFrame:
    """Infer the schema of a CSV file or folder, and show each column's type and control totals."""
    return describe_columns(infer_csv(spark, path, stray_quotes))


def list_unused(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """List the folders of a stored result that its latest versions no longer reference, for manual cleanup."""
    return StoredFolder(spark, path).unused_folders(keep)
