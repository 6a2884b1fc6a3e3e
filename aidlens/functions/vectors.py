"""Sparse feature vectors as arrays of ``struct<index, value>``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, sort_array, struct

_SPARSE = 0


def feature(index: Column, value: Column) -> Column:
    return struct(index.cast("int").alias("index"), value.cast("double").alias("value"))


def sparse_vector_struct(features: Column, size: int) -> Column:
    """Build MLlib's sparse vector struct. Feature indices must be distinct but need not be sorted."""
    sorted_features = sort_array(features)
    return struct(
        lit(_SPARSE).cast("byte").alias("type"),
        lit(size).alias("size"),
        sorted_features["index"].alias("indices"),
        sorted_features["value"].alias("values"),
    )
