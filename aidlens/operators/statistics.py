"""Profiles, correlations and histograms of numeric columns, all computed with map-side aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType

from aidlens.functions.moments import CONSTANT_TOLERANCE
from aidlens.functions.values import is_finite
from aidlens.sources.inputs import create_small_dataframe

# Keeps a value that lies on an inner bin edge in the upper bin despite rounding.
_EDGE_TOLERANCE = 1e-9


def profile(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return each variable's non-null count, minimum and maximum, along with the table's dimensions."""
    structs_sql = ", ".join(
        f"""struct('{name}' as variable_name, count(*) as table_rows, {len(df.columns)} as table_columns,
                   count(`{name}`) as present, double(min(`{name}`)) as lowest, double(max(`{name}`)) as highest)"""
        for name in variables
    )
    return df.agg(expr(f"array({structs_sql}) as rows")).select(inline("rows"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and control totals: row count, non-null count (``present``) and distinct count.

    ``total`` sums finite numbers, string lengths, or dates as days since 1970-01-01.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    cells = []
    renamed = df.toDF(*[f"column_{index}" for index in range(len(dtypes))])
    for field in renamed.schema:
        value, amount = col(field.name), lit(None)
        if isinstance(field.dataType, NumericType):
            # Adding zero normalizes -0.0 to 0.0.
            value, amount = value + 0, when(is_finite(value), value)
        elif isinstance(field.dataType, StringType):
            amount = length(value)
        elif isinstance(field.dataType, DateType):
            amount = unix_date(value)
        cells.append(
            struct(
                value.cast("string").alias("value"),
                amount.cast("double").alias("amount"),
            )
        )
    by_value = renamed.select(posexplode(array(cells))).groupBy("pos", "col.value")
    totals = (
        by_value.agg(count("*").alias("rows"), F.sum("col.amount").alias("amount"))
        .groupBy("pos")
        .agg(
            expr("sum(rows) as row_count"),
            expr("sum(rows) filter (where value is not null) as present"),
            expr("count(value) as distinct_values"),
            expr("sum(amount) as total"),
        )
    )
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (index, name, index + 1, dtypes[index])
            for index, name in enumerate(df.columns)
        ],
        "pos int, column_name string, column_position int, column_type string",
    )
    return column_metadata.join(totals, "pos", "left").drop("pos").fillna(0)


def pairwise_moments(
    df: DataFrame,
    variables: Sequence[str],
    pairs: Sequence[tuple[int, int]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, means and centred sums for pairs of variables, over the rows where both are finite.

    ``a`` and ``b`` are indices into ``variables``; ``pairs`` defaults to every pair with ``a <= b``.
    Using the pair as a grouping key keeps the aggregate narrow enough for whole-stage codegen, which one
    aggregate column per pair would not be.
    """
    pairs = pairs or list(combinations_with_replacement(range(len(variables)), 2))
    pairs_sql = ", ".join(f"struct({a}, {b})" for a, b in pairs)
    values = df.select(*by, _to_double_array(variables).alias("values"))
    paired = values.select(
        "*", expr(f"inline(array({pairs_sql})) as (a, b)")
    ).selectExpr(*by, "a", "b", "values[a] as x", "values[b] as y")
    return (
        paired.filter(is_finite(col("x")) & is_finite(col("y")))
        .groupBy(*by, "a", "b")
        .agg(
            expr("count(*) as pair_rows"),
            expr("avg(x) as mean_a"),
            expr("avg(y) as mean_b"),
            expr("var_pop(x) * count(*) as squares_a"),
            expr("var_pop(y) * count(*) as squares_b"),
            expr("covar_pop(x, y) * count(*) as products"),
        )
    )


def correlations(df: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ``left`` with each ``right`` variable, over pairwise-complete rows.

    The result is null if either variable is constant on those rows, or there are fewer than two rows.
    """
    variables = list(dict.fromkeys([*left, *right]))
    pairs = [
        (a, b, *sorted(map(variables.index, (a, b)))) for a, b in product(left, right)
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "variable_a string, variable_b string, a int, b int"
    )
    moments = pairwise_moments(df, variables, sorted({(a, b) for _, _, a, b in pairs}))
    has_variance = " and ".join(
        f"squares_{side} > pair_rows * pow({CONSTANT_TOLERANCE} * mean_{side}, 2)"
        for side in "ab"
    )
    coefficient = "if(a = b, 1, greatest(-1, least(1, products / (sqrt(squares_a) * sqrt(squares_b)))))"
    return pairs_df.join(moments, ["a", "b"], "left").selectExpr(
        "variable_a",
        "variable_b",
        "coalesce(pair_rows, 0) as pair_rows",
        f"if({has_variance}, {coefficient}, null) as correlation",
    )


def compute_histograms(
    df: DataFrame, variables: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute exact counts in equal-width bins between each variable's min and max, including empty bins.

    Inner edges belong to the upper bin and the last bin is closed. A constant variable gets a range
    of width 1 around its value, and one without finite values produces no rows. The input is scanned twice.
    """
    values = df.select(
        posexplode(_to_double_array(variables)).alias("place", "value")
    ).filter(is_finite(col("value")))
    bounds = values.groupBy("place").agg(F.min("value"), F.max("value")).collect()
    ranges = create_small_dataframe(
        df.sparkSession,
        [
            (index, variables[index], *_expand_zero_width_range(low, high))
            for index, low, high in bounds
        ],
        "place int, variable_name string, low double, high double",
    )
    bin_sql = f"least(floor({bins} * (value - low) / (high - low) + {_EDGE_TOLERANCE}), {bins - 1})"
    binned = values.join(broadcast(ranges), "place").withColumn("bin", expr(bin_sql))
    counts = expr(
        f"array({', '.join(f'count_if(bin = {bin_index})' for bin_index in range(bins))}) as counts"
    )
    return (
        binned.groupBy("variable_name", "low", "high")
        .agg(counts)
        .select("*", posexplode("counts").alias("bin", "value_count"))
        .selectExpr(
            "variable_name",
            "bin",
            f"low + (high - low) * bin / {bins} as bin_low",
            f"if(bin = {bins - 1}, high, low + (high - low) * (bin + 1) / {bins}) as bin_high",
            "value_count",
        )
    )


def compute_date_histogram(df: DataFrame, date_col: str, bins: int = 10) -> DataFrame:
    """Apply :func:`compute_histograms` to a date column, with bin edges in days since 1970-01-01."""
    return compute_histograms(
        df.select(unix_date(date_col).alias(date_col)), [date_col], bins
    ).drop("variable_name")


def get_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, nulls last, with a 1-based ``row_position``."""
    # Structs sort nulls first, so prefix each value with an is-null flag.
    sort_key = struct(*[struct(isnull(name), name) for name in order_by])
    top = df.orderBy(*map(asc_nulls_last, order_by)).limit(limit)
    ordered = top.agg(
        sort_array(collect_list(struct(sort_key, struct("*").alias("row"))))[
            "row"
        ].alias("rows")
    )
    return ordered.select(posexplode("rows").alias("place", "row")).selectExpr(
        "place + 1 as row_position", "row.*"
    )


def _to_double_array(variables: Sequence[str]) -> Column:
    return expr(
        f"cast(array({', '.join(f'`{name}`' for name in variables)}) as array<double>)"
    )


def _expand_zero_width_range(low: float, high: float) -> tuple[float, float]:
    return (low, high) if low < high else (low - 0.5, high + 0.5)
