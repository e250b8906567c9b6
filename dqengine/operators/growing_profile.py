"""Column profiles that grow with every delivery, from sketches that merge.

Each delivery is profiled once, from its own rows: counts, range, and sketches of the distinct values, the most
frequent value and the quantiles. What a table looked like after a delivery follows from merging the stored
profiles up to it, so rows that were profiled before are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqengine.operators.columns import as_text, is_numeric, q

# Sizes of the sketches. Errors: about 2 % of the distinct values, 0.4 % of the rows for the most frequent value
# and 0.25 % of the rows for ranks.
DISTINCT_LOG_SIZE = 12
FREQUENT_VALUES = 1000
QUANTILE_SIZE = 1600

PERCENTILES = {"p5": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}


def _column_profile(df: DataFrame, column: str) -> Column:
    text, number = as_text(df, column), q(column).cast("double") if is_numeric(df, column) else None
    is_text = df.schema[column].dataType.simpleString() == "string"
    return F.struct(
        F.lit(column).alias("column_name"), F.lit(is_text).alias("is_text"), F.count(F.lit(1)).alias("row_count"), F.count(q(column)).alias("non_null"),
        F.hll_sketch_agg(text, DISTINCT_LOG_SIZE).alias("distinct_values"), F.min(text).alias("first_text"),
        F.call_function("approx_top_k_accumulate", text, F.lit(FREQUENT_VALUES)).alias("frequent_values"),
        (F.lit(None).cast("double") if number is None else F.min(number)).alias("min"),
        (F.lit(None).cast("double") if number is None else F.max(number)).alias("max"),
        (F.lit(None).cast("binary") if number is None else F.kll_sketch_agg_double(number, QUANTILE_SIZE)).alias("quantiles"))


def profile_deliveries(df: DataFrame, delivery: str, arrival: str) -> DataFrame:
    """One mergeable profile per delivery and column, with the delivery's first arrival; reads the rows once."""
    profiles = F.array(*[_column_profile(df, c) for c in df.columns])
    return (df.groupBy(q(delivery).alias("delivery")).agg(F.min(q(arrival)).alias("first_arrival"), profiles.alias("profiles"))
            .select("delivery", "first_arrival", F.inline("profiles")))


def profile_so_far(profiles: DataFrame) -> DataFrame:
    """Per delivery and column, the merged profile of all rows delivered until then.

    Deliveries count from 1 in order of their first arrival, ties by name. Counts and ranges are exact. Figures
    that a column's type does not have, or that lack values, are null.
    """
    order = Window.partitionBy("column_name").orderBy("first_arrival", "delivery")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = profiles.select(
        "delivery", "column_name", "is_text", F.row_number().over(order).alias("delivery_no"),
        *[F.sum(c).over(until).alias(c) for c in ("row_count", "non_null")],
        F.min("first_text").over(until).alias("first_text"), F.min("min").over(until).alias("min"), F.max("max").over(until).alias("max"),
        F.hll_union_agg("distinct_values").over(until).alias("distinct_values"),
        F.call_function("approx_top_k_combine", "frequent_values", F.lit(FREQUENT_VALUES)).over(until).alias("frequent_values"),
        F.when(F.col("quantiles").isNotNull(), F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).over(until)).alias("quantiles"))
    filled = F.col("non_null") > 0
    # Nulls may be counted among the frequent values; the first text after them is wanted. The sketch names no value
    # if all are too rare to be told apart, and then any will do.
    frequent = F.array_compact(F.call_function("approx_top_k_estimate", "frequent_values", F.lit(2)).getField("item"))
    top = F.coalesce(F.get(frequent, F.lit(0)), F.col("first_text"))
    return merged.select(
        "delivery", "column_name", "delivery_no", "row_count", "non_null", F.hll_sketch_estimate("distinct_values").cast("double").alias("distinct_count"),
        F.when(filled & F.col("is_text"), top).alias("top_value"), "min", "max",
        *[F.when(filled, F.kll_sketch_get_quantile_double("quantiles", F.lit(p))).alias(name) for name, p in PERCENTILES.items()])
