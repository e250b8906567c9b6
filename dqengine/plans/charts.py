"""Chart jobs over the order table: bars, lines, pies, histograms, scatter data and share labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dqengine.operators import charts as C
from dqengine.plans.common import ORDER_COLUMNS, ORDER_TEXT, ORDERS, load_table, loaded_sql, read_table

_LOADED_ORDERS = loaded_sql("shop_orders", ORDER_COLUMNS, ORDER_TEXT)

# Reference SQL (DuckDB, tables as views under their names) stating what each chart returns.
MISSING_PER_COLUMN_SQL = f"""
WITH t AS ({_LOADED_ORDERS}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM t" for c in ORDER_COLUMNS)})
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS pos, column_name, missing
FROM c WHERE missing > 0
"""

QUANTITY_LINE_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at, order_id) AS pos, CAST(quantity AS DOUBLE) AS value
FROM shop_orders WHERE quantity IS NOT NULL
"""

STATUS_TOP6_OTHER_SQL = """
WITH c AS (SELECT coalesce(trim(status), 'nan') AS label, count(*) AS count FROM shop_orders GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY count DESC, label) AS pos, label, count FROM c)
SELECT CAST(pos AS INTEGER) AS pos, label, count FROM r WHERE pos <= 6
UNION ALL
SELECT 7, 'Other', sum(count) FROM r WHERE pos > 6 HAVING sum(count) > 0
"""

ORDERS_SUMMARY_SQL = f"""
WITH g AS (SELECT {", ".join(f"trim({c}) AS {c}" if c in ORDER_TEXT else c for c in ORDER_COLUMNS)}, count(*) AS n
           FROM shop_orders GROUP BY ALL)
SELECT (SELECT count(*) FROM shop_orders) AS rows, CAST({len(ORDER_COLUMNS)} AS INTEGER) AS cols,
       (SELECT {" + ".join(f"count(*) - count({c})" for c in ORDER_COLUMNS)} FROM shop_orders) AS total_nulls,
       (SELECT coalesce(sum(n), 0) FROM g WHERE n > 1) AS dup_rows
"""


def histogram_sql(column: str, bins: int, unit_width: bool, min_values: int) -> str:
    """Reference SQL of an equal-width histogram of shop_orders.<column>."""
    width = (f"CASE WHEN hi = lo THEN 1.0 / {bins} ELSE (hi - lo) / {bins} END" if unit_width
             else f"(hi - lo) / {bins}")
    nb = f"{bins}" if unit_width else f"CASE WHEN hi = lo THEN 1 ELSE {bins} END"
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS v FROM shop_orders WHERE {column} IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
f AS (SELECT lo, hi, {width} AS w, {nb} AS nb FROM s WHERE n >= {min_values}),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((v - lo) / w) AS BIGINT) + 1, nb) END AS bin FROM v, f),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
a AS (SELECT g.bin, f.lo, f.hi, f.w FROM f, generate_series(1, f.nb) AS g(bin))
SELECT CAST(a.bin AS INTEGER) AS bin, a.lo + (a.bin - 1) * a.w AS lower,
       CASE WHEN a.w = 0 THEN a.hi ELSE a.lo + (a.bin - 1) * a.w + a.w END AS upper, coalesce(c.count, 0) AS count
FROM a LEFT JOIN c ON a.bin = c.bin
"""


UNIT_PRICE_HISTOGRAM10_SQL = histogram_sql("unit_price", 10, False, 2)
QUANTITY_HISTOGRAM12_SQL = histogram_sql("quantity", 12, True, 1)

CATEGORY_TOP12_SQL = """
WITH c AS (SELECT CASE WHEN trim(category) IS NULL OR trim(category) = '' THEN 'unknown' ELSE trim(category) END AS label,
                  count(*) AS count FROM shop_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS pos, label, count FROM c
ORDER BY pos LIMIT 12
"""

DAILY_TOTAL_AVG_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS rows, avg(total_amount) AS avg
           FROM shop_orders WHERE total_amount IS NOT NULL GROUP BY 1)
SELECT * FROM d WHERE (SELECT count(*) FROM d) >= 2
"""

STATUS_TOTALS_SQL = """
WITH g AS (SELECT CASE WHEN trim(status) IS NULL OR trim(status) = '' THEN '(empty)' ELSE trim(status) END AS label,
                  count(*) AS count, coalesce(sum(total_amount), 0) AS sum FROM shop_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS pos, label, count, sum, sum / count AS avg
FROM g ORDER BY pos LIMIT 10
"""

STATUS_SHARE_LABELS_SQL = f"""
WITH a AS ({STATUS_TOTALS_SQL}),
s AS (SELECT pos, label, 100.0 * count / sum(count) OVER () AS share FROM a)
SELECT pos, label, share,
       CASE WHEN share >= 10 THEN CAST(CAST(round(share, 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE printf('%.1f', round(share, 1)) || '%' END AS share_text
FROM s
"""

QUANTITY_PRICE_PAIRS_SQL = """
SELECT CAST(quantity AS DOUBLE) AS x, unit_price AS y FROM shop_orders WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""


def missing_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the loaded order table, largest first."""
    return C.missing_bar(load_table(spark, base_dir, ORDERS))


def line_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity values in arrival order (ingested_at, order_id) for a line chart."""
    return C.line_series(read_table(spark, base_dir, ORDERS), "quantity", ["ingested_at", "order_id"])


def top6_other(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six most frequent order statuses and the rest as Other."""
    return C.top_with_other(read_table(spark, base_dir, ORDERS), "status", 6)


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, null cells and rows in duplicate groups of the order table."""
    return C.table_summary(read_table(spark, base_dir, ORDERS))


def histogram10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of unit_price."""
    return C.histogram(read_table(spark, base_dir, ORDERS), "unit_price", 10, degenerate="single", min_values=2)


def histogram12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve equal-width bins of quantity, a zero-width range taking width one."""
    return C.histogram(read_table(spark, base_dir, ORDERS), "quantity", 12, degenerate="unit", min_values=1)


def top_categories12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve most frequent categories, blanks as unknown."""
    return C.top_categories(read_table(spark, base_dir, ORDERS), "category", 12)


def daily_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily average order total by arrival day."""
    return C.daily_average(read_table(spark, base_dir, ORDERS), "ingested_at", "total_amount", 2)


def chart_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and average of total_amount per status, top ten statuses by count."""
    return C.chart_agg(read_table(spark, base_dir, ORDERS), "status", "total_amount", 10)


def share_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent labels of the status chart's slices."""
    return C.share_labels(chart_agg(spark, base_dir))


def scatter_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(quantity, unit_price) pairs where both are present."""
    return C.scatter(read_table(spark, base_dir, ORDERS), "quantity", "unit_price")


def scatter_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded 1 % Bernoulli sample of the scatter pairs."""
    return C.scatter_sample(read_table(spark, base_dir, ORDERS), "quantity", "unit_price", fraction, seed)


