"""dqengine: a PySpark data-quality engine for messy tabular data.

Tables are read as plain DataFrames, profiled, typed, cleaned, validated against rules, enriched from
reference tables and summarised in run reports. Every operator is a DataFrame -> DataFrame function
built from Spark SQL expressions, joins and aggregations, so the work runs on the executors and scales
with the cluster; the driver only holds per-column statistics, rule lists and small dictionaries.
"""

__version__ = "0.1.0"
