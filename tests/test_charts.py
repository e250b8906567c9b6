"""Chart queries against their reference SQL at sf0.01."""

import pytest

from dqengine.plans import charts
from tests.compare import assert_same

CASES = [
    (charts.missing_bar, charts.MISSING_PER_COLUMN_SQL),
    (charts.line_series, charts.QUANTITY_LINE_SQL),
    (charts.top6_other, charts.STATUS_TOP6_OTHER_SQL),
    (charts.table_summary, charts.ORDERS_SUMMARY_SQL),
    (charts.histogram10, charts.UNIT_PRICE_HISTOGRAM10_SQL),
    (charts.histogram12, charts.QUANTITY_HISTOGRAM12_SQL),
    (charts.top_categories12, charts.CATEGORY_TOP12_SQL),
    (charts.daily_avg, charts.DAILY_TOTAL_AVG_SQL),
    (charts.chart_agg, charts.STATUS_TOTALS_SQL),
    (charts.share_labels, charts.STATUS_SHARE_LABELS_SQL),
    (charts.scatter_pairs, charts.QUANTITY_PRICE_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_chart_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def test_scatter_sample_is_seeded_subset(spark, sf001):
    a = charts.scatter_sample(spark, sf001).collect()
    b = charts.scatter_sample(spark, sf001).collect()
    assert sorted(a) == sorted(b)
    population = charts.scatter_pairs(spark, sf001).count()
    n = len(a)
    assert abs(n - 0.01 * population) <= 4 * (0.0099 * population) ** 0.5 + 1
