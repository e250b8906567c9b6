"""End-to-end jobs on small made-up order tables: the laws their reports must satisfy."""

import datetime as dt

from dqengine.operators import clean as K
from dqengine.session import output_dir

ORDERS_SCHEMA = ("order_id string, customer_id string, customer_name string, email string, product string, "
                 "category string, quantity bigint, unit_price double, total_amount double, list_price string, "
                 "order_date string, delivery_date string, status string, ingested_at timestamp")


def _orders(spark):
    t = dt.datetime(2024, 1, 5, 10, 0)
    # Made-up orders: a padded copy of a row, a null-token row, negative price, impossible date, decimal comma.
    rows = [
        ("ORD-1", "C1", "ann lee", "ANN@X.EXAMPLE", "Desk", "Office", 2, 10.0, 20.0, "USD 10.00", "2024-01-05", "2024-01-09", "Shipped", t),
        ("ORD-1", "C1", "ann lee ", "ANN@X.EXAMPLE", "Desk", "Office", 2, 10.0, 20.0, "USD 10.00", "2024-01-05", "2024-01-09", "Shipped", t),
        ("ORD-2", "C2", "N/A", None, "Lamp", None, 1, -5.0, -5.0, "5,00 €", "05/01/2024", "2024-01-03", "Pending", t),
        ("ORD-3", "C3", "bo day", "bo@x.example", "Desk", "Ofice", 3, 10.0, 31.0, "Free", "2024-13-45", None, "shipped", t),
        ("ORD-4", "C4", None, None, None, None, None, None, None, None, None, None, None, t),
    ]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_converted_dates_are_stored_and_counted(spark):
    path = f"{output_dir(spark, 'test')}/dates"
    _, stats = K.clean_dates(_orders(spark), ["order_date"], path)
    assert [tuple(r) for r in stats.collect()] == [("order_date", 4, 3, 75.0)]
    assert spark.read.parquet(path).where("order_date is not null").count() == 3
