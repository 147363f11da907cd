"""Which rows are shuffled, and how often."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from churnscope.operators import features
from churnscope.plans.context import ShopData
from churnscope.sources.raw import SCHEMAS, table_path
from tests.oracle import exchanges

# Made-up order lines: item id, order id and name; the other columns are alike.
LINES = [(1, 10, "Pen"), (1, 10, "Pen"),                     # repeated exactly
         (2, 10, "Pen"), (2, 10, "Ink"),                     # differs on one order
         (3, 10, "Pen"), (3, 11, "Pen"), (3, 12, "Pen"),     # on three orders
         (4, 10, "Pen"), (4, 99, "Pen"),                     # also on an unknown order
         (5, 10, "Pen"), (5, None, "Pen"),                   # also on no order
         (6, -1, "Pen"), (6, None, "Pen"),
         (7, None, "Pen"), (8, 99, "Pen"), (9, -1, "Pen"),
         (None, 10, "Pen"), (None, 11, "Pen"), (11, 11, "Ink")]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    """Made-up exports with repeated rows, ids with differing rows and missing ids."""
    start = date(2023, 12, 1)
    orders = [(o, o % 7, start + timedelta(days=o * 5), Decimal(o), "Cancelled" if o % 3 else "Shipped") for o in range(60)]
    orders += orders[:20] + [(30, 1, date(2024, 5, 2), Decimal(1), None), (31, 3, date(2024, 8, 30), Decimal(31), "Shipped"),
                             (None, 2, date(2024, 3, 1), Decimal(9), "Shipped")]
    lines = [(i, i % 60, f"Thing {i % 9}", "Office", i % 4, Decimal(1)) for i in range(150)]
    lines += lines[:40] + [(50, 51, "Thing 5", "Office", 1, Decimal(1)), (None, 12, "Ink", "Office", 1, Decimal(1))]
    tables = {"customers": [(c, f"Name {c}", "a@x", "2023-01-01", "West", "Basic") for c in range(6)],
              "purchase_orders": orders, "order_items": lines}
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def _lines(spark):
    return spark.createDataFrame([(i, o, name, "Office", 1, None) for i, o, name in LINES],
                                 SCHEMAS["order_items"]).fillna({"unit_price": 1})


def test_conformed_lines_are_not_compared_again(spark, shop_dir, capsys):
    data = ShopData(spark, shop_dir)
    plain = features.customer_features(data.orders, data.lines)
    known = features.customer_features(data.orders, data.lines, one_row_per_item=True)
    assert sorted(known.collect()) == sorted(plain.collect())
    assert len(exchanges(known, capsys)) < len(exchanges(plain, capsys))


def test_features_shuffle_orders_once(spark, shop_dir):
    data = ShopData(spark, shop_dir)
    for df in (data.features, features.customer_features(data.orders, data.raw.order_items)):
        df.collect()
        assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_windows_cut_from_every_order(spark, shop_dir):
    plain, cut = ShopData(spark, shop_dir), ShopData(spark, shop_dir, every_order=True)
    for name in ("labels", "features"):
        rows = sorted(getattr(plain, name).collect())
        assert rows and sorted(getattr(cut, name).collect()) == rows
