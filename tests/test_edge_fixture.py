"""Window bounds, NULL defaults and truncation on a hand-made shop.

The customers, orders and lines below are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from churnscope.operators import cleaning, features, labels


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(i, f"c{i}", f"c{i}@x", "2023-01-01", "West", "Basic") for i in range(1, 7)],
        "customer_id long, name string, email string, signup_date string, region string, segment string")
    d = date.fromisoformat
    orders = spark.createDataFrame([
        (101, 1, d("2024-01-01"), 100.0, "Completed"), (102, 1, d("2024-04-01"), 200.0, "Cancelled"),
        (103, 1, d("2024-06-30"), 300.0, "Returned"), (104, 1, d("2024-07-01"), 50.0, "Completed"),
        (201, 2, d("2024-03-31"), 80.0, "Completed"), (202, 2, d("2024-09-01"), 10.0, "Completed"),
        (301, 3, d("2024-05-10"), 0.0, "Completed"), (302, 3, d("2024-05-10"), 0.0, "Completed"),
        (303, 3, d("2024-08-31"), 20.0, "Cancelled"), (401, 4, d("2023-12-31"), 40.0, "Completed"),
        (402, 4, d("2024-07-15"), 40.0, "Completed"), (601, 6, d("2024-02-01"), 0.0, "Completed"),
    ], "order_id long, customer_id long, order_date date, total_amount double, status string")
    orders = orders.selectExpr("order_id", "customer_id", "order_date",
                               "CAST(total_amount AS DECIMAL(12,2)) AS total_amount", "status")
    items = spark.createDataFrame([
        (1, 101, "Pen", "Office", 1, 20.0), (2, 101, "Desk", "Furniture", 4, 20.0),
        (3, 102, "Pen", "Office", 2, 100.0), (4, 104, "Lamp", "Lighting", 5, 10.0),
        (5, 201, "Pen", "Office", 4, 20.0),
    ], "item_id long, order_id long, product_name string, category string, quantity int, unit_price double")
    return customers, cleaning.valid_orders(orders), items


def test_features(shop):
    _, orders, items = shop
    got = {r["customer_id"]: r.asDict() for r in features.customer_features(orders, items).collect()}
    assert set(got) == {1, 2, 3, 6}
    c1, c2, c3, c6 = got[1], got[2], got[3], got[6]
    assert (c1["recency_days"], c2["recency_days"], c3["recency_days"], c6["recency_days"]) == (0, 91, 51, 150)
    assert c1["frequency"] == 3 and float(c1["monetary"]) == 600
    assert c1["avg_order_value_last_3m"] == 250 and c1["trend_ratio"] == 1.25
    assert c2["avg_order_value_last_3m"] is None and c2["trend_ratio"] is None
    assert c3["trend_ratio"] == 0 and c6["trend_ratio"] == 0 and c6["avg_order_value_last_3m"] is None
    assert (c1["orders_last_3m"], c1["orders_first_3m"]) == (2, 1)
    assert c1["cancel_rate"] == pytest.approx(1 / 3) and c1["return_rate"] == pytest.approx(1 / 3)
    assert (c1["unique_categories"], c1["unique_products"]) == (2, 2)
    assert c1["avg_items_per_order"] == pytest.approx(7 / 3) and c2["avg_items_per_order"] == 4
    assert (c3["unique_categories"], c3["avg_items_per_order"]) == (0, 0.0)
    assert [got[i]["avg_days_between_orders"] for i in (1, 2, 3, 6)] == [90, 0, 0, 0]


def test_item_ids_inside_and_outside_the_window(spark, shop):
    _, orders, items = shop
    # Made-up lines: 11 is also on a later order, 12 on an unknown one, 13 on two window orders,
    # 14 repeats exactly, and the missing id is on a window order and an earlier one.
    more = spark.createDataFrame(
        [(i, o, "Pen", "Office", 1, 1.0) for i, o in [(11, 101), (11, 104), (12, 101), (12, 999), (13, 101),
                                                      (13, 102), (14, 103), (14, 103), (None, 101), (None, 401)]],
        items.schema)
    found = features.window_lines(more, orders, features.observation_orders(orders))
    assert sorted((r["item_id"], r["order_id"], r["customer_id"]) for r in found.collect()) == [
        (12, 101, 1), (14, 103, 1)]


def test_full_lines_are_shuffled_by_order_only(spark, shop):
    _, orders, items = shop
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        lines = features.window_lines(items, orders, features.observation_orders(orders))
        plan = lines._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_item = [child for line, child in zip(plan, plan[1:]) if "Exchange hashpartitioning(item_id" in line]
    assert by_item and not any("product_name" in child for child in by_item)


def test_labels(shop):
    customers, orders, _ = shop
    got = {r["customer_id"]: r for r in labels.churn_labels(customers, orders).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert [(got[i]["obs_order_count"], got[i]["pred_order_count"], got[i]["is_churned"])
            for i in (1, 2, 3, 6)] == [(3, 1, 0), (1, 0, 1), (2, 1, 0), (1, 0, 1)]


def test_gaps(shop):
    _, orders, _ = shop
    obs = features.observation_orders(orders)
    got = {r["order_id"]: r["day_gap"] for r in features.order_gaps(obs).collect()}
    assert got == {101: None, 102: 91, 103: 90, 201: None, 301: None, 302: 0, 601: None}


def test_conflicting_key_dropped(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (3, None)],
                               "k long, v string")
    got = sorted(r["k"] for r in cleaning.single_version_rows(df, "k").collect())
    assert got == [1, 3]


def test_window_restricted_orders_equal_filtered(spark, odd_dir):
    from churnscope.sources.raw import read_raw

    d = date.fromisoformat
    # Made-up orders: 1 differs across the window edge, 2 repeats exactly,
    # 3 has a NULL-amount copy outside the window, 4 differs inside it.
    rows = [(1, 1, d("2024-06-30"), 5.0, "Completed"), (1, 1, d("2024-07-01"), 5.0, "Completed"),
            (2, 2, d("2024-02-01"), 7.0, None), (2, 2, d("2024-02-01"), 7.0, None),
            (3, 3, d("2024-03-01"), 9.0, "Returned"), (3, 3, d("2023-03-01"), None, "Returned"),
            (4, 4, d("2024-03-01"), 1.0, "Completed"), (4, 4, d("2024-03-01"), 2.0, "Completed")]
    made_up = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, "
                                          "total_amount double, status string")
    for df in (made_up, read_raw(spark, odd_dir, "purchase_orders")):
        for start, end in [(d("2024-01-01"), d("2024-06-30")), (d("2024-01-01"), d("2024-08-31")),
                           (d("2023-10-01"), d("2023-12-31"))]:
            fast = cleaning.valid_orders_between(df, start, end)
            slow = cleaning.valid_orders(df).where(f"order_date BETWEEN '{start}' AND '{end}'")
            assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
    got = sorted(r["order_id"] for r in cleaning.valid_orders_between(
        made_up, d("2024-01-01"), d("2024-06-30")).collect())
    assert got == [2, 3]
