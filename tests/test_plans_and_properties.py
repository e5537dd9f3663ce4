"""Plan properties of the reports, generated tables, and change logs applied in pieces."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.operators.changes import shipment_history, shipments_after_changes
from stockyard.operators.quality import foreign_key_report, primary_key_report
from stockyard.plans import retail_reports as rr
from stockyard.plans import supply_chain as sc
from stockyard.plans.synthetic import generate_supply_chain
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENTS, TRANSIT_TIMES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm_and_prune_columns(spark, sf_small):
    for fn in [sc.quantity_shipped_by_category_from_tables, sc.warehouse_shipping_time_from_tables,
               sc.value_by_supplier_from_tables, sc.supplier_yoy_change_from_tables,
               rr.revenue_by_country_month_from_tables, rr.monthly_cohorts_from_tables]:
        plan = _plan(fn(spark, sf_small))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__
    plan = _plan(rr.revenue_by_country_month_from_tables(spark, sf_small))
    assert "Description" not in plan and "line_no" not in plan


def test_date_join_is_not_materialised(spark, sf_small):
    plan = _plan(sc.warehouse_shipping_time_from_tables(spark, sf_small))
    # the transit side is aggregated per day before the join
    assert plan.count("HashAggregate") >= 4


def test_generated_tables_keep_keys_and_references(spark):
    t = generate_supply_chain(spark, suppliers=20, products=30, warehouses=4, orders=500, seed=7)
    for df, key in [(t.suppliers, "supplier_id"), (t.products, "product_id"), (t.orders, "order_id"),
                    (t.shipments, "shipment_id"), (t.transit_times, "date_id")]:
        assert primary_key_report(df, key).count() == 0
    assert foreign_key_report(t.orders, "product_id", t.products, "product_id").count() == 0
    assert foreign_key_report(t.orders, "supplier_id", t.suppliers, "supplier_id").count() == 0
    assert foreign_key_report(t.shipments, "warehouse_id", t.warehouses, "warehouse_id").count() == 0
    assert sc.shipments_before_order(t.shipments, t.orders).count() == 0
    again = generate_supply_chain(spark, suppliers=20, products=30, warehouses=4, orders=500, seed=7)
    assert sorted(map(tuple, again.orders.collect())) == sorted(map(tuple, t.orders.collect()))
    assert sc.quantity_shipped_by_category(t.products, t.orders, t.shipments).count() > 0


change = st.tuples(st.integers(1, 6), st.sampled_from(["UPDATE", "DELETE"]), st.integers(0, 20))


@settings(max_examples=5, deadline=None)
@given(st.lists(change, min_size=1, max_size=25), st.integers(1, 24))
def test_change_log_in_pieces_equals_whole(spark, log, cut):
    base = dt.date(2022, 1, 1)
    shipments = spark.createDataFrame([(i, i, 1, base) for i in range(1, 5)], SHIPMENTS)
    rows = [(seq + 1, sid, op, None if op == "DELETE" else base + dt.timedelta(days=day),
             None if op == "DELETE" else day, dt.datetime(2022, 2, 1)) for seq, (sid, op, day) in enumerate(log)]
    changes = spark.createDataFrame(rows, SHIPMENT_CHANGES)
    first, rest = changes.where(f"seq <= {cut}"), changes.where(f"seq > {cut}")
    between = shipments_after_changes(shipments, first)
    begin = shipment_history(shipments, first).collect()
    pieces = begin + shipment_history(between, rest, start_after=len(begin)).collect()
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, shipment_history(shipments, changes).collect()))
    assert sorted(map(tuple, shipments_after_changes(between, rest).collect())) == sorted(
        map(tuple, shipments_after_changes(shipments, changes).collect()))


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9))
def test_reports_do_not_depend_on_partitioning(spark, sf_small, a, b):
    from stockyard.sources.files import load_table
    orders = load_table(spark, sf_small, "purchase_orders")
    products = load_table(spark, sf_small, "products")
    shipments = load_table(spark, sf_small, "shipments")
    suppliers = load_table(spark, sf_small, "suppliers")
    raw = load_table(spark, sf_small, "retail_raw")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(sc.quantity_shipped_by_category(products.repartition(a), orders.repartition(b),
                                                shipments.repartition(a + b))) == rows(
        sc.quantity_shipped_by_category(products, orders, shipments))
    assert rows(sc.supplier_yoy_change(orders.repartition(a), products, suppliers.repartition(b))) == rows(
        sc.supplier_yoy_change(orders, products, suppliers))
    assert rows(rr.monthly_cohorts(raw.repartition(a))) == rows(rr.monthly_cohorts(raw))
