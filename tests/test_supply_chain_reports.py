"""Supply-chain reports against plain SQL over the same tables, on the small and odd tables."""

from __future__ import annotations

import pytest

from stockyard.plans import supply_chain as sc
from stockyard.plans.sql import read_sql

from compare import assert_same_rows

REPORTS = {
    "quantity_shipped_by_category": sc.quantity_shipped_by_category_from_tables,
    "warehouse_shipping_time": sc.warehouse_shipping_time_from_tables,
    "top_products_by_quantity": sc.top_products_by_quantity_from_tables,
    "value_by_category": sc.value_by_category_from_tables,
    "category_value_share": sc.category_value_share_from_tables,
    "unshipped_orders": sc.unshipped_orders_from_tables,
    "shipments_before_order": sc.shipments_before_order_from_tables,
    "order_fulfilment_days_by_supplier": sc.order_fulfilment_days_by_supplier_from_tables,
    "monthly_shipments_by_warehouse": sc.monthly_shipments_by_warehouse_from_tables,
    "warehouse_shipping_time_by_shipment": sc.warehouse_shipping_time_by_shipment_from_tables,
    "transit_times_without_shipment": sc.transit_times_without_shipment_from_tables,
    "warehouse_monthly_shipping_time": sc.warehouse_monthly_shipping_time_from_tables,
    "supplier_category_value": sc.supplier_category_value_from_tables,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    df = REPORTS[name](spark, tables)
    n = assert_same_rows(df, tables, read_sql(name))
    if which == "sf_small" and name not in ("supplier_yoy_change",):
        assert n > 0
