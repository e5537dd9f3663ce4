"""Declared schemas of the retail and supply-chain tables.

Supply-chain keys are bigint, prices decimal(18,2), quantities and transit days int. The first
column of each supply-chain table is its primary key; every other column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

RETAIL_FIELDS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

RETAIL_RAW = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])

# A sales record as the feeds and workbooks carry it, before cleaning.
RETAIL_RECORD_TYPES = {
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.LongType(),
    "InvoiceDate": T.StringType(),
    "UnitPrice": T.DoubleType(),
    "CustomerID": T.DoubleType(),
    "Country": T.StringType(),
}

RETAIL_JSON_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RETAIL_WORKBOOKS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
])

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("warehouse_name", T.StringType()),
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
])

SHIPMENTS = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("shipment_date", T.DateType()),
])

TRANSIT_TIMES = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("shipment_date", T.DateType()),
    T.StructField("shipping_time", T.IntegerType()),
])

SHIPMENT_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("shipment_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("shipment_date", T.DateType()),
    T.StructField("shipping_time", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

SHIPMENT_HISTORY = T.StructType([
    T.StructField("history_id", T.LongType()),
    T.StructField("shipment_id", T.LongType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("old_shipment_date", T.DateType()),
    T.StructField("new_shipment_date", T.DateType()),
    T.StructField("change_timestamp", T.TimestampNTZType()),
])

TABLES = {
    "retail_raw": RETAIL_RAW,
    "retail_json_docs": RETAIL_JSON_DOCS,
    "retail_workbooks": RETAIL_WORKBOOKS,
    "branch_json_docs": RETAIL_JSON_DOCS,
    "branch_workbooks": RETAIL_WORKBOOKS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "purchase_orders": PURCHASE_ORDERS,
    "shipments": SHIPMENTS,
    "transit_times": TRANSIT_TIMES,
    "shipment_changes": SHIPMENT_CHANGES,
}

# The six tables of the supply-chain model, in load order, with their primary keys.
SUPPLY_CHAIN_KEYS = {
    "suppliers": "supplier_id",
    "products": "product_id",
    "warehouses": "warehouse_id",
    "purchase_orders": "order_id",
    "shipments": "shipment_id",
    "transit_times": "date_id",
}

# Declared references: (child table, child column, parent table, parent column).
SUPPLY_CHAIN_REFERENCES = [
    ("purchase_orders", "product_id", "products", "product_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("shipments", "order_id", "purchase_orders", "order_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
]
