"""JSON feed parsing against a straightforward per-document parse with Python's json module."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]


def _obj_rows(doc_id, layout, body):
    """Brute-force reading of one document: list of (record, dict) or None when invalid."""
    try:
        if layout == "lines":
            objs = [json.loads(line) for line in body.split("\n") if line.strip()]
            if not all(isinstance(o, dict) for o in objs):
                return None
            return list(enumerate(objs))
        v = json.loads(body)
    except ValueError:
        return None
    if layout == "records":
        if not isinstance(v, list) or not all(isinstance(o, dict) for o in v):
            return None
        return list(enumerate(v))
    if layout in ("columns", "index"):
        if not isinstance(v, dict) or not all(isinstance(m, dict) for m in v.values()):
            return None
        if layout == "index":
            return [(int(k), m) for k, m in v.items()]
        labels = {k for m in v.values() for k in m}
        return [(int(k), {f: v.get(f, {}).get(k) for f in FIELDS}) for k in labels]
    if layout == "split":
        if not isinstance(v, dict) or not all(k in v for k in ("columns", "index", "data")):
            return None
        cols = v["columns"]
        return [(int(i), dict(zip(cols, row))) for i, row in zip(v["index"], v["data"])]
    return None


def _typed(f, x):
    if x is None:
        return None
    if f in ("Quantity",):
        return float(int(x))
    if f in ("UnitPrice", "CustomerID"):
        return round(float(x), 9)
    return str(x)


def brute_force(path):
    table = pq.read_table(path).to_pylist()
    rows, bad = [], set()
    for d in table:
        parsed = _obj_rows(d["doc_id"], d["layout"], d["body"])
        if parsed is None:
            bad.add(d["doc_id"])
            continue
        for rec, obj in parsed:
            rows.append((d["doc_id"], rec, *[_typed(f, obj.get(f)) for f in FIELDS]))
    return sorted(rows, key=repr), bad


MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
           "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def _wall_clock(text):
    import datetime as dt
    import re
    return dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d\d:?\d\d)$", "", text))


def test_wall_clock_and_job_from_json_match_brute_force(spark, sf_mid):
    from stockyard.plans.retail_job import retail_etl_from_json_from_tables
    from stockyard.plans.retail_sources import invoice_wall_clock_time_from_tables

    expected, _ = brute_force(f"{sf_mid}/retail_json_docs.parquet")
    times = {(r["doc_id"], r["record"]): r["local_time"]
             for r in invoice_wall_clock_time_from_tables(spark, sf_mid).collect()}
    raw_dates = {}
    for d in pq.read_table(f"{sf_mid}/retail_json_docs.parquet").to_pylist():
        parsed = _obj_rows(d["doc_id"], d["layout"], d["body"])
        for rec, obj in parsed or []:
            if obj.get("InvoiceDate") is not None:
                raw_dates[(d["doc_id"], rec)] = obj["InvoiceDate"]
    assert times == {k: _wall_clock(v) for k, v in raw_dates.items()}

    complete = set()
    for row in expected:
        values = dict(zip(FIELDS, row[2:]))
        if any(v is None or (isinstance(v, str) and v in MISSING) or (isinstance(v, float) and math.isnan(v))
               for v in values.values()):
            continue
        values["InvoiceDate"] = _wall_clock(raw_dates[(row[0], row[1])])
        values["CustomerID"] = str(float(values["CustomerID"]))
        values["Quantity"] = int(values["Quantity"])
        complete.add(tuple(values[f] for f in FIELDS))
    got = retail_etl_from_json_from_tables(spark, sf_mid).collect()
    got_rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got]
    assert len(got_rows) == len(set(got_rows))
    assert set(got_rows) == complete
