"""Round trips through CSV and hand-built workbooks, write modes, and the step runner."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from stockyard.plans.table_modes import write_modes_round
from stockyard.schemas import RETAIL_RAW
from stockyard.session import new_database
from stockyard.sources.catalog import TableExistsError, write_table
from stockyard.sources.files import read_csv, write_csv

# Made-up export lines for the test: commas, doubled quotes, a line break, spaces, Unicode,
# missing-value tokens and NaN.
ODD_LINES = [
    (1, "1001", "A1", 'MUG, "BLUE"', 6, "12/1/2010 8:26", 2.55, 17850.0, " France "),
    (2, "1002", "B2", "two\nlines", 1, "12/1/2010 9:00", float("nan"), None, "Ísland"),
    (3, "NA", "", "n/a", None, "12/2/2010 10:05", 1e-7, 12345678.0, "NULL"),
    (4, "C1005", "B2", "plain", -1, "12/13/2010 12:30", 123456.789, 1.0, "None"),
]


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ODD_LINES, RETAIL_RAW).repartition(2)
    write_csv(df, scratch_dir + "/csv")
    back = {r["line_no"]: tuple(r) for r in read_csv(spark, scratch_dir + "/csv", RETAIL_RAW).collect()}
    assert back[1] == ODD_LINES[0]
    assert back[2] == (2, "1002", "B2", "two\nlines", 1, "12/1/2010 9:00", None, None, "Ísland")
    assert back[3] == (3, None, None, None, None, "12/2/2010 10:05", 1e-7, 12345678.0, None)
    assert back[4] == (4, "C1005", "B2", "plain", -1, "12/13/2010 12:30", 123456.789, 1.0, None)


def _xlsx(sheets: list[list[list]], date_cols: set[int]) -> bytes:
    """A minimal workbook: first sheet with shared strings, later sheets with inline strings."""
    shared: list[str] = []
    out = io.BytesIO()
    z = zipfile.ZipFile(out, "w")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_entries, rels = [], []
    for n, rows in enumerate(sheets, start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, value in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if value is None:
                    continue
                if isinstance(value, str):
                    if n == 1:
                        if value not in shared:
                            shared.append(value)
                        cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                else:
                    style = ' s="1"' if c in date_cols and r > 1 else ""
                    cells.append(f'<c r="{ref}"{style}><v>{value}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        z.writestr(f"xl/worksheets/sheet{n}.xml",
                   f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        sheet_entries.append(f'<sheet name="S{n}" sheetId="{n}" r:id="rId{n}"/>')
        rels.append(f'<Relationship Id="rId{n}" Type="worksheet" Target="worksheets/sheet{n}.xml"/>')
    z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>{"".join(sheet_entries)}</sheets></workbook>')
    z.writestr("xl/_rels/workbook.xml.rels",
               '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
               + "".join(rels) + "</Relationships>")
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
    z.close()
    return out.getvalue()


def test_write_modes(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "supplier_id long, supplier_name string")
    db = new_database(spark, "t")
    table = write_modes_round(df, "s", db)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted([(1, "a"), (2, None)] * 2, key=repr)
    write_table(df, "s", db, "replace")
    assert spark.table(f"{db}.s").count() == 2
    with pytest.raises(TableExistsError):
        write_table(df, "s", db, "fail")
    assert spark.table(f"{db}.s").count() == 2


def test_sql_select_and_statement(spark):
    from stockyard.sources.catalog import sql_select, sql_statement
    db = new_database(spark, "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string").write.saveAsTable(f"{db}.src")
    assert sql_statement(spark, f"CREATE TABLE {db}.dst AS SELECT * FROM {db}.src WHERE k > 1") is None
    assert [tuple(r) for r in sql_select(spark, f"SELECT * FROM {db}.dst").collect()] == [(2, "b")]
    with_rows = sql_statement(spark, f"WITH x AS (SELECT k FROM {db}.src) SELECT COUNT(*) AS n FROM x")
    assert with_rows.first()["n"] == 2
    assert sql_statement(spark, "SELECT * FROM no_such_table", on_error="continue") is None
    with pytest.raises(Exception):
        sql_statement(spark, "SELECT * FROM no_such_table")
