"""Decoding exported workbooks and CSV files, and loading them into the raw layer.

The workbooks are assembled in the test from their XML parts; all cell values are
made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections import Counter

import pytest
from ledgerlint.sources.exports import export_cells
from ledgerlint.sources.warehouse import Warehouse

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, strings):
    if value is None:
        return ""
    if isinstance(value, tuple):  # (kind, raw)
        kind, raw = value
        if kind == "date":
            return f'<c r="{ref}" s="1"><v>{raw}</v></c>'
        if kind == "num":
            return f'<c r="{ref}"><v>{raw}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{raw}</t></is></c>'
    strings.append(value)
    return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """A minimal .xlsx: shared strings, one date style, any number of sheets."""
    from xml.sax.saxutils import escape

    strings: list[str] = []
    parts = {}
    for i, rows in enumerate(sheets.values(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = "".join(_cell(f"{chr(65 + c)}{r}", v, strings) for c, v in enumerate(row))
            xml_rows.append(f'<row r="{r}">{cells}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1)
    )
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{sheet_list}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


INTERNAL_SHEET = [
    [" User ID ", "Plan", "STATUS ", "start_date", "End Date", "Last Updated"],
    ["U1001", "PRO_MONTHLY", "active", ("date", 45352), None, "2024-03-01 10:00:00"],
    ["007", ("inline", "TRIAL"), "trial", "2024-03-02", "NA", None],
    [None, None, None, None, None, None],  # blank row: no data
    ["U1003", "BASIC_MONTHLY", 'say "a, b"\nnext line', ("num", "2.5"), None, None],
]
BILLING_SHEET = [
    ["customer_id", "plan name", "status", "current_period_start", "current_period_end", "canceled_at "],
    ["U1001", "Pro Monthly", "active", "2024-03-01 10:00:00", "2024-03-31 10:00:00", None],
]
NOTES_SHEET = [["note", "note "], ["free text, with a comma", "and \"quotes\""]]

CSV_BYTES = (
    b'customer_id,plan name,STATUS,current_period_start,current_period_end,canceled_at \r\n'
    b'U2001,"Pro, Monthly",active,2024-03-01 10:00:00,,NA\r\n'
    b'"U2002","multi\nline ""quoted""",  padded  ,,,\r\n'
)


def test_unreadable_workbook_names_the_file(spark):
    files = spark.createDataFrame(
        [(9, "exports/broken.xlsx", "xlsx", b"not a zip file")], "file_id bigint, file_name string, file_format string, content binary"
    )
    with pytest.raises(Exception, match="broken.xlsx"):
        export_cells(files).collect()


def _files(spark):
    wb = make_workbook({"billing_subscriptions": BILLING_SHEET, "internal_subscriptions": INTERNAL_SHEET, "notes": NOTES_SHEET})
    return spark.createDataFrame(
        [
            (1, "exports/20240301/subscriptions_1.xlsx", "xlsx", wb),
            (2, "exports/20240302/billing_subscriptions_2.csv", "csv", CSV_BYTES),
        ],
        "file_id bigint, file_name string, file_format string, content binary",
    )


def test_sheet_rows_match_cells(spark):
    cells = export_cells(_files(spark))
    counts = Counter((r["file_id"], r["sheet_name"]) for r in cells.collect() if r["row_number"] > 1)
    assert counts[(2, "billing_subscriptions_2")] == 12  # two records of six fields each
    assert counts[(1, "notes")] == 2


def test_read_workbooks_from_a_folder(spark, workspace):
    import os

    from ledgerlint.sources.files import MissingSheetError, read_workbooks

    folder = os.path.join(workspace, "books")
    os.makedirs(folder)
    first = make_workbook({"internal_subscriptions": INTERNAL_SHEET, "notes": NOTES_SHEET})
    second = make_workbook({"internal_subscriptions": [["user_id", "extra col"], ["U9", "x"]]})
    for name, content in (("a.xlsx", first), ("b.xlsx", second)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    sheets = read_workbooks(spark, folder, ["internal_subscriptions"])
    df = sheets["internal_subscriptions"]
    assert set(df.columns) == {"user_id", "plan", "status", "start_date", "end_date", "last_updated", "extra_col"}
    assert df.count() == 4
    assert {r["user_id"] for r in df.collect()} == {"U1001", "007", "U1003", "U9"}
    with pytest.raises(MissingSheetError):
        read_workbooks(spark, folder, ["billing_subscriptions"])
    # Reading every sheet includes the notes sheet, whose two headers collide.
    with pytest.raises(Exception, match="collide"):
        read_workbooks(spark, folder)


def test_read_csv_inferred_and_raw_text(spark, workspace):
    import os

    from ledgerlint.sources.files import as_raw_text, read_csv_inferred

    folder = os.path.join(workspace, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        # Made-up rows: a leading-zero id, NA and empty cells, a quoted comma.
        fh.write('id,amount,flag,day,note\n007,1.5,true,2024-03-01,"a, b"\n008,NA,false,,plain\n')
    df = read_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types == {"id": "bigint", "amount": "double", "flag": "boolean", "day": "date", "note": "string"}
    rows = df.orderBy("id").collect()
    assert rows[0]["id"] == 7 and rows[1]["amount"] is None and rows[1]["day"] is None
    raw = as_raw_text(spark.createDataFrame([(float("nan"), 1), (2.5, None)], "x double, y int"))
    assert [tuple(r) for r in raw.collect()] == [(None, "1"), ("2.5", None)]


def test_materialize_table_and_view(spark, workspace):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    wh = Warehouse(spark, workspace)
    assert [tuple(r) for r in wh.materialize(df, "core", "t").collect()] == [(1, "a")]
    wh.materialize(df, "core", "t", kind="view")
    assert spark.sql("SELECT v FROM core__t").first()[0] == "a"


FILES = "file_id bigint, file_name string, file_format string, content binary"
