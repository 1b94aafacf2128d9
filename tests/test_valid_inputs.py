"""Export files and names that are valid though unusual; all contents are made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from ledgerlint.functions.timestamps import parse_date, parse_wall_clock
from ledgerlint.plans.raw_checks import KEY_PATTERN
from ledgerlint.sources.files import inferred_types

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_a_trailing_new_line_is_not_part_of_a_valid_value(spark):
    df = spark.createDataFrame([("U12\n", "2024-01-02\n", "2024-01-02 03:04:05\n")], "k string, d string, t string")
    row = df.select(F.col("k").rlike(KEY_PATTERN), parse_date("d"), parse_wall_clock("t")).first()
    assert tuple(row) == (False, None, None)


def test_inference_keeps_the_time_of_day(spark):
    rows = [("2024-03-01 10:00:00", "2024-03-01", "7", None), ("2024-03-02", None, "8", None)]
    df = spark.createDataFrame(rows, "at string, day string, n string, nothing string")
    assert inferred_types(df) == {"at": "timestamp_ntz", "day": "date", "n": "bigint", "nothing": "string"}
