"""Spark jobs over a table of exported files (workbooks and CSV files held as bytes).

A file cannot be split, so parallelism comes from having many. Each task decodes its
files with ``mapInPandas`` and streams out Arrow batches. Where the scan alone has too
few tasks, files are first spread by a hash of their key. Only counts reach the driver.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame

from ledgerlint.functions.names import NameCollisionError, sanitize_identifier, sanitized_names
from ledgerlint.sources import delimited, workbooks

BATCH_ROWS = 50_000

CELL_SCHEMA = (
    "file_id bigint, file_name string, file_format string, sheet_name string, "
    "row_number int, column_number int, header string, value string"
)
ROW_SCHEMA = "file_id bigint, table_name string, sheet_name string, row_number int, cells map<string,string>"


def csv_sheet_name(file_name: str) -> str:
    """A CSV file counts as one sheet named by its file name without folder and extension."""
    return posixpath.splitext(posixpath.basename(file_name))[0]


def workers_can_import_package(spark) -> None:
    """Let local Python workers import this package from where the driver found it.

    Workers get ``SparkContext.environment`` with every Python function; adding the
    package's parent folder to their ``PYTHONPATH`` covers drivers that put the
    package on ``sys.path`` by hand. On a cluster, install the package on the
    executors (or ship it with ``--py-files``); the extra path is then unused.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def spread_files(files: DataFrame, key: str = "file_id", tasks_per_core: int = 4) -> DataFrame:
    """Make sure that every core gets files to decode.

    A table or folder whose scan has at least a task per core is decoded in the scan's
    own tasks, so no file's bytes are shuffled. A smaller one is spread by a hash of the
    file key: one file per task up to ``tasks_per_core`` tasks per core. An explicit
    partition count is kept by adaptive execution, which would otherwise merge these few,
    small-looking rows (the bytes are one column) into one task.
    """
    spark = files.sparkSession
    workers_can_import_package(spark)
    cores = max(spark.sparkContext.defaultParallelism, 1)
    if files.select(key).rdd.getNumPartitions() >= cores:
        return files
    n = files.select(key).count()
    cap = cores * tasks_per_core
    return files.repartition(max(min(n, cap), 1), key)


def _file_cells(file_id: int, file_name: str, fmt: str, content: bytes) -> Iterator[tuple]:
    """Every cell of one file as a CELL_SCHEMA tuple, header cells (row 1) included; CSV fields as written.

    A CSV record that is longer than the header gives its further non-empty fields without a header.
    """
    if fmt == "xlsx":
        headers: dict[tuple[str, int], str] = {}
        try:
            for sheet, r, c, v in workbooks.iter_cells(content):
                if r == 1:
                    headers[(sheet, c)] = v
                yield (file_id, file_name, fmt, sheet, r, c, headers.get((sheet, c)), v)
        except workbooks.UnreadableWorkbook as exc:
            raise workbooks.UnreadableWorkbook(f"unreadable workbook {file_name} (file {file_id}): {exc}") from exc
    elif fmt == "csv":
        sheet = csv_sheet_name(file_name)
        records = delimited.iter_records(content)
        header = next(records, None)
        if header is None:
            return
        for c, h in enumerate(header, start=1):
            yield (file_id, file_name, fmt, sheet, 1, c, h, h)
        for n, rec in enumerate(records, start=2):
            for c, h in enumerate(header, start=1):
                yield (file_id, file_name, fmt, sheet, n, c, h, rec[c - 1] if c <= len(rec) else None)
            for c, v in enumerate(rec[len(header) :], start=len(header) + 1):
                if v:
                    yield (file_id, file_name, fmt, sheet, n, c, None, v)


def _batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    buf = []
    for r in rows:
        buf.append(r)
        if len(buf) >= BATCH_ROWS:
            yield pd.DataFrame(buf, columns=columns)
            buf = []
    if buf:
        yield pd.DataFrame(buf, columns=columns)


_CELL_COLUMNS = [f.split()[0] for f in CELL_SCHEMA.split(", ")]


def _decode_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for fid, name, fmt, content in zip(pdf["file_id"], pdf["file_name"], pdf["file_format"], pdf["content"]):
            cells = _file_cells(int(fid), name, fmt, bytes(content))
            if fmt == "csv":
                cells = ((*cell[:-1], cell[-1] if cell[4] == 1 else delimited.as_null(cell[-1])) for cell in cells)
            yield from _batches(cells, _CELL_COLUMNS)


def export_cells(files: DataFrame) -> DataFrame:
    """Long-format cells of every export file: one row per cell, header cells included.

    Workbook cells that are absent or empty give no row; CSV fields are all listed,
    empty and ``NA`` fields as NULL (header fields are kept as written).
    """
    src = spread_files(files.select("file_id", "file_name", "file_format", "content"))
    return src.mapInPandas(_decode_cells, CELL_SCHEMA)


def sheet_table(sheet: str, file_format: str, tables: dict[str, str] | None) -> str | None:
    """The table that a sheet or CSV file belongs to; None if it belongs to none.

    ``tables`` maps a table's name to the start of its CSV files' names. A workbook sheet belongs to the
    table of its own or its sanitized name. Without ``tables``, every sheet has a table of its sanitized name.
    """
    if tables is None:
        return sanitize_identifier(sheet)
    if file_format == "csv":
        return next((t for t, start in tables.items() if sheet.lower().startswith(start)), None)
    return next((t for t in tables if t in (sheet, sanitize_identifier(sheet))), None)


def _file_rows(
    file_id: int, file_name: str, fmt: str, content: bytes, tables: dict[str, str] | None, headers: bool
) -> Iterator[tuple]:
    """Rows of the table sheets of one file as ROW_SCHEMA tuples; see ``export_rows``."""
    for sheet, cells in groupby(_file_cells(file_id, file_name, fmt, content), key=itemgetter(3)):
        table = sheet_table(sheet, fmt, tables)
        if table is None:
            continue
        names: dict[int, str] = {}
        for row, row_cells in groupby(cells, key=itemgetter(4)):
            texts = {cell[5]: cell[7] for cell in row_cells if cell[7]}
            try:
                if row == 1:
                    names = dict(zip(texts, sanitized_names(list(texts.values()))))
                for c in texts:
                    if c not in names:
                        names[c] = f"unnamed_{c - 1}"
                        sanitized_names(list(names.values()))
            except NameCollisionError as exc:
                raise NameCollisionError(f"{file_name}, sheet {sheet!r}: {exc}") from exc
            if texts and (row > 1 or headers):
                # NA is a text in workbooks, and a header may have any name
                as_value = delimited.as_null if fmt == "csv" and row > 1 else str
                yield (file_id, table, sheet, row, {names[c]: v for c, v in texts.items() if as_value(v) is not None})


def export_rows(files: DataFrame, tables: dict[str, str] | None = None, headers: bool = False) -> DataFrame:
    """Rows of the sheets and CSV files that belong to a table, as maps from sanitized header to text.

    ``tables`` is read as by ``sheet_table``; other sheets are skipped. Row 1 is the header, and listed
    only with ``headers``. A column with values but an empty header cell is ``unnamed_N``, N being its
    0-based position. Rows without a non-empty cell are skipped (a CSV field ``NA`` is not empty, though
    its value is NULL); two headers of a sheet sanitizing to one name fail the job. Empty cells (and ``NA``
    in CSV files) are absent from the map, so they read back as NULL.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fid, name, fmt, content in zip(pdf["file_id"], pdf["file_name"], pdf["file_format"], pdf["content"]):
                rows = _file_rows(int(fid), name, fmt, bytes(content), tables, headers)
                yield from _batches(rows, ["file_id", "table_name", "sheet_name", "row_number", "cells"])

    src = spread_files(files.select("file_id", "file_name", "file_format", "content"))
    return src.mapInPandas(decode, ROW_SCHEMA)
