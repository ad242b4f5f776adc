"""CSV files held as text in a table, one file per row, read record by record."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from parbook.session import ship_package

# One cell and what ends it: a quoted cell runs to its closing quote, with "" for a quote.
_CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^",\n][^,\n]*?)??)(,|\r?\n|\Z)')
# Records handed to Spark at a time.
BATCH = 10_000

RECORDS_SCHEMA = "file_id bigint, record bigint, cells array<string>"


def read_records(text: str) -> Iterator[list[str] | None]:
    """The records of one CSV text as lists of cells; None, and nothing after it, at a faulty quote.

    A comma ends a cell, LF or CRLF a record. Quoted cells may hold commas and line breaks.
    Empty lines are skipped. A quote is faulty when it never closes or text follows it.
    """
    at, cells, bare = 0, [], True
    while at <= len(text):
        cell = _CELL.match(text, at)
        if cell is None:
            yield None
            return
        quoted, plain, end = cell.groups()
        cells.append(plain or "" if quoted is None else quoted.replace('""', '"'))
        bare = bare and quoted is None
        at = cell.end()
        if end != ",":
            if cells != [""] or not bare:
                yield cells
            cells, bare = [], True
        if not end:
            return


def csv_records(files: DataFrame) -> DataFrame:
    """One row per record of ``files(file_id, content)``, numbered from 0, the header; ``cells`` is NULL at a faulty quote.

    Files are read whole, each by one task, since a quoted cell may hold any text; their
    records leave the task in small batches.
    """
    ship_package(files.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                found, first = [], 0
                for cells in read_records(content.as_py() or ""):
                    found.append(cells)
                    if len(found) == BATCH:
                        yield _numbered(file_id, first, found)
                        found, first = [], first + BATCH
                yield _numbered(file_id, first, found)

    return files.select("file_id", "content").mapInArrow(rows, RECORDS_SCHEMA)


def _numbered(file_id: pa.Scalar, first: int, cells: list[list[str] | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([file_id.as_py()] * len(cells), pa.int64()),
            pa.array(range(first, first + len(cells)), pa.int64()),
            pa.array(cells, pa.list_(pa.string())),
        ],
        names=["file_id", "record", "cells"],
    )
