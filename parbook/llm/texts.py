"""Helpers shared by the operators: key and text columns, Arrow batches, small shared files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parbook.session import ship_package


def keyed_texts(
    table: DataFrame, id_col: str = "doc_id", text_col: str = "text", more: Sequence[Column] = ()
) -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``, and ``more``; a null text is empty.

    Taking just these columns keeps any other column of the table, whatever its name,
    away from the operators' own columns.
    """
    return table.select(table[id_col].alias("doc_id"), F.coalesce(table[text_col], F.lit("")).alias("text"), *more)


def map_texts(
    table: DataFrame,
    make: Callable[[], Callable[[list[bytes]], dict[str, object]]],
    schema: str,
) -> DataFrame:
    """Add columns computed from the whole text of each row of ``keyed_texts`` output.

    ``make`` runs once per task and returns a function from a list of UTF-8 texts to
    the new columns, named as in ``schema`` (a DDL string without ``doc_id``).
    """
    ship_package(table.sparkSession)
    id_type = table.schema["doc_id"].dataType.simpleString()
    rows = 256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = compute(part.column(1).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(values) for values in columns.values())],
                    names=["doc_id", *columns],
                )

    return table.mapInArrow(run, f"doc_id {id_type}, {schema}")


def read_local_file(folder: str | None, name: str) -> bytes:
    """A vocabulary file (a few MB at most) from ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Remembered(dict):
    """Results of a function, kept for the keys seen lately: at most twice ``size``."""

    def __init__(self, function: Callable, size: int):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
