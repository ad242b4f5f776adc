"""Binding landed columns to declared names by position."""

from __future__ import annotations

import pytest

from parbook.schemas import LOAN_PAYMENTS_SCHEMA, SchemaMismatch, conform_schema


def test_columns_are_renamed_by_position_and_cast(spark):
    # Rows with made-up headers, as a landed file may carry them.
    df = spark.createDataFrame([("L1", "P1", "2/15/2022", "12.5"), ("L2", "P2", "", "n/a")], "a string, b string, c string, d string")
    out = conform_schema(df, LOAN_PAYMENTS_SCHEMA)
    assert out.columns == ["loan_id", "payment_id", "date_paid", "amount_paid"]
    assert [tuple(r) for r in out.collect()] == [("L1", "P1", "2/15/2022", 12.5), ("L2", "P2", "", None)]


def test_wrong_width_is_rejected(spark):
    df = spark.createDataFrame([("L1", "P1", "2/15/2022")], "a string, b string, c string")
    with pytest.raises(SchemaMismatch):
        conform_schema(df, LOAN_PAYMENTS_SCHEMA)
