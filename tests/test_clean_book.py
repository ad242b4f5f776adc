"""Setting aside rows that break the declared keys."""

from __future__ import annotations

import os

import pytest

from parbook.plans import clean_book
from parbook.schemas import LANDED_SCHEMAS


def _small_book(spark):
    """A book made up for the test: B2 conflicts, so its loan goes, and with the loan what belongs to it."""
    rows = {
        "borrowers": [("B1", "Lagos", "", "", ""), ("B1", "Lagos", "", "", ""), ("B2", "Kano", "", "", ""), ("B2", "Abuja", "", "", "")],
        "loans": [("B1", "L1"), ("B2", "L2"), (None, "L3"), ("b1", "L4"), ("B1", None)],
        "payment_schedules": [("L1", "S1", "2022-01-01", 5.0), ("L2", "S2", "2022-01-01", 5.0), (None, "S3", "", None)],
        "loan_payments": [("L3", "P1", "1/1/2022", 5.0), ("L4", "P2", None, 5.0), ("L9", None, None, None), ("L1", "P3", None, 1.0), ("L1", "P3", None, None)],
    }
    width = {name: len(LANDED_SCHEMAS[name]) for name in rows}
    return {
        name: spark.createDataFrame([(*r, *[None] * (width[name] - len(r))) for r in found], LANDED_SCHEMAS[name])
        for name, found in rows.items()
    }


def test_a_row_set_aside_takes_along_what_depends_on_it(spark, workdir):
    found = clean_book.clean_loan_book(spark, _small_book(spark), workdir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("borrowers", "B2", None, "conflicting_key"),
            ("borrowers", "B2", None, "conflicting_key"),
            ("loans", "L2", "B2", "orphan"),
            ("loans", "L4", "b1", "orphan"),
            ("loans", None, "B1", "null_key"),
            ("payment_schedules", "S2", "L2", "orphan"),
            ("loan_payments", "P2", "L4", "orphan"),
            ("loan_payments", None, "L9", "null_key"),
            ("loan_payments", "P3", "L1", "conflicting_key"),
            ("loan_payments", "P3", "L1", "conflicting_key"),
        ],
        key=str,
    )
