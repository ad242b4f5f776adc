"""Landed CSV texts: reading records, judging files, and loading deliveries wholly or not at all."""

from __future__ import annotations

import csv
import io
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parbook.plans import deliveries, jobs
from parbook.sources.csv_text import read_records
from tests.conftest import tables

_CELLS = st.lists(st.lists(st.text('ab",\n é', max_size=5), min_size=2, max_size=4), max_size=5)


@given(_CELLS, st.sampled_from(["\n", "\r\n"]))
def test_records_survive_a_round_trip(records, line_end):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows(records)
    assert list(read_records(text.getvalue())) == records


@pytest.mark.parametrize(
    "text, records",
    [
        ("", []),
        ("\n\r\n\n", []),
        ('""\n', [[""]]),
        ("a,b\n\n1,2", [["a", "b"], ["1", "2"]]),
        ("a,\n,b\r\n", [["a", ""], ["", "b"]]),
        ('"x ""y"",\n z",2\r\n', [['x "y",\n z', "2"]]),
        ('a"b,c\n', [['a"b', "c"]]),
        ('1,"open\n2,3\n', [None]),
        ('a\n"b"c\n', [["a"], None]),
        ("a\rb,c\n", [["a\rb", "c"]]),
        ('"' + 'x""' * 200_000 + '"', [['x"' * 200_000]]),
    ],
)
def test_records_of_odd_texts(text, records):
    assert list(read_records(text)) == records


HEADER = "loan,payment,paid,amount\n"
# Files made up for the test: (id, delivery, table, text) and what becomes of each.
FILES = [
    ((1, "D1", "loan_payments", HEADER + 'L1,P1,2/15/2022,10.50\n"L1",P2,,\n'), ("loaded", 2)),
    ((2, "D1", "borrowers", 'a,b,c,d,e\r\nB1,Lagos,"Ikeja, ""GRA""\nNorth",,\r\n'), ("loaded", 1)),
    ((3, "D2", "loan_payments", HEADER + "L2,P3,2/30/2022,1\n"), ("bad_value", 0)),
    ((4, "D2", "loan_payments", HEADER + "L2,P4,2/20/2022,1\n"), ("held", 0)),
    ((5, "D3", "loan_payments", HEADER + "L2,P5,2/20/2022,1e5\n"), ("bad_value", 0)),
    ((6, "D4", "loan_payments", "a,b,c\nL2,P6,2/20/2022,1\n"), ("wrong_width", 0)),
    ((7, "D5", "loan_payments", HEADER + 'L2,"P7,2/20/2022,1\n'), ("bad_quotes", 0)),
    ((8, "D6", "loans", None), ("empty", 0)),
    ((9, "D7", "loans", "\n\n"), ("empty", 0)),
    ((10, "D8", "payment_schedules", HEADER), ("loaded", 0)),
]


def test_landed_files_add_up(spark):
    found = jobs.load_deliveries(spark, tables("sf0.001")).collect()
    results = {r.result for r in found}
    assert "loaded" in results and results <= {"loaded", "held", "empty", "bad_quotes", "wrong_width", "bad_value"}
    by_delivery = {}
    for r in found:
        by_delivery.setdefault(r.delivery, set()).add(r.result == "loaded")
    assert all(len(loaded) == 1 for loaded in by_delivery.values())
