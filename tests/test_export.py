"""Report exports: one file set per stored state, '' and NULL apart, spaces kept."""

from __future__ import annotations

import glob
import os

from parbook.plans import export


def _report(spark):
    # Report-shaped rows, made up for the test.
    return spark.createDataFrame(
        [("L1", "Lagos", "x"), ("L2", "Lagos ", ""), ("L3", "lagos", None), ("L4", "", "y"), ("L5", None, "z"),
         ("L6", "Lagos", "w")],
        "loan_id string, state string, city string",
    )


def test_csv_export_per_state(spark, workdir):
    report = _report(spark)
    out = os.path.join(workdir, "export")
    counts = {r["state"]: r["rows_written"] for r in export.export_loan_report(report, out).collect()}
    assert counts == {"Lagos": 2, "Lagos ": 1, "lagos": 1, "": 1, None: 1}
    back = export.read_report_export(spark, out, report.schema)
    assert sorted(tuple(r)[:3] for r in back.select("loan_id", "state", "city").collect()) == sorted(
        tuple(r) for r in report.collect()
    )
    first = sorted(glob.glob(os.path.join(out, "state_key=s_Lagos", "*.csv")))[0]
    assert open(first).readline().strip() == "loan_id,state,city"
    again = export.export_loan_report(report.where("loan_id <> 'L6'"), out).collect()
    assert {r["state"]: r["rows_written"] for r in again}["Lagos"] == 1
