"""The rates table through a sequence of landed responses, in batch and as a stream.

Every response here is made up for the test. Each quote is (code, mid) with
inverse = 1 / mid.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest

from parbook.operators import rates
from parbook.plans import jobs, rate_store
from parbook.schemas import RATES_SCHEMA
from parbook.sources.rate_payloads import PAYLOAD_SCHEMA
from parbook.streaming import rates_stream
from tests.conftest import tables

UTC = dt.timezone.utc


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2022, 6, day, hour, tzinfo=UTC)


# (fetched_at, landed_at, quotes)
STEPS = [
    (_at(14, 23), _at(14, 23), [("NGN", 400.0), ("GHS", 8.0)]),
    (_at(15, 1), _at(15, 1), [("NGN", 410.0), ("GHS", 8.0), ("EUR", 0.9)]),
    (_at(15, 23), _at(15, 23), [("NGN", 500.0)]),
    (_at(15, 23), _at(15, 23), [("NGN", 500.0)]),
    (_at(15, 12), _at(16, 2), [("NGN", 450.0)]),
    (_at(16, 1), _at(16, 1), []),
]


def _payload_rows(steps):
    return [(f, landed, [(c, m, 1.0 / m) for c, m in quotes]) for f, landed, quotes in steps]


def _table(df):
    return sorted(
        (r["timestamp"].astimezone(UTC) if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC),
         r["currency_to"], r["USD_to_currency_rate"])
        for r in df.collect()
    )


def _land(folder: str, index: int, step) -> None:
    fetched, landed, quotes = step
    doc = {
        "fetched_at": fetched.isoformat(),
        "landed_at": landed.isoformat(),
        "to": [{"quotecurrency": c, "mid": m, "inverse": 1.0 / m} for c, m in quotes],
    }
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"response-{index:03d}.json"), "w") as fh:
        fh.write(json.dumps(doc) + "\n")


AFTER_STEP_3 = [(_at(14, 23), "GHS", 8.0), (_at(14, 23), "NGN", 400.0), (_at(15, 23), "NGN", 500.0)]


def test_each_day_keeps_its_latest_whole_snapshot(spark):
    stored = spark.createDataFrame([], RATES_SCHEMA)
    for upto, expected in [
        (1, [(_at(14, 23), "GHS", 8.0), (_at(14, 23), "NGN", 400.0)]),
        (2, [(_at(14, 23), "GHS", 8.0), (_at(14, 23), "NGN", 400.0), (_at(15, 1), "GHS", 8.0), (_at(15, 1), "NGN", 410.0)]),
        (3, AFTER_STEP_3),
        (6, AFTER_STEP_3),
    ]:
        payloads = spark.createDataFrame(_payload_rows(STEPS[:upto]), PAYLOAD_SCHEMA)
        assert _table(rates.refresh_rates(stored, payloads)) == expected, upto


def test_literal_replacement_keeps_only_the_newest_snapshot(spark):
    stored = spark.createDataFrame([(_at(1, 1), "USD", 1.0, 1.0, "KES")], RATES_SCHEMA)
    payloads = spark.createDataFrame(_payload_rows(STEPS[:3]), PAYLOAD_SCHEMA)
    assert _table(rates.replace_rates_literal(stored, payloads)) == [(_at(15, 23), "NGN", 500.0)]
    empty = spark.createDataFrame(_payload_rows(STEPS[5:]), PAYLOAD_SCHEMA)
    assert _table(rates.replace_rates_literal(stored, empty)) == [(_at(1, 1), "KES", 1.0)]


def test_stored_rows_of_other_days_and_without_timestamp_stay(spark):
    stored = spark.createDataFrame(
        [(_at(13, 1), "USD", 1.0, 1.0, "KES"), (None, "USD", 2.0, 0.5, "KES"), (_at(15, 0), "USD", 3.0, None, "KES")],
        RATES_SCHEMA,
    )
    payloads = spark.createDataFrame(_payload_rows(STEPS[:1]), PAYLOAD_SCHEMA)
    out = rates.refresh_rates(stored, payloads).collect()
    kes = sorted((r["USD_to_currency_rate"], r["timestamp"] is None) for r in out if r["currency_to"] == "KES")
    assert kes == [(1.0, False), (2.0, True), (3.0, False)]


def test_stream_applies_responses_one_batch_at_a_time_and_restarts(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, x) for x in ("landing", "rates", "checkpoint"))
    history = [(_at(10, 1), "USD", 100.0, 0.01, "NGN")]
    stored = spark.createDataFrame(history, RATES_SCHEMA)
    # Land each response, then run the stream to completion; the checkpoint makes
    # each run pick up only the newly landed file.
    for i, step in enumerate(STEPS):
        _land(landing, i, step)
        out = rates_stream.refresh_rates_stream(spark, landing, table, checkpoint, stored=stored)
        if i == 2:
            assert _table(out) == sorted([(_at(10, 1), "NGN", 100.0), *AFTER_STEP_3])
    assert _table(out) == sorted([(_at(10, 1), "NGN", 100.0), *AFTER_STEP_3])
    # A late-landed older response of 06-15 did not replace the 23:00 snapshot.
    assert (_at(15, 12), "NGN", 450.0) not in _table(out)


def test_stream_result_equals_batch_whatever_the_landing_order(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, x) for x in ("landing", "rates", "checkpoint"))
    for i, step in enumerate(reversed(STEPS)):
        _land(landing, i, step)
    stored = spark.createDataFrame([], RATES_SCHEMA)
    out = rates_stream.refresh_rates_stream(spark, landing, table, checkpoint, stored=stored, files_per_batch=1)
    batch = rates.refresh_rates(stored, spark.createDataFrame(_payload_rows(STEPS), PAYLOAD_SCHEMA))
    assert _table(out) == _table(batch) == AFTER_STEP_3


def test_table_refresh_rewrites_only_changed_days(spark, workdir):
    table = os.path.join(workdir, "rates")
    stored = spark.createDataFrame([(_at(10, 1), "USD", 100.0, 0.01, "NGN")], RATES_SCHEMA)
    rate_store.create_rates_table(stored, table)
    untouched = os.path.join(table, "rate_date=2022-06-10")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    payloads = spark.createDataFrame(_payload_rows(STEPS[:3]), PAYLOAD_SCHEMA)
    # A returned frame lists the table's files when created, so collect it before
    # the table changes again.
    first = _table(rate_store.refresh_rates_table(spark, payloads, table))
    assert first == sorted([(_at(10, 1), "NGN", 100.0), *AFTER_STEP_3])
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == before
    assert _table(rate_store.refresh_rates_table(spark, payloads, table)) == first
    empty = spark.createDataFrame(_payload_rows(STEPS[5:]), PAYLOAD_SCHEMA)
    assert _table(rate_store.refresh_rates_table(spark, empty, table)) == first


def test_drop_day_removes_only_that_day(spark, workdir):
    table = os.path.join(workdir, "rates")
    stored = spark.createDataFrame(
        [(_at(10, 1), "USD", 1.0, 1.0, "NGN"), (_at(11, 1), "USD", 2.0, 0.5, "NGN"), (None, "USD", 3.0, None, "NGN")],
        RATES_SCHEMA,
    )
    rate_store.create_rates_table(stored, table)
    out = rate_store.drop_rates_day(spark, table, dt.date(2022, 6, 10))
    assert sorted(r["USD_to_currency_rate"] for r in out.collect()) == [2.0, 3.0]


@pytest.mark.parametrize("code", ["ngn", "NGN ", "EUR"])
def test_snapshot_keeps_exact_codes_only(spark, code):
    payloads = spark.createDataFrame(_payload_rows([(_at(1, 1), _at(1, 1), [(code, 2.0), ("GHS", 4.0)])]), PAYLOAD_SCHEMA)
    assert [r["currency_to"] for r in rates.rate_snapshot(payloads).collect()] == ["GHS"]


def test_batch_without_newer_snapshot_writes_nothing(spark, workdir):
    table = os.path.join(workdir, "rates")
    rate_store.create_rates_table(spark.createDataFrame([], RATES_SCHEMA), table)
    rate_store.apply_snapshots(spark, spark.createDataFrame(_payload_rows(STEPS[:3]), PAYLOAD_SCHEMA), table)

    def files():
        return {
            os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(table)
            for f in names
        }

    before = files()
    # An empty response and a late, older response of 06-15 change no file.
    for steps in (STEPS[5:], STEPS[4:5]):
        rate_store.apply_snapshots(spark, spark.createDataFrame(_payload_rows(steps), PAYLOAD_SCHEMA), table)
    assert files() == before
    # Replaying a fetch already written rewrites its day with the same rows.
    content = _table(rate_store.read_rates_table(spark, table))
    rate_store.apply_snapshots(spark, spark.createDataFrame(_payload_rows(STEPS[:1]), PAYLOAD_SCHEMA), table)
    assert _table(rate_store.read_rates_table(spark, table)) == content


def test_record_of_the_last_snapshot_lies_in_the_day_itself(spark, workdir):
    # Whatever else of a table is lost, a day that was written still refuses an older response.
    table, kept = os.path.join(workdir, "rates"), os.path.join(workdir, "kept")
    rate_store.create_rates_table(spark.createDataFrame([], RATES_SCHEMA), table)
    newer = [(_at(10, 23), _at(10, 23), [("NGN", 2.0)])]
    older = [(_at(10, 12), _at(11, 1), [("NGN", 1.0), ("GHS", 4.0)])]
    rate_store.apply_snapshots(spark, spark.createDataFrame(_payload_rows(newer), PAYLOAD_SCHEMA), table)
    (day,) = [name for name in os.listdir(table) if name.startswith("rate_date=")]
    shutil.copytree(os.path.join(table, day), os.path.join(kept, day))
    rate_store.apply_snapshots(spark, spark.createDataFrame(_payload_rows(older), PAYLOAD_SCHEMA), kept)
    assert [r["currency_to"] for r in rate_store.read_rates_table(spark, kept).collect()] == ["NGN"]


def test_drop_day_without_rows_changes_nothing(spark, workdir):
    table = os.path.join(workdir, "rates")
    stored = spark.createDataFrame([(_at(10, 1), "USD", 1.0, 1.0, "NGN"), (None, "USD", 3.0, None, "NGN")], RATES_SCHEMA)
    rate_store.create_rates_table(stored, table)
    out = rate_store.drop_rates_day(spark, table, dt.date(2022, 6, 12))
    assert sorted(r["USD_to_currency_rate"] for r in out.collect()) == [1.0, 3.0]


def test_stream_job_reads_folders_of_files_and_resumes(spark, workdir):
    for name in ("rates", "rate_payloads"):
        table = spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{workdir}/tables/{name}.parquet")
    want = sorted(map(str, jobs.refresh_rates_batch(spark, f"{workdir}/tables").collect()))
    for _ in range(2):
        got = jobs.refresh_rates_stream(spark, f"{workdir}/tables", work_dir=f"{workdir}/kept")
        assert sorted(map(str, got.collect())) == want
