"""Copy sets and sessions over several micro-batches, with events that come many batches late."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from salesloom.schemas import TOPIC_SCHEMA
from salesloom.streaming import jobs, sinks
from salesloom.streaming.copies import CopySets
from salesloom.streaming.orders import orders_from_topic


def _message(offset, ts, email, price, sale):
    # Made-up order messages for the test.
    value = json.dumps({"sku": "1", "customuerEmail": email, "saleDate": sale, "totalPrice": price,
                        "quantitySold": "1"})
    return (b"1", value.encode(), "orders", 0, offset, ts, 0)


@pytest.fixture
def late_topic(spark):
    folder = tempfile.mkdtemp(prefix="state-test-") + "/topic"
    t0 = dt.datetime(2024, 1, 5, 10, 0)
    first = _message(1, t0, "a@x.test", "10.00", "01/05/2024 10:00")
    batches = [
        [first, _message(2, t0 + dt.timedelta(minutes=5), "a@x.test", "5.50", "01/05/2024 10:40")],
        [_message(3, t0 + dt.timedelta(days=4), "b@x.test", "1.00", "01/09/2024 10:00")],
        [_message(4, t0 + dt.timedelta(days=5), "b@x.test", "1.00", "01/10/2024 10:00")],
        # The sale of offset 5 joins both earlier sales of its customer; offset 6 is a late copy of offset 1.
        [_message(5, t0 + dt.timedelta(days=5, minutes=1), "a@x.test", "2.00", "01/05/2024 10:20"),
         (*first[:4], 6, t0 + dt.timedelta(minutes=9), 0)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return jobs.read_order_topic(spark, "parquet", folder, {"maxFilesPerTrigger": "1"})


def test_late_order_joins_two_sessions(spark, late_topic):
    root = tempfile.mkdtemp(prefix="state-test-")
    out = sinks.SnapshotWriter(f"{root}/sessions")
    jobs.run_to_end(jobs.start(jobs.customer_sessions(orders_from_topic(late_topic), 30), out, f"{root}/ckpt", "complete"))
    rows = {(r["customuerEmail"], r["session_start"]): (r["session_end"], r["orders"], r["revenue"])
            for r in out.read(spark).collect()}
    assert rows[("a@x.test", dt.datetime(2024, 1, 5, 10, 0))] == (dt.datetime(2024, 1, 5, 11, 10), 4, 27.5)
    assert len(rows) == 3


def test_late_copy_joins_its_closed_set(spark, late_topic):
    root = tempfile.mkdtemp(prefix="state-test-")
    out = CopySets(f"{root}/copies", gap_minutes=10, lateness_minutes=5)
    jobs.run_to_end(jobs.start(late_topic, out, f"{root}/ckpt"))
    assert {r["offset"]: r["copies"] for r in out.read(spark).collect()} == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1}
