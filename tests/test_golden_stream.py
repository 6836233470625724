"""Four small batches of 4-word messages with exact expected documents:
duplicated triggers, a late hit of another batch, an empty batch, orbit 0
and two orbits in one document."""

from __future__ import annotations

import datetime as dt

from orbitflow.operators.batches import batch_start, event_documents, occupancy_documents
from orbitflow.operators.decode import unpack_hits

BATCHES = {
    0: "860C204E00001441A70C204E00001445C00C204E00000CC0E90C224E00001441",
    1: "0A0D204E00000C402B0D409C000012414C0D409C000016416D0D60EA00000C40",
    3: "FFFF01C7FFFF15BD0000000000001401210000000000FE4B42000A000000FE4B",
}

EXPECTED = {
    (0, "occupancy"): '{"FPGA":[0,0,1],"TDC_CHANNEL":[7,139,139],"COUNT":[1,2,1]}',
    (0, "event"): '{"FPGA":[0,0,0,0,1,1],"TDC_CHANNEL":[7,7,139,139,139,139],'
    '"ORBIT_CNT":[10000,10000,10000,10000,10000,10000],"BX_COUNTER":[102,102,100,100,101,101],'
    '"TDC_MEANS":[-1,-1,5,5,6,6]}',
    (1, "occupancy"): '{"FPGA":[0,0,0],"TDC_CHANNEL":[7,138,140],"COUNT":[2,1,1]}',
    (3, "occupancy"): '{"FPGA":[0,2,15],"TDC_CHANNEL":[139,512,139],"COUNT":[1,2,1]}',
    (3, "event"): '{"FPGA":[0,2,15],"TDC_CHANNEL":[139,512,139],"ORBIT_CNT":[0,0,4294960000],'
    '"BX_COUNTER":[0,1,4095],"TDC_MEANS":[-1,0,30]}',
}

T0 = dt.datetime(2026, 5, 11, 9, 0, 0, tzinfo=dt.timezone.utc)


def _hits(spark):
    rows = [(0, b, T0 + dt.timedelta(milliseconds=500 * b), bytes.fromhex(h)) for b, h in BATCHES.items()]
    msgs = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    msgs = msgs.withColumn("batch_start", batch_start())
    return unpack_hits(msgs, nwords=4, keep=("batch_start", "partition", "offset"))


def _index(rows):
    return {int((r["batch_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() * 2): r["value"] for r in rows}


def test_documents_per_batch(spark):
    hits = _hits(spark)
    occ = _index(occupancy_documents(hits).collect())
    ev = _index(event_documents(hits).collect())
    assert occ == {b: EXPECTED[(b, "occupancy")] for b in (0, 1, 3)}
    assert ev == {b: EXPECTED[(b, "event")] for b in (0, 3)}


def test_deduplicated_event_has_each_hit_once(spark):
    ev = _index(event_documents(_hits(spark), dedupe=True).collect())
    assert ev[0] == (
        '{"FPGA":[0,0,1],"TDC_CHANNEL":[7,139,139],"ORBIT_CNT":[10000,10000,10000],'
        '"BX_COUNTER":[102,100,101],"TDC_MEANS":[-1,5,6]}'
    )
