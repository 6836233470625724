"""Clock drift and silent channels on small tables the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np

from orbitflow.functions.layout import HIT_LAYOUT
from orbitflow.operators.health import channel_dropouts, link_clock_drift
from orbitflow.plans import detector

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def message(orbits):
    """A made-up message: one word per orbit, the rest padding."""
    shift = next(f.shift for f in HIT_LAYOUT if f.name == "ORBIT_CNT")
    words = [(orbit << shift) | 1 for orbit in orbits]
    return np.array(words + [0] * (128 - len(words)), "<u8").tobytes()


def test_drift_of_large_orbits_is_right_to_one_orbit(spark):
    rng = np.random.default_rng(1)
    base, points = 2**32 - 50_000_000, []
    for k in range(500):
        orbit = base + int(11_245.5 * k) + int(rng.integers(-40, 40))
        points.append((k, orbit))
    rows = [(START + dt.timedelta(seconds=k), b"a", message([orbit + 9, orbit, orbit - 3, orbit + 2][: 2 + 2 * (k % 2)])) for k, orbit in points]
    # Lower medians: of two words the lesser, of four the second.
    orbits = np.array([orbit for k, orbit in points], float)
    seconds = np.array([k for k, _ in points], float)
    rows += [(START, b"b", message([5])), (START, b"b", message([7])), (START, None, message([7])), (START, b"c", message([])), (START, b"c", None)]
    found = {r.link: r for r in link_clock_drift(spark.createDataFrame(rows, "timestamp timestamp, key binary, value binary")).collect()}
    assert set(found) == {"a", "b"}
    assert tuple(found["b"])[1:] == (2, None, None, None)
    slope = np.polyfit(seconds, orbits - base, 1)
    off = np.abs(orbits - base - np.polyval(slope, seconds)).max()
    assert found["a"].messages == 500
    assert abs(found["a"].orbits_per_second - slope[0]) < 1e-6
    assert abs(found["a"].first_orbit - base - slope[1]) < 0.01
    assert abs(found["a"].max_deviation - off) < 0.01


def test_silences_at_both_ends_and_ties(spark):
    minute = lambda k: START + dt.timedelta(minutes=k)
    live = [0, 1, 2, 5, 6, 7, 8]  # the board is silent in minutes 3 and 4
    rows = [(minute(k), 1, 1) for k in live]
    rows += [(minute(5), 1, 2)] * 3 + [(minute(0), 1, 3), (minute(8), 1, 3)] + [(minute(2), 1, 4), (minute(7), 1, 4)]
    found = {r.TDC_CHANNEL: tuple(r)[2:] for r in channel_dropouts(spark.createDataFrame(rows, "minute timestamp, FPGA long, TDC_CHANNEL long")).collect()}
    naive = lambda k: minute(k).replace(tzinfo=None)
    local = {c: (h, m, s and s.replace(tzinfo=None), b) for c, (h, m, s, b) in found.items()}
    assert local == {
        1: (7, 0, None, 0),
        2: (3, 3, naive(0), 5),  # before its first hit and after its last: the earlier counts
        3: (2, 5, naive(1), 10),
        4: (2, 2, naive(0), 3),
    }


def test_silences_take_one_look_at_the_messages(spark, scratch):
    schema = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
    rows = [("dtr.raw.v1", 0, k, START, 0, b"a", message([k + 1, k + 2])) for k in range(3)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/daq_messages.parquet")
    found = detector.channel_dropouts(spark, scratch)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Scan parquet") == 1
