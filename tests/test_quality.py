"""Noisy-channel masking against a direct implementation, and the
approximate summaries against their allowed error."""

from __future__ import annotations

from collections import Counter, defaultdict

from orbitflow.operators.approx import heavy_channels, orbit_multiplicity_quantiles, approx_distinct_orbits
from orbitflow.operators.quality import noisy_channel_mask, occupancy_anomaly_batches
from orbitflow.plans import detector
from orbitflow.plans.tables import batched_hits, detector_hits
from tests.conftest import tables_dir


def _mask_directly(occ_rows, factor=5.0):
    boards = defaultdict(dict)
    for r in occ_rows:
        boards[r["FPGA"]][r["TDC_CHANNEL"]] = r["COUNT"]
    masked = {}
    for fpga, counts in boards.items():
        open_pairs = set(counts)
        rnd = 0
        while len(open_pairs) > 1:
            rnd += 1
            mean = sum(counts[c] for c in open_pairs) / len(open_pairs)
            hit = {c for c in open_pairs if counts[c] > factor * mean}
            if not hit:
                break
            for c in hit:
                masked[(fpga, c)] = (counts[c], rnd)
            open_pairs -= hit
    return masked


def test_noisy_channel_mask(spark):
    occ = detector.occupancy(spark, tables_dir("sf0.01"))
    got = {(r["FPGA"], r["TDC_CHANNEL"]): (r["COUNT"], r["round"]) for r in noisy_channel_mask(occ).collect()}
    assert got == _mask_directly(occ.collect())
    assert got


def test_noisy_channel_mask_made_up_board(spark):
    # Made-up counts: one channel far above the rest, then a second one above the new mean.
    rows = [(0, c, 10) for c in range(1, 41)] + [(0, 41, 10_000), (0, 42, 300), (1, 1, 5)]
    occ = spark.createDataFrame(rows, "FPGA long, TDC_CHANNEL long, COUNT long")
    got = {(r["FPGA"], r["TDC_CHANNEL"]): r["round"] for r in noisy_channel_mask(occ).collect()}
    assert got == {(0, 41): 1, (0, 42): 2}


def test_approximations_within_bounds(spark):
    hits = detector_hits(spark, tables_dir("sf0.01"), keep=("partition", "offset", "timestamp")).persist()
    try:
        rows = hits.select("ORBIT_CNT", "FPGA", "TDC_CHANNEL", "timestamp").collect()
        per_orbit = Counter(r["ORBIT_CNT"] for r in rows)
        ns = sorted(per_orbit.values())
        for r in orbit_multiplicity_quantiles(hits).collect():
            ranks = [i for i, n in enumerate(ns, start=1) if n == r["n_at_p"]]
            assert any(abs(k - r["p"] * len(ns)) <= 0.01 * len(ns) + 1 for k in ranks)
        total = len(rows)
        pairs = Counter((r["FPGA"], r["TDC_CHANNEL"]) for r in rows)
        heavy = {(r["FPGA"], r["TDC_CHANNEL"]): r["count_est"] for r in heavy_channels(hits).collect()}
        assert {p for p, n in pairs.items() if n >= 0.01 * total} <= set(heavy)
        assert all(pairs[p] >= 0.009 * total and abs(pairs[p] - c) <= 0.001 * total for p, c in heavy.items())
        minutes = defaultdict(set)
        for r in rows:
            minutes[r["timestamp"].replace(second=0, microsecond=0)].add(r["ORBIT_CNT"])
        est = approx_distinct_orbits(hits).collect()
        assert len(est) == len(minutes)
        for r in est:
            exact = len(minutes[r["minute_start"]])
            assert abs(r["distinct_orbits"] - exact) <= 0.05 * exact
    finally:
        hits.unpersist()


def test_anomaly_scores_flag_a_made_up_batch(spark):
    hits = batched_hits(spark, tables_dir("sf0.01"))
    # Made-up batch: 5000 hits all on one board and channel, far from the usual pattern.
    odd_batch = spark.createDataFrame(
        [("2030-01-01 00:00:00", 0, i, i % 128, 0, 3, 17, 5, 5, 5) for i in range(5000)],
        "batch_start string, partition int, offset long, word_idx int, HEAD long, FPGA long,"
        " TDC_CHANNEL long, ORBIT_CNT long, BX_COUNTER long, TDC_MEANS long",
    ).selectExpr("cast(batch_start as timestamp) as batch_start", *hits.columns[1:])
    scored = occupancy_anomaly_batches(hits.unionByName(odd_batch))
    flagged = {str(r["batch_start"]) for r in scored.where("flagged").collect()}
    assert "2030-01-01 00:00:00" in flagged
    assert scored.count() == hits.select("batch_start").distinct().count() + 1
