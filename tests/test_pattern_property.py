"""The pattern operators against a brute-force enumeration of every match.

Short random sequences over a few devices, with copies, nulls, NaN and the
band's edge values; order buckets are made tiny so that a device's records
spread over many buckets and match blocks, as a busy device's do at scale.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.operators import patterns
from fleetflow.operators.patterns import (enumerate_matches, expand_first_events, expected_matches, match_counts,
                                          pairs_with_new)
from fleetflow.operators.ranking import value_bucket
from fleetflow.operators.readings import band_condition

SPEEDS = st.sampled_from([0.0, 30.0, 59.9, 60.0, 90.0, 120.0, 120.1, 150.0, float("nan"), None])
DEVICES = st.sampled_from(["A", "B", "C", None])
RECORDS = st.lists(st.tuples(DEVICES, SPEEDS, st.booleans()), min_size=0, max_size=25)


def brute_force(records):
    """All runs qi..qj of each device's qualifying records, in seq order."""
    per_device = {}
    for seq, imei, speed in records:
        if imei is not None and speed is not None and speed == speed and (speed < 60 or speed > 120):
            per_device.setdefault(imei, {})[seq] = speed
    matches = []
    for imei, by_seq in per_device.items():
        q = sorted(by_seq)
        for i in range(len(q)):
            for j in range(i, len(q)):
                matches.append((imei, q[i], q[j], j - i + 1))
    return sorted(matches)


def with_copies(draw):
    rows, seq = [], 0
    for imei, speed, copy in draw:
        seq += 1
        rows.append((seq, imei, speed))
        if copy:
            rows.append((seq, imei, speed))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(RECORDS, st.sampled_from([1, 2, 3, 1 << 20]), st.sampled_from([1, 2, 5, 512]))
def test_matches_equal_brute_force(spark, records, width, block):
    rows = with_copies(records)
    df = spark.createDataFrame(rows, "seq long, imei string, speed double")
    got = enumerate_matches(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", width),
                            id_col="seq", carry=["speed"], block_size=block)
    assert sorted((x.imei, x.first_seq, x.last_seq, x.length) for x in got.collect()) == brute_force(rows)

    counted = match_counts(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", width))
    starts = {}
    for imei, first, _, _ in brute_force(rows):
        starts[(imei, first)] = starts.get((imei, first), 0) + 1
    assert {(x.imei, x.seq): x.n_matches for x in counted.collect()} == starts


def test_expansion_in_blocks_and_tasks(spark, monkeypatch):
    """More tasks than cores, and a reading whose matches fill several blocks."""
    monkeypatch.setattr(patterns, "MATCHES_PER_TASK", 100)
    df = spark.createDataFrame([(seq, "A" if seq % 3 else "B", 130.0 + seq) for seq in range(90)], "seq long, imei string, speed double")
    matches = expected_matches(df, ["imei"], band_condition("speed"))
    assert matches == 60 * 61 / 2 + 30 * 31 / 2
    counted = match_counts(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", 20))
    got = expand_first_events(counted, ["imei", "seq"], matches=matches, block_size=7)
    assert got.rdd.getNumPartitions() == 23
    assert {(r["imei"], r["seq"]): r["count"] for r in got.groupBy("imei", "seq").count().collect()} == \
        {(r["imei"], r["seq"]): r["n_matches"] for r in counted.collect()}


def test_few_rows_are_shuffled_for_many_matches(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(patterns, "spread", lambda df, *_: dealt.append(df.count()) or df)
    counted = spark.createDataFrame([("A", 100_000), ("B", 3), ("C", 16_385)], "imei string, n_matches long")
    got = expand_first_events(counted, ["imei"]).groupBy("imei").count()
    assert dict(map(tuple, got.collect())) == {"A": 100_000, "B": 3, "C": 16_385}
    assert dealt[0] <= 12


def test_pairs_of_blocks_cross_the_network_once(spark):
    """Nothing is dealt anew once two blocks have met: a pair of them is far larger than its two names."""
    df = spark.createDataFrame([(seq, "A", 130.0) for seq in range(90)], "seq long, imei string, speed double")
    got = enumerate_matches(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", 20), "seq", ["speed"], block_size=7)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("RepartitionByExpression")
    assert got.count() == 90 * 91 / 2


def test_pairs_with_new_records_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "MATCHES_PER_TASK", 100)
    rows = [(seq, "A" if seq % 9 else "B", float(seq), seq % 4 == 1) for seq in range(80)] + [(99, "C", 1.0, False)]
    df = spark.createDataFrame(rows, "seq long, imei string, speed double, is_new boolean")
    got = pairs_with_new(df, "imei", "seq", "speed", "is_new", block_size=5)
    expected = sorted((d, i, j, float(i)) for i, d, _, new in rows for j, e, _, also in rows if d == e and i <= j and (new or also))
    assert sorted(map(tuple, got.collect())) == expected
    tasks = [r["count"] for r in got.where("imei = 'A'").groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) < sum(tasks) / 4
