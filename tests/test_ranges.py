"""Offset ranges, nearest neighbours in time and start positions against brute force."""

import json
import random

import pytest

from kestrel.operators import offset_ranges
from kestrel.operators.nearest import nearest_gap
from kestrel.sources.tables import MESSAGE_SCHEMA

from conftest import rows


def _log(spark, keys):
    return spark.createDataFrame([(t, p, o, None, None, "v") for t, p, o in keys], MESSAGE_SCHEMA)


@pytest.mark.parametrize("block", [4, 65_536])
def test_ranges_hold_exactly_the_offsets_read(spark, monkeypatch, block):
    monkeypatch.setattr(offset_ranges, "BLOCK", block)
    rng = random.Random(block)
    keys = [(t, p, o) for t in "ab" for p in range(2) for o in range(60) if rng.random() < 0.7]
    first = [k for k in keys if rng.random() < 0.5]
    taken = offset_ranges.merge_ranges(offset_ranges.ranges_of(_log(spark, first + first[:9])))
    found = rows(taken)
    assert {(t, p, o) for t, p, a, b in found for o in range(a, b)} == set(first)
    assert all(x[:2] != y[:2] or x[3] < y[2] for x, y in zip(sorted(found), sorted(found)[1:]))
    left = offset_ranges.unread(_log(spark, keys + keys[::3]), taken).select("topic", "kafka_partition", "kafka_offset")
    assert rows(left) == sorted(set(keys) - set(first), key=repr)
    assert offset_ranges.unread(_log(spark, keys), taken.limit(0)).count() == len(keys)


def test_nearest_gap_crosses_slots(spark):
    rng = random.Random(1)
    others = [(rng.choice("abc"), rng.randrange(100)) for _ in range(25)] + [(None, 5)]
    points = [(rng.choice(["a", "b", "c", "d", None]), rng.randrange(100), i) for i in range(80)]
    got = nearest_gap(spark.createDataFrame(points, "k string, at long, i int"), spark.createDataFrame(others, "k string, at long"), "k", "at", slot=7)
    want = [(k, at, i, min((abs(at - b) for j, b in others if j == k and k), default=None)) for k, at, i in points]
    assert rows(got) == sorted(want, key=repr)
