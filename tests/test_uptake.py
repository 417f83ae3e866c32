"""When consumer groups take up records, compared with a search through all commits."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from marketfeed.operators.uptake import taken_up

START = dt.datetime(2025, 1, 1)


def first_above(record_time, offset, commits):
    """The earliest of the commits (time, offset) that takes the record up."""
    return min((at for at, committed in commits if at >= record_time and committed > offset), default=None)


def test_groups_that_are_set_back(spark):
    rng = random.Random(5)
    commits, records, want = [], [], Counter()
    for partition in range(3):
        log, at = [], 0
        for _ in range(60):
            at = max(0, at + rng.choice([0, 3, 8, 15, -40]))
            log.append((START + dt.timedelta(seconds=rng.randrange(500)), at))
        log.sort(key=lambda c: c[0])
        commits += [("g", "t", partition, *c) for c in log + log[:3]]
        for _ in range(300):
            time, offset = START + dt.timedelta(seconds=rng.randrange(520)), rng.randrange(120)
            records.append(("g", "t", partition, offset, time))
            want["g", "t", partition, offset, time, first_above(time, offset, log)] += 1
    records.append(("g", "t", 9, 0, START))
    want["g", "t", 9, 0, START, None] += 1
    key = "consumer_group string, topic string, partition int"
    got = taken_up(spark.createDataFrame(records, f"{key}, offset long, timestamp timestamp"),
                   spark.createDataFrame([(g, t, p, o, at) for g, t, p, at, o in commits], f"{key}, committed_offset long, committed_at timestamp"))
    assert Counter(map(tuple, got.collect())) == want
