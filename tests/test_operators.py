"""Skew-safe numbering and exact quantiles against brute force on small built tables."""

import datetime as dt
import math
import random

import pytest
from paylens.operators.quantiles import exact_quantiles


def rows_with_hot_key(seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 14)
    rows = []
    # One hot key with many rows, ties and a few unknown times; small keys; a null key.
    for i in range(400):
        t = None if i % 97 == 0 else base + dt.timedelta(seconds=rnd.randint(0, 300))
        rows.append(("hot", t, float(rnd.randint(0, 50))))
    for k in range(30):
        for i in range(rnd.randint(1, 5)):
            rows.append((f"k{k}", base + dt.timedelta(minutes=rnd.randint(0, 3)), float(rnd.randint(0, 9))))
    rows.append((None, base, 1.0))
    rows.append((None, None, None))
    return rows


SCHEMA = "key string, t timestamp_ntz, v double"


def brute_quantile(values, q):
    vals = sorted(values)
    return vals[max(1, math.ceil(q * len(vals) - 1e-9)) - 1]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rows = rows_with_hot_key()
    df = spark.createDataFrame(rows, SCHEMA)
    qs = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p95": 0.95, "p100": 1.0}
    out = {r.key: r for r in exact_quantiles(df, ["key"], "v", qs, partitions=partitions).collect()}
    expected = {}
    for k, _, v in rows:
        if v is not None:
            expected.setdefault(k, []).append(v)
    assert set(out) == set(expected)
    for k, vals in expected.items():
        assert out[k].n == len(vals)
        for name, q in qs.items():
            assert out[k][name] == brute_quantile(vals, q), (k, name)


def test_exact_quantiles_of_counted_values_equal_those_of_single_rows(spark):
    """Values with many copies span slices of several groups and lie next to rare ones."""
    counted = [(key, float(v), 1 + (v * 7 + len(key or "")) % 50) for key in ("a", "bb", None) for v in range(-20, 60)]
    counted += [("hot", 1.0, 100_000), ("hot", 2.0, 1), ("one", 5.0, 1), ("none", None, 3)]
    df = spark.createDataFrame(counted, "key string, v double, copies long")
    qs = {"low": 0.0, "p10": 0.1, "mid": 0.5, "p90": 0.9, "high": 1.0}
    out = {r.key: r for r in exact_quantiles(df, ["key"], "v", qs, weight="copies", partitions=7).collect()}
    assert set(out) == {"a", "bb", None, "hot", "one"}
    for key, row in out.items():
        values = [v for k, v, n in counted if k == key for _ in range(n)]
        assert (row["n"], row["sum"]) == (len(values), sum(values))
        assert {name: row[name] for name in qs} == {name: brute_quantile(values, q) for name, q in qs.items()}


def test_exact_quantiles_two_group_columns_with_nulls(spark):
    rows = [(a, b, float(v)) for a in (True, False, None) for b in (True, None) for v in range(7)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, v double")
    out = exact_quantiles(df, ["a", "b"], "v", {"m": 0.5}).collect()
    assert len(out) == 6
    assert {r.m for r in out} == {3.0}


def test_exact_quantiles_without_broadcast(spark):
    df = spark.createDataFrame(rows_with_hot_key(), SCHEMA)
    found = []
    for size in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        found.append({r.key: tuple(r) for r in exact_quantiles(df, ["key"], "v", {"m": 0.5}).collect()})
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1]
