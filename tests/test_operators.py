"""Table operators, quantiles, sketches, graphs and least squares against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
import math

import numpy as np
from pyspark.sql import functions as F

from lakebatch.operators.graph import connected_components, damped_rank
from lakebatch.operators.quantiles import exact_quantiles
from lakebatch.operators.regression import ols
from lakebatch.operators.tables import (
    count_by,
    null_safe_join,
    sum_by,
    table_diff,
    top_k,
)


def test_null_safe_join_multiplies_nulls(spark):
    left = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (None,), (None,), (None,)], "j int")
    assert null_safe_join(left, right, "k", "j").count() == 8


def test_null_safe_join_is_a_hash_join(spark):
    left = spark.range(100).withColumn("k", F.col("id").cast("int"))
    right = spark.range(10).withColumn("j", F.col("id").cast("int"))
    plan = null_safe_join(left, right, "k", "j")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_sum_by_skips_nulls(spark):
    df = spark.createDataFrame([("a", 20), ("a", 5), ("a", None), ("b", None)], "g string, x int")
    got = {r.g: r.total for r in sum_by(df, ["g"], "x").collect()}
    assert got == {"a": 25, "b": None}


def test_count_by_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "g string")
    assert {r.g: r["count"] for r in count_by(df, "g").collect()} == {"a": 1, None: 2}


def test_table_diff_is_except_distinct(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    assert sorted(tuple(r) for r in table_diff(a, b).collect()) == [("left_only", 2), ("right_only", 3)]


def test_top_k_ties_and_ranks(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 2)], "w string, n int")
    got = [tuple(r) for r in top_k(df, 3, [F.col("n").desc(), F.col("w")]).collect()]
    assert got == [("a", 3, 1), ("b", 3, 2), ("d", 2, 3)]


def nearest_rank(values, p):
    s = sorted(values)
    k = math.ceil(Fraction(p) * len(s))
    return s[max(k, 1) - 1]


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(1, 50)) for _ in range(2000)]
    rows += [("hot", 7)] * 700  # one group holding a third of the rows
    df = spark.createDataFrame(rows, "g string, v int")
    probs = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in exact_quantiles(df, ["g"], "v", probs, "n").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    want = {g: (len(vs), nearest_rank(vs, "0.5"), nearest_rank(vs, "0.9"), nearest_rank(vs, "0.99"))
            for g, vs in groups.items()}
    assert got == want


def test_components_match_bfs(spark):
    rnd = random.Random(9)
    nodes = list(range(1, 60))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    chain = [(i, i + 1) for i in range(100, 130)]  # a long path
    edges += chain
    allnodes = set(nodes) | {x for e in chain for x in e}
    ndf = spark.createDataFrame([(n,) for n in sorted(allnodes)], "id int")
    edf = spark.createDataFrame(edges, "src int, dst int")
    got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    want = {}
    for n in allnodes:
        seen, stack = {n}, [n]
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        want[n] = min(seen)
    assert got == want


def test_damped_rank_matches_power_iteration(spark):
    rnd = random.Random(11)
    nodes = list(range(12))
    w = Counter()
    for _ in range(60):
        a, b = rnd.choice(nodes), rnd.choice(nodes[:8])
        if a != b:
            w[(a, b)] += 1
    ndf = spark.createDataFrame([(n,) for n in nodes], "id int")
    edf = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src int, dst int, w long")
    got = {r.id: r.score for r in damped_rank(ndf, edf).collect()}
    n = len(nodes)
    out = Counter()
    for (a, _), c in w.items():
        out[a] += c
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * sum(r[a] for a in nodes if out[a] == 0) / n
        for (a, b), c in w.items():
            new[b] += 0.85 * r[a] * c / out[a]
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in nodes:
        assert abs(got[i] - r[i]) <= 1e-4 * r[i]


def test_ols_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 3.0]) + rnd.normal(scale=0.1, size=200)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows.append((None, 1.0, 1.0, 5.0))  # incomplete rows are left out
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = dict(ols(df, "y", ["a", "b", "c"]))
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)
    assert np.allclose([got["intercept"], got["a"], got["b"], got["c"]], want, atol=1e-8)


def test_preview_shows_at_most_twenty_rows(spark):
    from lakebatch.operators.tables import preview

    assert preview(spark.range(50)).count() == 20
    assert preview(spark.range(5)).count() == 5
