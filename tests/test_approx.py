"""Estimates against exact answers: relative error, rank error and heavy-hitter bounds."""

import random

import pytest
from pyspark.sql import functions as F

from tenantlens.operators import approx, usage
from tenantlens.operators.inventory import ASSIGNED
from tenantlens.plans.common import Exports


@pytest.fixture(scope="module")
def inventory(spark, odd_dir):
    return Exports(spark, odd_dir).inventory(marked=True).cache()


def test_distinct_within_five_percent(inventory):
    est = {r.connection_type: r.n_principals_est
           for r in approx.approx_distinct_principals_by_connection_type(inventory).collect()}
    exact = {r.connection_type: r.n for r in inventory.groupBy("connection_type")
             .agg(F.count_distinct("principal_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_quantile_rank_error(inventory):
    counts = usage.principal_access_counts(inventory)
    values = sorted(r.n_connections for r in counts.collect())
    n = len(values)
    for r in approx.approx_quantiles(counts, "n_connections").collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, r
        assert min(abs(rank - r.q * n) for rank in ranks) <= 0.01 * n, (r.q, r.value)


def check_heavy(est_rows, exact, total):
    est = {r.principal_id: r.n_rows_est for r in est_rows}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in est, pid
    for pid, n_est in est.items():
        assert exact[pid] >= 0.009 * total, pid
        assert abs(n_est - exact[pid]) <= 0.001 * total, (pid, n_est, exact[pid])


def test_heavy_principals_on_inventory(inventory):
    rows = inventory.where(F.col(ASSIGNED) & F.col("principal_id").isNotNull())
    exact = {r.principal_id: r.n for r in rows.groupBy("principal_id").agg(F.count("*").alias("n")).collect()}
    check_heavy(approx.approx_heavy_principals(inventory).collect(), exact, sum(exact.values()))


def test_heavy_principals_with_small_summaries(spark):
    # Made-up skewed ids: one key holds a third of all rows, a few hold a few percent,
    # and a long tail forces the summaries to evict keys.
    rng = random.Random(3)
    ids = ["hot"] * 20000 + [f"warm{i}" for i in range(5) for _ in range(1500)]
    ids += [f"tail{rng.randrange(30000)}" for _ in range(32500)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(i, True) for i in ids], f"principal_id string, {ASSIGNED} boolean").repartition(6)
    exact = {}
    for i in ids:
        exact[i] = exact.get(i, 0) + 1
    got = approx.approx_heavy_principals(df, tracked=4000).collect()
    check_heavy(got, exact, len(ids))
    assert {r.principal_id for r in got} >= {"hot", *[f"warm{i}" for i in range(5)]}
