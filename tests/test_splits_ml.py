"""Evaluation splits against brute force, and the MLlib jobs' laws."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from orchard.operators import ml, splits

SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"


def _ratings(n_users=6, seed=3):
    rnd = random.Random(seed)
    rows = []
    for u in range(n_users):
        for _ in range(rnd.randint(1, 30) if u else 120):     # user 0 is a heavy user
            rows.append((u, rnd.randint(1, 15), rnd.randint(1, 5), rnd.choice([None, rnd.randint(0, 50)])))
    rows += rows[:7]                                            # exact repeats
    return rows


def _order_key(r):
    return (r[3] is None, r[3] or 0, r[1], r[2])


def test_per_user_holdout_matches_brute_force(spark):
    rows = _ratings()
    got = collections.Counter(tuple(r) for r in splits.per_user_holdout(spark.createDataFrame(rows, SCHEMA)).collect())
    want = collections.Counter()
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    for u, rs in by_user.items():
        for pos, r in enumerate(sorted(rs, key=_order_key), start=1):
            want[r + (pos <= 10,)] += 1
    assert got == want


def test_per_user_holdout_does_not_depend_on_partitions(spark):
    rows = _ratings() + [(9, i % 40, 1 + i % 5, i // 3) for i in range(120)]   # one heavy user
    df = spark.createDataFrame(rows, SCHEMA)
    results = [collections.Counter(tuple(r) for r in splits.per_user_holdout(df.repartition(n)).collect())
               for n in (1, 3, 64)]
    assert all(r == results[0] for r in results)
    assert sum(n for r, n in results[0].items() if r[0] == 9 and r[-1]) == 10


def test_per_user_holdout_marks_some_of_many_equal_rows(spark):
    rows = [(1, 2, 3, 4)] * 25 + [(1, 1, 1, None)] * 3 + [(1, 1, 3, 1)] * 4 + [(None, 1, 1, 1)] * 12
    df = splits.per_user_holdout(spark.createDataFrame(rows, SCHEMA), start=3, stop=9)
    got = collections.Counter(tuple(r) for r in df.collect())
    assert got == {(1, 2, 3, 4, True): 5, (1, 2, 3, 4, False): 20, (1, 1, 1, None, False): 3, (1, 1, 3, 1, True): 2,
                   (1, 1, 3, 1, False): 2, (None, 1, 1, 1, True): 7, (None, 1, 1, 1, False): 5}


def test_per_user_holdout_cap(spark):
    rows = _ratings()
    df = splits.per_user_holdout(spark.createDataFrame(rows, SCHEMA), max_test=15)
    assert df.count() == len(rows)
    tests = df.filter("is_test").collect()
    assert len(tests) == 15 and {r.user_id for r in tests} == {0, 1}


def test_k_fold_split_blocks(spark):
    rows = _ratings()
    got = splits.k_fold_split(spark.createDataFrame(rows, SCHEMA).repartition(5), k=4).collect()
    n = len(rows)
    ordered = sorted(rows, key=lambda r: (r[3] is None, r[3] or 0, r[0], r[1], r[2]))
    sizes = [n // 4 + (1 if f < n % 4 else 0) for f in range(4)]
    want = collections.Counter()
    pos = 0
    for f, size in enumerate(sizes, start=1):
        for r in ordered[pos:pos + size]:
            want[r + (f,)] += 1
        pos += size
    assert collections.Counter(tuple(r) for r in got) == want


def test_train_test_split_is_keyed_and_balanced(spark):
    df = spark.range(0, 4000).select(F.col("id").alias("point_id"), F.rand(1).alias("x"))
    a = {r.point_id: r.is_test for r in splits.train_test_split(df, "point_id").collect()}
    b = {r.point_id: r.is_test for r in splits.train_test_split(df.filter("point_id % 3 = 0").repartition(7),
                                                                 "point_id").collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(a.values()) / len(a)
    assert abs(share - 0.5) <= 3 / (2 * math.sqrt(len(a)))
    other = {r.point_id: r.is_test for r in splits.train_test_split(df, "point_id", seed=1).collect()}
    assert other != a


def test_elastic_net_matches_closed_form(spark):
    rnd = random.Random(5)
    pts = [(i, 3.0 - 0.8 * x + rnd.gauss(0, 0.3), x) for i, x in enumerate(rnd.uniform(-2, 2) for _ in range(400))]
    df = spark.createDataFrame(pts, "point_id bigint, label double, x double")
    train, test = df.filter("point_id % 2 = 0"), df.filter("point_id % 2 = 1")
    got = {r.point_id: r.prediction for r in ml.elastic_net_predictions(train, test, ["x"]).collect()}
    tr = [(lab, x) for i, lab, x in pts if i % 2 == 0]
    n = len(tr)
    my, mx = sum(y for y, _ in tr) / n, sum(x for _, x in tr) / n
    sy = math.sqrt(sum((y - my) ** 2 for y, _ in tr) / n)
    sx = math.sqrt(sum((x - mx) ** 2 for _, x in tr) / n)
    r = sum((y - my) * (x - mx) for y, x in tr) / (n * sx * sy)
    slope = math.copysign(max(abs(r) - 0.3 * 0.8 / sy, 0), r) / (1 + 0.3 * 0.2 / sy) * sy / sx
    icpt = my - slope * mx
    for i, _, x in pts:
        if i % 2 == 1:
            assert got[i] == pytest.approx(icpt + slope * x, abs=1e-6)


def _planted(spark):
    """Two groups of users who like disjoint item sets, rated consistently."""
    rows = []
    for u in range(40):
        liked = range(0, 10) if u % 2 == 0 else range(10, 20)
        for i in range(20):
            if (u + i) % 3:
                rows.append((u, i, 5 if i in liked else 1, u * 100 + i))
    return spark.createDataFrame(rows, SCHEMA)


def test_als_recommends_planted_preferences(spark):
    ratings = _planted(spark)
    users = spark.createDataFrame([(0,), (1,), (999,)], "user_id bigint")
    titles = spark.createDataFrame([(i, f"T{i}") for i in range(5)], "item_id bigint, title string")
    recs = ml.als_recommendations(ratings, users, titles, k=5, seed=7).collect()
    assert {r.user_id for r in recs} == {0, 1}
    for r in recs:
        assert (r.item_id < 10) == (r.user_id % 2 == 0)
        assert r.rank in range(1, 6) and (r.title is None) == (r.item_id >= 5)
    again = ml.als_recommendations(ratings, users, titles, k=5, seed=7).collect()
    assert [tuple(r) for r in recs] == [tuple(r) for r in again]
    model = ml.train_als(ratings, seed=7)
    assert ml.als_training_rmse(model, ratings).first().rmse <= 1.0


def test_als_holdout_scores_only_known_pairs(spark):
    ratings = _planted(spark)
    extra = spark.createDataFrame([(500, 3, 4, 1), (2, 777, 4, -1)], SCHEMA)   # cold user, cold item
    row = ml.als_holdout_rmse(ratings.unionByName(extra), seed=7).first()
    split = splits.per_user_holdout(ratings.unionByName(extra))
    train = split.filter("NOT is_test")
    test = split.filter("is_test")
    known = (test.join(train.select("user_id").distinct(), "user_id")
             .join(train.select("item_id").distinct(), "item_id").count())
    assert row.n_scored == known and math.isfinite(row.rmse) and row.rmse >= 0
    assert tuple(ml.als_holdout_rmse(ratings.unionByName(extra), seed=7).first()) == tuple(row)


def test_recommenders_take_ids_beyond_32_bits(spark):
    far = 1 << 40
    ratings = _planted(spark).withColumns({"user_id": F.col("user_id") + far, "item_id": F.col("item_id") + far})
    titles = spark.createDataFrame([(far, "T")], "item_id bigint, title string")
    recs = ml.als_recommendations(ratings, spark.createDataFrame([(far,), (far + 1,)], "user_id bigint"), titles, k=5, seed=7).collect()
    assert len(recs) == 10 and all((r.item_id - far < 10) == (r.user_id == far) for r in recs)
    assert ml.als_holdout_rmse(ratings, seed=7).first() == ml.als_holdout_rmse(_planted(spark), seed=7).first()


def test_registered_recommendations_obey_their_laws_on_the_tables(spark, data_root):
    import os

    from orchard.operators.ratings import latest_ratings
    from orchard.plans import ml as jobs

    path = os.path.join(data_root, "sf0.01")
    rows = jobs.als_recommendations(spark, path).collect()
    table = spark.read.parquet(os.path.join(path, "ratings.parquet"))
    items = {r.item_id for r in table.select("item_id").distinct().collect()}
    users = {r.user_id for r in table.select("user_id").distinct().collect()}
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r.user_id].append(r)
    assert set(by_user) == set(jobs.REQUESTED_USERS) & users
    for recs in by_user.values():
        assert [r.rank for r in recs] == list(range(1, min(10, len(items)) + 1))
        assert len({r.item_id for r in recs}) == len(recs) and {r.item_id for r in recs} <= items
        assert [r.score for r in recs] == sorted((r.score for r in recs), reverse=True)
    assert jobs.als_recommendations(spark, path).collect() == rows
    model = ml.train_als(latest_ratings(table), seed=jobs.SEED)
    assert ml.als_training_rmse(model, latest_ratings(table)).first().rmse <= 1.0
