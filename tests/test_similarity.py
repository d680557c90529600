"""Item cosine similarity against a brute-force computation."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from orchard.operators import similarity
from orchard.plans import similarity as jobs
from tests.sqlcheck import rows

RATINGS = [
    (1, 1, 5, 10), (1, 2, 4, 10), (1, 3, 1, 10),
    (2, 1, 3, 10), (2, 2, 3, 10), (2, 2, 1, 5),           # older re-rating of item 2 is ignored
    (3, 1, 4, None), (3, 3, 5, 1), (3, 4, 2, 1),
    (4, 2, 1, 1), (4, 4, 1, 1), (4, 4, 1, 1),              # exact repeat
    (5, 5, 0, 1), (5, 1, 0, 1),                            # zero norm pair
]


def _brute(rows):
    latest = {}
    for u, i, r, ts in rows:
        k = (-1 if ts is None else ts, r)
        if (u, i) not in latest or k > latest[(u, i)][0]:
            latest[(u, i)] = (k, r)
    by_user = collections.defaultdict(dict)
    for (u, i), (_, r) in latest.items():
        by_user[u][i] = r
    sums = collections.defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for a in items:
            for b in items:
                if a < b:
                    s = sums[(a, b)]
                    x, y = items[a], items[b]
                    s[0] += x * y; s[1] += x * x; s[2] += y * y; s[3] += 1
    out = {}
    for key, (xy, xx, yy, n) in sums.items():
        d = math.sqrt(xx) * math.sqrt(yy)
        out[key] = (xy / d if d else None, n)
    return out


def test_pair_table_matches_brute_force(spark):
    df = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating int, ts bigint")
    got = {(r.item1, r.item2): (r.score, r.num_pairs) for r in similarity.item_cosine_similarity(df).collect()}
    want = _brute(RATINGS)
    assert got.keys() == want.keys()
    for k, (score, n) in want.items():
        assert got[k][1] == n
        assert (score is None and got[k][0] is None) or abs(got[k][0] - score) < 1e-12


def test_single_item_lookup_equals_table_rows(spark):
    df = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating int, ts bigint")
    want = {(b if a == 1 else a): v for (a, b), v in _brute(RATINGS).items() if 1 in (a, b)}
    got = {r.other_id: (r.score, r.num_pairs) for r in similarity.item_matches(df, 1).collect()}
    assert got.keys() == want.keys()
    titles = spark.createDataFrame([(2, "Two")], "item_id bigint, title string")
    best = [tuple(r) for r in similarity.similar_items(df, titles, 1, score_above=0.5, pairs_above=1).collect()]
    assert [(i, t, n) for i, t, _, n in best] == [(2, "Two", 2), (3, None, 2)]
    assert similarity.similar_items(df, titles, 1).count() == 0


def test_saved_table_is_ordered_by_pair(spark, scratch):
    df = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating int, ts bigint")
    path = f"{scratch}/sims"
    similarity.save_similarities(similarity.item_cosine_similarity(df), path)
    pairs = [(r.item1, r.item2) for r in spark.read.parquet(path).collect()]
    assert pairs == sorted(pairs) and len(pairs) == len(_brute(RATINGS))


def test_partitions_follow_the_pairs_and_not_the_ratings(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    frame = lambda rows: spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int")
    assert similarity.pair_partitions(frame([(1, item, 3) for item in range(40)])) == 9  # 780 pairs and 40 ratings
    assert similarity.pair_partitions(frame([(user, user, 3) for user in range(820)])) == 9  # no pair, but 820 ratings to join
    assert similarity.pair_partitions(frame([(user, item, 3) for user in range(90) for item in range(10)])) == 1  # 45 pairs at most
    assert similarity.pair_partitions(frame([(None, item, 3) for item in range(40)])) == 0  # null users share no item
    assert similarity.pair_partitions(frame([])) <= 1


def test_pair_table_is_written_by_tasks_of_few_pairs_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    ratings = spark.createDataFrame([(user, item, 1 + (user + item) % 5, day) for user in range(20) for item in range(user, user + 16) for day in (0, item)],
                                    "user_id bigint, item_id bigint, rating int, ts bigint")
    ratings.write.parquet(f"{scratch}/ratings.parquet")
    table = jobs.item_similarity_table(spark, scratch)
    files = {}
    for row in table.select("item1", "item2", "_metadata.file_name").collect():
        files.setdefault(row.file_name, []).append((row.item1, row.item2))
    assert max(map(len, files.values())) <= 100
    in_order = [pair for name in sorted(files) for pair in files[name]]
    assert in_order == sorted(in_order)
    assert rows(table) == rows(similarity.item_cosine_similarity(ratings))


def test_pairs_of_one_user_are_dealt_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    ratings = [(0, item, 1 + item % 5) for item in range(60)] + [(1, 3, 2), (1, 5, 4), (None, 3, 1), (None, 5, 1), (2, None, 1), (2, 5, 1)]
    one = spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating int")
    with similarity.room_for_pairs(one):
        pairs = similarity.co_rated_pairs(one).withColumn("task", F.spark_partition_id()).collect()
    assert max(collections.Counter(row.task for row in pairs).values()) < 600  # of 1770 pairs of user 0
    want = [(0, a, b, 1 + a % 5, 1 + b % 5) for b in range(60) for a in range(b)] + [(1, 3, 5, 2, 4)]
    assert sorted((r.user_id, r.item1, r.item2, r.rating1, r.rating2) for r in pairs) == sorted(want)


SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_hot_user_is_split_and_scores_stay_exact(spark):
    # User 0 holds a third of the rows (300 of 900); thresholds are lowered so this small input counts as skewed.
    rows = [(0, i, 1 + i % 5, i) for i in range(300)]
    rows += [(u, (u * 7 + j) % 300, 1 + (u + j) % 5, j) for u in range(1, 101) for j in range(6)]
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        sims = similarity.item_cosine_similarity(
            spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, ts bigint"))
        got = {(r.item1, r.item2): (round(r.score, 12), r.num_pairs) for r in sims.collect()}
        plan = sims._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    by_user = {}
    for user, item, rating, _ in rows:
        by_user.setdefault(user, {})[item] = rating
    sums = {}
    for items in by_user.values():
        for a in items:
            for b in items:
                if a < b:
                    s = sums.setdefault((a, b), [0, 0, 0, 0])
                    x, y = items[a], items[b]
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    want = {k: (round(sxy / (math.sqrt(sxx) * math.sqrt(syy)), 12), n) for k, (sxy, sxx, syy, n) in sums.items()}
    assert got == want
