"""Jobs that keep tables between runs: item similarities, the word index, telemetry and message streams.

All ratings, documents, messages and telemetry lines here are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

from orchard.__main__ import main
from orchard.operators import similarity
from orchard.operators.similarity import item_cosine_similarity
from orchard.operators.similarity_updates import saved_similarities, start_similarities, update_similarities
from orchard.operators.text_search import search_index, write_index
from orchard.streaming.leaders import follow_summaries, leaders
from tests.sqlcheck import rows

RATINGS = "user_id long, item_id long, rating int, ts long"


def test_updates_in_any_order_equal_a_full_computation(spark, scratch):
    rng = random.Random(8)
    made = [(rng.randrange(1, 12), rng.randrange(9), rng.randrange(6), rng.choice([None, *range(9)])) for _ in range(260)]
    made += [(1, i, 3, 4) for i in range(9)]
    batches = [made[:150], made[150:], made[:40], []]
    frame = lambda part: spark.createDataFrame(part, RATINGS)
    start_similarities(frame(batches[0]), scratch + "/saved")
    seen = list(batches[0])
    for batch in batches[1:]:
        before = {(r.item1, r.item2): r for r in saved_similarities(spark, scratch + "/saved").collect()}
        report = update_similarities(frame(batch), scratch + "/saved").collect()
        seen += batch
        table = saved_similarities(spark, scratch + "/saved")
        assert rows(table) == rows(item_cosine_similarity(frame(seen)))
        after, told = {(r.item1, r.item2): r for r in table.collect()}, {(r.item1, r.item2): r for r in report}
        assert len(told) == len(report) and (told or not set(batch) - set(seen[:-len(batch) or None]))
        assert all(after[p] == before.get(p) for p in set(after) - set(told))
        for pair, r in told.items():
            old = before.get(pair)
            assert (r.old_score, r.old_num_pairs) == ((old.score, old.num_pairs) if old else (None, 0))
            assert (r.score, r.num_pairs) == (after[pair].score, after[pair].num_pairs) and r.num_pairs >= r.old_num_pairs



def test_saving_and_updating_deal_the_pairs_over_enough_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    made = [(user, item, 1 + (user + item) % 5, item) for user in range(20) for item in range(user, user + 16)]
    frame = lambda part: spark.createDataFrame(part, RATINGS)
    sizes = lambda version: [r["count"] for r in spark.read.parquet(f"{scratch}/saved/pairs/version={version}").groupBy("_metadata.file_path").count().collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    start_similarities(frame(made[:200]), scratch + "/saved")
    update_similarities(frame(made[200:]), scratch + "/saved")
    assert max(sizes(0)) <= 100 and max(sizes(1)) <= 100
    assert rows(saved_similarities(spark, scratch + "/saved")) == rows(item_cosine_similarity(frame(made)))
    assert before == (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"))

def test_report_is_read_from_the_saved_table_without_a_join(spark, scratch):
    frame = lambda part: spark.createDataFrame(part, RATINGS)
    start_similarities(frame([(1, 1, 3, 1), (1, 2, 4, 1), (2, 3, 5, 1), (2, 4, 5, 1)]), scratch + "/saved")
    report = update_similarities(frame([(1, 2, 5, 2), (1, 3, 1, 2)]), scratch + "/saved")
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
    assert {(r.item1, r.item2, r.old_num_pairs, r.num_pairs) for r in report.collect()} == {(1, 2, 1, 1), (1, 3, 0, 1), (2, 3, 0, 1)}


def test_search_equals_a_plain_ranking(spark, scratch):
    rng = random.Random(9)
    words = "join Spark spark_sql hive kafka é slow tune the".split()
    docs = [(i // 2, rng.choice([None, "", " ".join(rng.choices(words, k=3))]), " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)]
    docs += docs[:20]
    write_index(spark.createDataFrame(docs, "id long, title string, body string").repartition(3), scratch + "/index")
    searches = ["Spark join", "join, JOIN kafka!", "nowhere", "é", "tune slow"]
    found = search_index(spark, scratch + "/index", searches, k=7).collect()
    split = lambda text: [w.lower() for w in re.split("[^A-Za-z0-9_]+", text) if w]
    once = sorted(set(docs), key=lambda d: (d[0], d[1] is not None, d[1] or "", d[2]))
    texts = [split(" ".join(filter(None, d[1:]))) for d in once]
    mean, expected = sum(map(len, texts)) / len(texts), []
    for search in searches:
        scored = []
        for place, (doc, text) in enumerate(zip(once, texts)):
            score = 0.0
            for word in set(split(search)) & set(text):
                df, tf = sum(word in t for t in texts), text.count(word)
                score += math.log(1 + (len(texts) - df + .5) / (df + .5)) * tf * 2.2 / (tf + .3 + .9 * len(text) / mean)
            if set(split(search)) & set(text):
                scored.append((-round(score, 6), place, doc))
        expected += [(search, i + 1, d[0], d[1], -s) for i, (s, _, d) in enumerate(sorted(scored)[:7])]
    assert sorted((r.search, r["rank"], r.id, r.title, round(r.score, 5)) for r in found) == sorted((*e[:4], round(e[4], 5)) for e in expected)


def line(event, ts, device, **attributes):
    payload = "".join(f'<nv n="{k}" v="{v}"/>' for k, v in attributes.items())
    return f"s^r^{event}^2023-03-{ts}^<d>{payload}</d>^{device}^"


FIRST = [line(100, "01T10:00:00.000", "A", ChannelNumber=5, Duration=60), line(100, "01T11:59:59.999", "A", ChannelNumber=6, Duration=1),
         line(100, "01T14:00:00.000", "A", ChannelNumber=5, Duration=7), line(102, "01T12:00:00.000", "A", Price="1.005"),
         line(113, "01T16:00:00.001", "A", Price="x"), line(100, "31T25:00:00.000", "A"), line(100, "01T10:00:00.000", ""), "s^r^100^cut"]
LATER = [FIRST[0], line(100, "01T13:00:00.000", "A", Duration=5), line(100, "02T23:30:00.000", "B", ChannelNumber=9), line(100, "03T00:30:00.000", "B"),
         line(113, "03T02:30:00.000", "B", Price="2"), line(102, "02T01:00:00.000", "C", Price="4"), line(100, "09T00:00:00.000", "C")]


def write(spark, folder, name, lines):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(f"{folder}/{name}")


def test_leaders_stay_within_their_error_however_often_summaries_grow(spark, scratch):
    rng = random.Random(6)
    size, ranges = 40, [("2023-03-01 00:00:00", "2023-03-01 03:00:00"), ("2023-03-01 01:00:00", "2023-03-01 02:00:00"), ("2024-01-01 00:00:00", "2024-01-02 00:00:00")]
    seen = []
    for batch in range(4):
        rows_ = [(i, dt.datetime(2023, 3, 1, rng.randrange(3), rng.randrange(60)), " ".join(f"#t{int(rng.paretovariate(.6)) % 900}" for _ in range(3)))
                 for i in range(1500)] + [(1, dt.datetime(2023, 3, 1, 1), None)]
        seen += rows_
        spark.createDataFrame(rows_, "tweet_id long, ts timestamp, text string").coalesce(1).write.parquet(f"{scratch}/in/{batch}")
        summaries = follow_summaries(spark, scratch + "/in", scratch + "/state", scratch + "/out", size=size)
        assert summaries.groupBy("hour").count().agg({"count": "max"}).first()[0] <= size
        found = leaders(summaries, ranges, k=5).collect()
        assert len(found) == 10
        for first, last in ranges[:2]:
            hours = range(int(first[11:13]), int(last[11:13]))
            true = Counter(tag for _, ts, text in seen if text and ts.hour in hours for tag in text.split())
            mine = sorted((r["rank"], r.hashtag, r.n) for r in found if r.range_end.hour == hours[-1] + 1)
            allowed = sum(true.values()) / size
            assert [place for place, *_ in mine] == [1, 2, 3, 4, 5]
            assert all(0 <= true[tag] - n <= allowed for _, tag, n in mine)
            assert max(n for tag, n in true.items() if tag not in {t for _, t, _ in mine}) <= min(true[t] for _, t, _ in mine) + allowed


def test_commands_for_saved_tables(spark, scratch, data_root):
    data = f"{data_root}/sf0.001"
    for _ in range(2):
        main(["update-similarities", "--ratings", f"{data}/ratings.parquet", "--saved", scratch + "/pairs", "--out", scratch + "/report"])
    assert spark.read.parquet(scratch + "/report").count() == 0
    assert rows(saved_similarities(spark, scratch + "/pairs")) == rows(item_cosine_similarity(spark.read.parquet(f"{data}/ratings.parquet")))
    main(["search-questions", "--data", data, "--index", scratch + "/index", "--search", "spark join", "--out", scratch + "/found"])
    assert spark.read.parquet(scratch + "/found").count() == 10
    main(["hashtag-leaders", "--source", f"{data}/tweets.parquet", "--state", scratch + "/s", "--updates", scratch + "/u",
          "--range", "2023-03-01 00:00:00", "2023-03-01 06:00:00", "--out", scratch + "/leaders"])
    assert spark.read.parquet(scratch + "/leaders").count() == 10
