"""Group search, influence, tag waits, audience loads, log ingestion and recommender jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from orchard.operators import ml, posts
from orchard.plans import similarity, telemetry
from orchard.streaming.log_ingest import ingest_logs


def test_tag_waits_take_the_middle_of_even_and_odd_groups(spark):
    start = dt.datetime(2015, 3, 29)
    rows = []
    for i, hours in enumerate((1, 2, 4, 9, None)):
        rows += [(i, 1, None, start, "<a><b><>" if i < 3 else "<a>")] * 2
        if hours:
            rows += [(100 + i, 2, i, start + dt.timedelta(hours=hours), None), (200 + i, 2, i, start + dt.timedelta(hours=50), None)]
    rows += [(7, 1, None, None, "<c>"), (107, 2, 7, start, None), (None, 1, None, start, "<d>"), (8, 1, None, start, None)]
    table = spark.createDataFrame(rows, "id long, post_type_id int, parent_id long, creation_date timestamp_ntz, tags string")
    got = {tuple(r) for r in posts.tag_answer_report(table).collect()}
    assert got == {("a", 5, 4, 3.0), ("b", 3, 3, 2.0), ("c", 1, 1, None)}


def test_audience_sets_unreadable_lines_aside(spark, scratch):
    line = lambda day, device, channel, secs, end="": (
        f'1^2^100^{day}T10:00:00.000^<d><nv n="ChannelNumber" v="{channel}"/><nv n="Duration" v="{secs}"/></d>^{device}^{end}')
    bad = [line("2023-02-30", "A", 5, 1), "1^2^100^2023-03-01T10:00^<d><nv^A^", "1^2^100"]
    lines = [line("2023-03-01", "A", 5, 10)] * 3 + [line("2023-03-01", "A", 5, 10, "x"), line("2023-03-01", "", 5, "+7"),
             line("2023-03-01", "B", " 5", "-3"), line("2023-03-02", "B", 5, "1.5"), "1^2^101^2023-03-01^^A^"] + bad
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    for _ in range(2):
        got = {tuple(r) for r in telemetry.load_channel_audience(table, scratch).collect()}
        assert got == {(dt.date(2023, 3, 1), 5, 1, 20), (dt.date(2023, 3, 1), 0, 1, -3), (dt.date(2023, 3, 2), 5, 1, 0)}
        assert {r.line for r in spark.read.parquet(f"{scratch}/unreadable").collect()} == set(bad)
    assert {"day=2023-03-01", "day=2023-03-02"} <= set(os.listdir(f"{scratch}/audience"))


def test_log_ingestion_carries_on_after_a_stop(spark, scratch):
    request = lambda stamp, size: f'h - - [{stamp}] "GET /a HTTP/1.0" 200 {size}'
    files = {"a": [request("01/Mar/2023:10:59:59 +0000", 5), request("01/Mar/2023:12:10:00 +0130", "-"), "junk", ""],
             "b": [request("31/Feb/2023:10:00:00 +0000", 7), request("01/Mar/2023:10:00:00 +0000", 6)] * 2}
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}.log", "w") as file:
            file.write("\n".join(lines) + "\n")
        got = ingest_logs(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/out")
    hour = dt.datetime(2023, 3, 1, 10)
    rows = {(r.hour_text, r.status, r.n, r.bytes) for r in got.withColumn("hour_text", F.date_format("hour", "yyyy-MM-dd HH:mm")).collect()}
    assert rows == {(f"{hour:%Y-%m-%d %H:%M}", 200, 4, 17), (None, None, 4, 0)}
    assert spark.read.parquet(f"{scratch}/out/requests").count() == 4
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/out/unparsable").collect()) == sorted(["", "junk"] + files["b"][::2])


def test_saved_pairs_give_the_same_matches(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    similarity.item_similarity_table(spark, odd).write.parquet(f"{scratch}/pairs")
    listed = similarity.similar_items_catalogue(spark, odd)
    item = listed.agg(F.min("item_id")).first()[0]
    single = similarity.saved_similar_items(spark, odd, f"{scratch}/pairs", item).collect()
    own = listed.filter(F.col("item_id") == item).orderBy("rank").collect()
    assert {(r.item_id, r.num_pairs) for r in single} == {(r.match_id, r.num_pairs) for r in own} and own


def test_recommendations_keep_large_ids_and_fit_the_ratings(spark, data_root):
    far = 1 << 40
    ratings = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet").withColumn("user_id", F.col("user_id") + far)
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    got = ml.recommend(ratings, titles).cache()
    per_user = got.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("item_id").alias("items"), F.max("rank").alias("last"))
    assert {(r.n, r.items, r.last) for r in per_user.collect()} == {(10, 10, 10)}
    assert per_user.join(ratings, "user_id", "left_semi").count() == ratings.select("user_id").distinct().count()
    rated = got.join(ml.latest_ratings(ratings), ["user_id", "item_id"])
    assert rated.agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("rating"), 2)))).first()[0] <= 1.0
    some = spark.createDataFrame([(far + 1,), (far + 1,), (5,)], "user_id long")
    assert {r.user_id for r in ml.recommend(ratings, titles, some).collect()} == {far + 1}


def test_tuning_saves_the_model_it_chooses(spark, data_root, scratch):
    ratings = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    got = ml.tune_regularisation(ratings, scratch, candidates=(0.1, 1.0), folds=3).collect()
    best = min(got, key=lambda r: r.rmse)
    assert [r.reg for r in got if r.is_chosen] == [best.reg] and best.rmse <= 1.25 * best.baseline_rmse
    assert len({r.n_scored for r in got}) == 1
    users = ALSModel.load(f"{scratch}/model").userFactors.count()
    assert users == ratings.select("user_id").distinct().count() == spark.read.parquet(f"{scratch}/users").count()
