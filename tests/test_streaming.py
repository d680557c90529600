"""Streaming jobs: resume from a checkpoint without loss or double counting, late rows."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from orchard.__main__ import main
from orchard.plans import streams
from orchard.streaming import hashtags
from orchard.streaming.status_counts import run_status_counts, status_counts

LOG_A = [
    '10.0.0.1 - - [01/Mar/2023:00:03:39 +0000] "GET /a HTTP/1.0" 200 41',
    'h - - [01/Mar/2023:00:04:00 +0000] "GET /b HTTP/1.1" 404 -',
    'junk',
]
LOG_B = [
    '10.0.0.1 - - [01/Mar/2023:00:03:39 +0000] "GET /a HTTP/1.0" 200 41',
    'crawler - - [01/Mar/2023:00:05:00 -0200] "GET /robots.txt" 200 5 "r" "a"',
]


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_status_counts_resume_after_stop(spark, scratch):
    src, cp, out = (os.path.join(scratch, d) for d in ("src", "cp", "out"))
    os.makedirs(src)
    _write(spark, [(x,) for x in LOG_A], "line string", src, "part-a")
    first = {r.status: r.n for r in run_status_counts(spark, src, cp, out).collect()}
    assert first == {200: 1, 404: 1, None: 1}
    _write(spark, [(x,) for x in LOG_B], "line string", src, "part-b")
    second = {r.status: r.n for r in run_status_counts(spark, src, cp, out).collect()}
    batch = {r.status: r.n for r in status_counts(spark.createDataFrame([(x,) for x in LOG_A + LOG_B],
                                                                         "line string")).collect()}
    assert second == batch == {200: 3, 404: 1, None: 1}
    third = {r.status: r.n for r in run_status_counts(spark, src, cp, out).collect()}
    assert third == second


T0 = dt.datetime(2023, 3, 1, 12, 0, 0)

# Invented messages: mixed case, punctuation, repeats, a bare '#', a null text and a
# repeated delivery; the second file holds rows up to ten minutes late.
MSG_A = [
    (1, T0, "#Spark is #spark, #spark"),
    (2, T0 + dt.timedelta(seconds=1, milliseconds=500), "#ml #"),
    (3, T0 + dt.timedelta(seconds=299), "late for #Spark"),
    (3, T0 + dt.timedelta(seconds=299), "late for #Spark"),
    (4, T0 + dt.timedelta(minutes=20), "#ml"),
    (5, T0 + dt.timedelta(minutes=20), None),
]
MSG_B = [
    (6, T0 + dt.timedelta(minutes=11), "#ml again"),
    (7, T0 + dt.timedelta(minutes=21, seconds=3), "#ml #x"),
]
SCHEMA = "tweet_id bigint, ts timestamp, text string"


def _brute_windows(messages, window=300):
    counts = collections.Counter()
    for _, ts, text in messages:
        if text is None:
            continue
        sec = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 1)
        for tok in text.split(" "):
            if tok.startswith("#"):
                for s in range(sec - window + 1, sec + 1):
                    counts[(s, tok)] += 1
    return counts


def _as_counter(df):
    return collections.Counter({(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.hashtag): r.n
                                for r in df.collect()})


def test_extract_and_totals(spark):
    df = spark.createDataFrame(MSG_A, SCHEMA)
    tags = [r.hashtag for r in hashtags.extract_hashtags(df).collect()]
    assert collections.Counter(tags) == collections.Counter(
        {"#Spark": 3, "#spark,": 1, "#spark": 1, "#ml": 2, "#": 1})
    totals = {r.hashtag: r.n for r in hashtags.hashtag_totals(df).collect()}
    assert sum(totals.values()) == len(tags)


def test_windowed_counts_resume_with_late_rows(spark, scratch):
    src, cp, out = (os.path.join(scratch, d) for d in ("src", "cp", "out"))
    os.makedirs(src)
    _write(spark, MSG_A, SCHEMA, src, "part-a")
    hashtags.run_pane_counts(spark, src, cp, out)
    _write(spark, MSG_B, SCHEMA, src, "part-b")
    panes = hashtags.run_pane_counts(spark, src, cp, out).panes
    windows = hashtags.windows_from_panes(panes, 300, 1)
    got = _as_counter(windows)
    assert got == _brute_windows(MSG_A + MSG_B)
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=300) for r in windows.collect())


def test_trending_ranks_within_each_window(spark):
    panes = hashtags.pane_counts(hashtags.extract_hashtags(spark.createDataFrame(MSG_A + MSG_B, SCHEMA)), 1)
    counts = hashtags.windows_from_panes(panes, 300, 1)
    top = hashtags.trending(counts, k=2).collect()
    brute = _brute_windows(MSG_A + MSG_B)
    by_window = collections.defaultdict(list)
    for (s, tag), n in brute.items():
        by_window[s].append((-n, tag))
    want = {(s, i + 1, tag, -neg) for s, lst in by_window.items() for i, (neg, tag) in enumerate(sorted(lst)[:2])}
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.hashtag, r.n) for r in top}
    assert got == want


def test_window_sweep_across_small_blocks(spark):
    # Panes two seconds apart, windows of 6 s and blocks of 8 s, so many pane intervals
    # are clipped at a block boundary; one tag repeats in neighbouring panes.
    base = dt.datetime(2023, 3, 1, 0, 0, 0)
    panes = [(base + dt.timedelta(seconds=s), tag, n)
             for s, tag, n in [(0, "#a", 1), (2, "#a", 3), (6, "#a", 2), (8, "#a", 1), (14, "#b", 5),
                               (16, "#a", 4), (22, "#b", 1), (30, "#a", 7), (32, "#a", 1)]]
    df = spark.createDataFrame(panes, hashtags.PANE_SCHEMA)
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.hashtag): r.n
           for r in hashtags.windows_from_panes(df, 6, 2, block_seconds=8).collect()}
    want = collections.Counter()
    for p, tag, n in panes:
        sec = int(p.replace(tzinfo=dt.timezone.utc).timestamp())
        for start in range(sec - 4, sec + 1, 2):
            want[(start, tag)] += n
    assert got == dict(want)


def test_tables_of_part_files_stream_like_single_files(spark, scratch, data_root):
    source = f"{data_root}/sf0.001"
    for name in ("access_lines", "tweets"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_status_counts, streams.windowed_hashtag_counts, streams.trending_hashtags):
        whole, parts = (collections.Counter(map(tuple, job(spark, folder).collect())) for folder in (source, scratch))
        assert whole == parts and whole


def test_missing_source_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.stream_status_counts(spark, f"{scratch}/nothing")


def test_command_line_follows_text_logs_and_resumes(spark, scratch):
    # made-up log lines
    line = '1.2.3.4 - - [01/Mar/2023:10:00:00 +0000] "GET /a HTTP/1.1" {} 12\n'
    os.makedirs(f"{scratch}/logs")
    command = ["status-counts", *(x for k in ("source", "state", "updates", "out")
                                  for x in (f"--{k}", f"{scratch}/{'logs' if k == 'source' else k}"))]
    for name, status, total in (("a", 200, {200: 2}), ("b", 404, {200: 2, 404: 2})):
        with open(f"{scratch}/logs/{name}.log", "w") as file:
            file.write(line.format(status) * 2)
        main(command)
        assert dict(spark.read.parquet(f"{scratch}/out").collect()) == total


def test_only_closed_windows_are_ranked_and_late_rows_counted(spark, scratch):
    at = lambda s: dt.datetime(2023, 3, 1, 10) + dt.timedelta(seconds=s)
    schema = "tweet_id bigint, ts timestamp, text string"
    folders = (f"{scratch}/messages", f"{scratch}/state", f"{scratch}/out")
    _write(spark, [(1, at(0), "#a"), (2, at(2000), "#b")], schema, folders[0], "one")
    top = streams.follow_trending(spark, *folders, lateness="10 minutes").collect()
    assert {r.hashtag for r in top} == {"#a"} and len(top) == 300
    _write(spark, [(3, at(1), "#late"), (4, at(2001), "#b")], schema, folders[0], "two")
    run = hashtags.run_pane_counts(spark, *folders, lateness="10 minutes")
    assert run.late_rows == 1 and {r.hashtag for r in run.panes.collect()} == {"#a", "#b"}
