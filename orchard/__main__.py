"""Command-line entry point: run one job over a data folder and write its result.

    python -m orchard run JOB --data DIR --out PATH [--format parquet|csv|json]
    python -m orchard similar-items --data DIR --item-id N [--pairs-above 50] [--k 10] --out PATH
    python -m orchard similar-items --data DIR --item-id N --pairs PATH --out PATH
    python -m orchard recommend --data DIR [--user-id N [N ...]] --out PATH
    python -m orchard tune-recommender --data DIR --model DIR --out PATH
    python -m orchard channel-audience --data DIR --tables DIR --out PATH
    python -m orchard ingest-logs --source DIR --state DIR --updates DIR --out PATH [--interval "1 minute"]
    python -m orchard status-counts --source DIR --state DIR --updates DIR --out PATH [--interval "1 minute"]
    python -m orchard trending --source DIR --state DIR --updates DIR --out PATH [--lateness "15 minutes"]
    python -m orchard viewing-sessions --source DIR --state DIR --updates DIR --out PATH [--interval "1 minute"]
    python -m orchard channel-sales --source DIR --state DIR --updates DIR --out PATH
    python -m orchard hashtag-leaders --source DIR --state DIR --updates DIR --range START END [--range ...] --out PATH
    python -m orchard update-similarities --ratings PATH --saved DIR --out PATH
    python -m orchard search-questions --index DIR [--data DIR] --search TEXT [TEXT ...] --out PATH
    python -m orchard list

``JOB`` is ``<module>.<function>`` under ``orchard.plans`` (for example
``telemetry.device_kpi_report``).  No master is set here, so ``spark-submit`` (or the
cluster's defaults) decides where the job runs; the checkpoint folder comes from
``spark.checkpoint.dir``.  ``--pairs`` names a saved result of ``similarity.item_similarity_table``,
which answers without the ratings.  ``update-similarities`` starts the saved table if the folder is
new and otherwise adds the ratings to it, reporting the pairs they change.  ``search-questions`` first
indexes the dump of ``--data``, if given.  Without ``--user-id`` every user gets recommendations.
The stream jobs keep their place in ``--state`` and their
results per batch in ``--updates``, so the same command later carries on with new files;
with ``--interval`` they run until stopped.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import orchard.plans
from orchard.operators.text_search import search_index
from orchard.plans import ml, posts, similarity, streams, telemetry
from orchard.session import build_session
from orchard.sources.tables import read_table
from orchard.streaming.leaders import follow_summaries, leaders
from orchard.streaming.log_ingest import ingest_logs
from orchard.streaming.viewing import follow_sales, follow_sessions

STREAMS = ("status-counts", "trending", "ingest-logs", "viewing-sessions", "channel-sales", "hashtag-leaders")


def _jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(orchard.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"orchard.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                jobs[f"{info.name}.{name}"] = fn
    return jobs


def _write(df, out: str, fmt: str) -> None:
    df.write.mode("overwrite").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orchard")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    sim = sub.add_parser("similar-items")
    sim.add_argument("--data", required=True)
    sim.add_argument("--item-id", type=int, required=True)
    sim.add_argument("--score-above", type=float, default=0.97)
    sim.add_argument("--pairs-above", type=int, default=50)
    sim.add_argument("--k", type=int, default=10)
    sim.add_argument("--out", required=True)
    sim.add_argument("--format", default="parquet")
    rec = sub.add_parser("recommend")
    rec.add_argument("--data", required=True)
    rec.add_argument("--user-id", type=int, nargs="+")
    sim.add_argument("--pairs")
    for name, folder in (("tune-recommender", "--model"), ("channel-audience", "--tables")):
        job = sub.add_parser(name)
        job.add_argument("--data", required=True)
        job.add_argument(folder, required=True)
    update = sub.add_parser("update-similarities")
    update.add_argument("--ratings", required=True)
    update.add_argument("--saved", required=True)
    search = sub.add_parser("search-questions")
    search.add_argument("--index", required=True)
    search.add_argument("--data")
    search.add_argument("--search", nargs="+", required=True)
    search.add_argument("--k", type=int, default=10)
    for stream in map(sub.add_parser, STREAMS):
        for folder in ("--source", "--state", "--updates"):
            stream.add_argument(folder, required=True)
        stream.add_argument("--interval")
    sub.choices["status-counts"].add_argument("--source-format", default="text", choices=["text", "parquet"])
    sub.choices["trending"].add_argument("--lateness", default="15 minutes")
    for command in ("recommend", "tune-recommender", "channel-audience", *STREAMS, "update-similarities", "search-questions"):
        sub.choices[command].add_argument("--out", required=True)
        sub.choices[command].add_argument("--format", default="parquet")
    sub.choices["hashtag-leaders"].add_argument("--range", nargs=2, action="append", required=True, metavar=("START", "END"))
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    spark = build_session("orchard")
    if args.command == "run":
        df = jobs[args.job](spark, args.data)
    elif args.command == "recommend":
        df = ml.recommend(spark, args.data, args.user_id)
    elif args.command == "tune-recommender":
        df = ml.tune_regularisation(spark, args.data, args.model)
    elif args.command == "channel-audience":
        df = telemetry.load_channel_audience(read_table(spark, args.data, "box_lines"), args.tables)
    elif args.command == "ingest-logs":
        df = ingest_logs(spark, args.source, args.state, args.updates, args.interval)
    elif args.command == "viewing-sessions":
        df = follow_sessions(spark, args.source, args.state, args.updates, interval=args.interval)
    elif args.command == "channel-sales":
        df = follow_sales(spark, args.source, args.state, args.updates, interval=args.interval)
    elif args.command == "hashtag-leaders":
        df = leaders(follow_summaries(spark, args.source, args.state, args.updates, interval=args.interval), [tuple(r) for r in args.range])
    elif args.command == "update-similarities":
        df = similarity.refresh_saved(spark, args.ratings, args.saved)
    elif args.command == "search-questions":
        if args.data:
            posts.index_questions(spark, args.data, args.index)
        df = search_index(spark, args.index, args.search, args.k)
    elif args.command == "similar-items" and args.pairs:
        df = similarity.saved_similar_items(spark, args.data, args.pairs, args.item_id, score_above=args.score_above,
                                            pairs_above=args.pairs_above, k=args.k)
    elif args.command == "status-counts":
        df = streams.follow_status_counts(spark, args.source, args.state, args.updates, args.source_format, args.interval)
    elif args.command == "trending":
        df = streams.follow_trending(spark, args.source, args.state, args.updates, args.lateness, args.interval)
    else:
        df = similarity.similar_items_for(spark, args.data, args.item_id, score_above=args.score_above,
                                          pairs_above=args.pairs_above, k=args.k)
    _write(df, args.out, args.format)


if __name__ == "__main__":
    main()
