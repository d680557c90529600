"""Values that parsers and roundings must keep exactly; all inputs are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.functions.numeric import decimal_or_zero, ratio_rounded
from orchard.operators import ml, similarity
from orchard.plans import telemetry
from orchard.sources.posts import parse_posts
from orchard.sources.telemetry import extract_event_attributes
from orchard.sources.text import read_people_csv


def test_attributes_keep_spaces_and_need_one_root(spark):
    payloads = {'<d><nv n="a" v=" x "/></d>': {"a": " x "}, '<d><nv n="a" v="1"/></d>junk<': None, "<d/>": {}, "<d></d>\n": {},
                '<d><nv n="a" v="1"/></d><d/>': None, '<d><nv n="a" v="1"/>': None, "": None}
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert {r.payload: r.attrs for r in extract_event_attributes(rows).collect()} == payloads


def test_posts_keep_spaces_and_need_one_element(spark):
    lines = ['  <row Id="1" PostTypeId="1" Title=" a b " Body="x &gt; y&#xA;" />', '<row Id="2" Title="t"/><row', '<row Id="3" Title="a > b"></row>',
             '<row Id="4" Title="t"/>junk/>', '<row Id="5" Title="cut']
    got = parse_posts(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {(r.id, r.title, r.body) for r in got} == {(1, " a b ", "x > y\n"), (3, "a > b", None)}


def test_csv_quotes_and_empty_names(spark, scratch):
    with open(f"{scratch}/people.csv", "w") as file:
        file.write('1,"Al ""Ace"" B",3,4\n2,"",,5\n3,,6,7\n')
    got = {tuple(r) for r in read_people_csv(spark, f"{scratch}/people.csv").collect()}
    assert got == {(1, 'Al "Ace" B', 3, 4), (2, "", None, 5), (3, None, 6, 7)}


def test_ratios_and_prices(spark):
    ratio = spark.range(1).select(*(ratio_rounded(F.lit(a), F.lit(b)) for a, b in ((10000, 2000001), (201, 200), (-201, 200), (1, 0)))).first()
    assert list(ratio) == [0.0, 1.01, -1.01, None]
    prices = {"NaN": 0.0, "Infinity": 0.0, "9d": 0.0, " 9.5 ": 9.5, "-1e2": -100.0, "": 0.0, None: 0.0}
    rows = spark.createDataFrame([(p,) for p in prices], "p string").select("p", decimal_or_zero(F.col("p")).alias("v"))
    assert dict(rows.collect()) == prices


def test_similar_items_at_both_thresholds_and_from_a_saved_table(spark):
    rows = [(u, i, 4, 1) for i, n in ((2, 50), (3, 51), *((100 + k, 52) for k in range(60))) for u in range(n)]
    rows += [(u, 1, 4, 1) for u in range(52)] + [(u, 9, 1 + u % 5, 1) for u in range(52)] + [(900, 2, 5, 1)] * 3
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    titles = spark.createDataFrame([(3, "three")], "item_id long, title string")
    got = similarity.similar_items(ratings, titles, 1, k=50)
    assert [r.item_id for r in got.collect()] == [100 + k for k in range(50)]
    many = similarity.similar_items(ratings, titles, 1, k=100)
    assert {r.item_id for r in many.collect()} == {3} | {100 + k for k in range(60)}
    saved = similarity.saved_matches(similarity.item_cosine_similarity(ratings), 1)
    assert similarity.best_matches(saved, titles, k=100).collect() == many.collect()
    score = next(r.score for r in saved.collect() if r.other_id == 9)
    above = lambda limit: {r.item_id for r in similarity.similar_items(ratings, titles, 1, score_above=limit, k=100).collect()}
    assert 9 not in above(score) and 9 in above(score - 1e-9)


def test_als_does_not_depend_on_the_cores(spark):
    assert ml.train_als.__defaults__[-1] is None and ml.als_blocks(spark.range(5)) == ml.LEAST_BLOCKS
    assert ml.als_blocks(spark.range(ml.RATINGS_PER_BLOCK * 12 + 1)) == 13
    rows = spark.createDataFrame([(u, i, 1 + (u * i) % 5) for u in range(20) for i in range(15)], "user_id long, item_id long, rating int")
    factors = [{r.id: tuple(r.features) for r in ml.train_als(rows.repartition(1), max_iter=2).itemFactors.collect()} for _ in range(2)]
    assert factors[0] == factors[1]


def test_device_report_equals_the_single_queries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = {r.kpi: r for r in telemetry.device_kpi_report(spark, folder).collect()}
    assert {"button_device_counts", "program_duration_counts"} <= set(report) and "devices_by_button" not in report
    for name, r in report.items():
        single = sorted(map(str, getattr(telemetry, name)(spark, folder).collect()))
        assert sorted(map(str, spark.read.parquet(r.path).collect())) == single and r.rows == len(single)
