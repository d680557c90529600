"""Rating, people, weather and retail operators on small hand-built rows."""

from __future__ import annotations

from orchard.operators import people, ratings, retail, weather

RATING_SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"


def test_latest_rating_wins_null_ts_is_oldest(spark):
    df = spark.createDataFrame([
        (1, 10, 5, None), (1, 10, 2, 100), (1, 10, 4, 100),   # tie on ts: highest rating
        (1, 11, 3, None), (1, 11, 1, None),                   # only null ts: highest rating
        (2, 10, 1, 50), (2, 10, 5, 40),                       # latest ts wins over higher rating
    ], RATING_SCHEMA)
    got = {(r.user_id, r.item_id): (r.rating, r.ts) for r in ratings.latest_ratings(df).collect()}
    assert got == {(1, 10): (4, 100), (1, 11): (3, None), (2, 10): (1, 50)}


def test_latest_rating_at_type_extremes(spark):
    big, small = 2 ** 63 - 1, -(2 ** 63)
    df = spark.createDataFrame([
        (1, 1, -(2 ** 31), big), (1, 1, 2 ** 31 - 1, small),   # extreme ts beats extreme rating
        (1, 2, 7, -5), (1, 2, 1, -4), (1, 2, 9, None),          # negative ts, null below all
        (1, 3, -3, None), (1, 3, -1, None),                     # negative ratings, no ts
    ], RATING_SCHEMA)
    latest = ratings.latest_ratings(df)
    got = {(r.user_id, r.item_id): (r.rating, r.ts) for r in latest.collect()}
    assert got == {(1, 1): (-(2 ** 31), big), (1, 2): (1, -4), (1, 3): (-1, None)}
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_counts_keep_repeats_and_order(spark):
    df = spark.createDataFrame([(1, 7, 3, 1), (1, 7, 3, 1), (2, 7, 4, 2), (3, 8, 9, 3), (4, 9, 1, None)],
                               RATING_SCHEMA)
    assert [tuple(r) for r in ratings.rating_histogram(df).collect()] == [(1, 1), (3, 2), (4, 1), (9, 1)]
    assert [tuple(r) for r in ratings.item_popularity(df).collect()] == [(8, 1), (9, 1), (7, 3)]
    assert [tuple(r) for r in ratings.top_items(df, k=2).collect()] == [(7, 3), (8, 1)]


def test_popularity_titles_left_join(spark):
    df = spark.createDataFrame([(1, 7, 3, 1), (2, 7, 3, 1), (1, 99, 3, 1)], RATING_SCHEMA)
    titles = spark.createDataFrame([(7, " Café, l'été (1990) ", "x", "Drama"), (8, "Unrated (1991)", None, "Drama")],
                                   "item_id bigint, title string, release_date string, genres string")
    got = [tuple(r) for r in ratings.item_popularity_with_titles(df, titles).collect()]
    assert got == [(99, None, 1), (7, " Café, l'été (1990) ", 2)]


PEOPLE = "person_id bigint, name string, age int, friends int"


def _people(spark):
    return spark.createDataFrame([
        (1, "Ann", 12, 10), (2, "Bob ", 13, 11), (3, "ANN", 19, 2), (3, "ANN", 19, 2),
        (4, None, 20, None), (5, "Zoë", 21, 7), (6, "Eve", None, 5), (7, "Kim", 13, 12),
        (8, "Lou", 40, 1), (9, "Max", 40, 2), (10, "Ned", 40, 2), (11, "Oz", 50, 201), (12, "Pia", 50, 0),
    ], PEOPLE)


def test_people_filters_and_projection(spark):
    p = _people(spark)
    assert sorted(r.person_id for r in people.people_younger_than(p).collect()) == [1, 2, 3, 3, 4, 7]
    assert sorted(r.person_id for r in people.people_age_between_sql(p).collect()) == [2, 3, 3, 7]
    shifted = {r.name: r.age_plus_years for r in people.people_age_in_years(p).collect() if r.name}
    assert shifted["Eve"] is None and shifted["Ann"] == 22
    assert people.people_names(p).count() == 13


def test_count_by_age_keeps_null_group(spark):
    got = [tuple(r) for r in people.people_count_by_age(_people(spark)).collect()]
    assert got[-1] == (None, 1) and (19, 2) in got and sum(n for _, n in got) == 13


def test_avg_friends_rounds_half_away_from_zero(spark):
    got = {r.age: r.friends_avg for r in people.avg_friends_by_age(_people(spark)).collect()}
    assert got[40] == 1.67          # 5 / 3
    assert got[50] == 100.5          # 201 / 2
    assert got[20] is None           # no non-null friends
    assert got[13] == 11.5 and None not in got


def test_avg_rounding_exact_at_half(spark):
    # 201 friends over 200 rows is exactly 1.005, which rounds up to 1.01
    df = spark.createDataFrame([(i, "x", 30, 1) for i in range(199)] + [(199, "x", 30, 2)], PEOPLE)
    assert people.avg_friends_by_age(df).first().friends_avg == 1.01


def test_truncated_avg_order(spark):
    got = [tuple(r) for r in people.truncated_avg_friends_by_age(_people(spark)).collect()]
    assert got[0] == (40, 1) and (13, 11) in got and all(a is not None for a, _ in got)
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_temperatures(spark):
    obs = spark.createDataFrame([
        ("S1", 1, "TMIN", -55, None, None), ("S1", 2, "TMIN", 3, None, None), ("S1", 3, "TMIN", -9999, None, "X"),
        ("S1", 1, "TMAX", 250, None, None), ("S2", 1, "TMAX", 17, None, None), ("S2", 1, "TMIN", None, None, None),
        ("S3", 1, "PRCP", 5, None, None),
    ], "station_id string, obs_date int, element string, value int, mflag string, qflag string")
    assert [tuple(r) for r in weather.min_temperature_by_station(obs).collect()] == [("S1", 22.1)]
    assert [tuple(r) for r in weather.max_temperature_by_station(obs).collect()] == [("S1", 77.0), ("S2", 35.06)]


def test_money_sums_are_exact_and_ordered(spark):
    df = spark.createDataFrame([
        (1, 1, 0.1, "Toys"), (1, 2, 0.2, "Toys"), (2, 3, 0.3, "toys "), (3, 4, None, "Toys"),
        (0, 5, -1.25, "Baby, Kids"), (0, 6, 1.0, "Baby, Kids"), (4, 7, 0.3, "Toys"),
    ], "cust_id bigint, item_id bigint, amount double, category string")
    totals = {r.cust_id: r.total_spent for r in retail.total_spent_by_customer(df).collect()}
    assert totals == {1: 0.3, 2: 0.3, 3: None, 0: -0.25, 4: 0.3}
    ordered = [r.cust_id for r in retail.customers_by_spend(df).collect()]
    assert ordered == [0, 1, 2, 4, 3]
    cats = {r.category: r.total_sales for r in retail.sales_by_category(df).collect()}
    assert cats == {"Toys": 0.6, "toys ": 0.3, "Baby, Kids": -0.25}
