"""Tag suggestions, basket rules and genre charts on small tables; all rows are made up."""

from __future__ import annotations

import os

from orchard.operators.baskets import basket_rules
from orchard.operators.ratings import genre_charts
from orchard.operators.tag_suggestions import suggest_tags, train_tag_model
from orchard.plans import posts

QUESTION = "id long, title string, body string, tags string"


def test_suggestions_follow_the_words_and_fill_up_with_common_tags(spark, scratch):
    old = [(i, f"help with {w}", "why does it fail", f"<{w}><{'common' if i % 2 else w}><>") for i, w in enumerate(["spark", "hive", "pig"] * 20)]
    train_tag_model(spark.createDataFrame([*old, (99, "hive", None, None), (98, None, None, "")], QUESTION), scratch)
    new = spark.createDataFrame([(1, "HIVE is slow", None, None), (2, None, None, None), (3, "unknown terms", "", "<pig>")], QUESTION)
    got = suggest_tags(spark, scratch, new, k=3).collect()
    found = {i: [r.tag for r in sorted(got, key=lambda r: r["rank"]) if r.id == i] for i in (1, 2, 3)}
    assert found[1][0] == "hive" and found[2] == found[3] and found[2][0] == "common"
    assert all(len(set(tags)) == 3 for tags in found.values())
    assert suggest_tags(spark, scratch, new, k=9).count() == 12


def test_a_model_without_tags_suggests_nothing(spark, scratch):
    empty = spark.createDataFrame([], QUESTION)
    train_tag_model(empty, scratch)
    assert suggest_tags(spark, scratch, spark.createDataFrame([(1, "a", "b", None)], QUESTION)).count() == 0


def test_first_suggestion_beats_the_most_common_tag(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = posts.question_tag_suggestions(spark, folder).filter("rank = 1").collect()
    assert got and sum(not r.is_right for r in got) < 0.3 * len(got)


def test_rules_of_few_customers(spark):
    rows = [(1, "Toys ", 1.0), (1, "books", 2.0), (2, "toys", 1.0), (2, "Books", 1.0), (2, "cds", 3.0), (3, "toys", 1.0), (3, "books", -1.0),
            (4, "books", None), (0, "cds", 5.0), (5, " ", 5.0)]
    got = basket_rules(spark.createDataFrame(rows * 2, "cust_id long, category string, amount double"), 0.5, 0.6).collect()
    found = {(tuple(r.antecedent), r.consequent): (r.n_customers, round(r.confidence, 6), round(r.lift, 6)) for r in got}
    assert found == {(("toys",), "books"): (2, 0.666667, 1.0), (("books",), "toys"): (2, 1.0, 1.0)}
    assert basket_rules(spark.createDataFrame([], "cust_id long, category string, amount double")).count() == 0


def test_few_ratings_do_not_win_a_chart(spark):
    ratings = [(u, 1, 5, 1) for u in range(60)] + [(u, 2, 2, 1) for u in range(60)] + [(1, 3, 5, None), (1, 3, 1, None)]
    titles = spark.createDataFrame([(1, "One", "Drama|Drama||War"), (2, None, "Drama"), (3, "Three", "Drama"), (4, "Four", "War")],
                                   "item_id long, title string, genres string")
    schema = "user_id long, item_id long, rating int, ts long"
    got = genre_charts(spark.createDataFrame(ratings, schema), titles)
    assert sorted((r.genre, r["rank"], r.item_id, r.n_ratings) for r in got.collect()) == [
        ("Drama", 1, 1, 60), ("Drama", 2, 3, 1), ("Drama", 3, 2, 60), ("War", 1, 1, 60)]
    assert genre_charts(spark.createDataFrame([], schema), titles).count() == 0
