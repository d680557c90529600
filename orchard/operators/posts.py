"""Q&A dump KPIs over parsed posts (see ``orchard.sources.posts.parse_posts``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.splits import global_positions
from orchard.sources.tables import staged


def questions(posts: DataFrame) -> DataFrame:
    """Question posts (``post_type_id`` 1) with their main fields."""
    return (posts.filter(F.col("post_type_id") == 1)
            .select("id", "creation_date", "score", "answer_count", "title", "tags"))


def _questions(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_type_id") == 1)


def _contains_any(text: F.Column, words) -> F.Column:
    lowered = F.lower(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w.lower())
    return text.isNotNull() & cond


def questions_with_title_keyword(posts: DataFrame, words=("hadoop",)) -> DataFrame:
    """Questions whose title, ignoring case, contains any of ``words``."""
    return _questions(posts).filter(_contains_any(F.col("title"), words)).select("id", "title")


def unanswered_question_count(posts: DataFrame) -> DataFrame:
    """Number of questions whose answer count is 0 or absent."""
    return _questions(posts).agg(
        F.count_if(F.coalesce(F.col("answer_count"), F.lit(0)) == 0).alias("n"))


def well_answered_question_count(posts: DataFrame, more_than: int = 2) -> DataFrame:
    """Number of questions with strictly more than ``more_than`` answers."""
    return _questions(posts).agg(F.count_if(F.col("answer_count") > F.lit(more_than)).alias("n"))


def long_active_questions(posts: DataFrame, days: int = 180) -> DataFrame:
    """Questions active for more than ``days`` whole 24-hour periods.

    Whole days are truncated (180 days 23 hours is 180) and computed on the zone-free
    timestamps; questions missing either date drop.
    """
    active = F.expr("timestampdiff(DAY, creation_date, last_activity_date)")
    return (_questions(posts)
            .filter(F.col("creation_date").isNotNull() & F.col("last_activity_date").isNotNull())
            .select("id", "creation_date", "last_activity_date", active.cast("bigint").alias("active_days"))
            .filter(F.col("active_days") > F.lit(days)))


def tagged_questions_between(posts: DataFrame, tags=("bigdata", "hadoop", "spark"),
                             start: dt.datetime | str = dt.datetime(2015, 1, 1),
                             end: dt.datetime | str = dt.datetime(2015, 1, 31)) -> DataFrame:
    """Questions created strictly between ``start`` and ``end`` whose tag text contains any tag."""
    lo = F.lit(_iso(start)).cast("timestamp_ntz")
    hi = F.lit(_iso(end)).cast("timestamp_ntz")
    return (_questions(posts)
            .filter((F.col("creation_date") > lo) & (F.col("creation_date") < hi)
                    & _contains_any(F.col("tags"), tags))
            .select("id", "creation_date", "tags"))


def _iso(t: dt.datetime | str) -> str:
    """A zone-free timestamp literal as text, so no session or machine zone applies."""
    return t.isoformat(sep=" ") if isinstance(t, dt.datetime) else t


def monthly_question_counts(posts: DataFrame) -> DataFrame:
    """Questions per ``yyyy-MM`` of creation, ordered by month; undated questions drop."""
    return (_questions(posts).filter(F.col("creation_date").isNotNull())
            .groupBy(F.date_format("creation_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("month"))


def top_questions_by_score(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring questions (absent score is 0), ties by id."""
    return (_questions(posts)
            .select("id", F.coalesce(F.col("score"), F.lit(0)).alias("score"), "title")
            .orderBy(F.desc("score"), F.asc_nulls_last("id")).limit(k))


def tag_answer_report(posts: DataFrame) -> DataFrame:
    """``(tag, n_questions, n_answered, median_wait_hours)`` for each tag of any question.

    A question counts once per tag however often its row repeats, and is answered if the
    dump holds an answer to it.  Its wait runs from its earliest creation date to that of
    its earliest answer.

    The median is exact.  All waits are put in one order by a distributed sort and each tag
    picks its middle rows by position, so a tag with a large share of all questions is never
    gathered in one task.
    """
    known = posts.filter("id is not null")
    answers = (known.filter("post_type_id = 2 and parent_id is not null").groupBy(F.col("parent_id").alias("id"))
               .agg(F.min("creation_date").alias("answered"), F.lit(True).alias("has_answer")))
    asked = known.filter("post_type_id = 1")
    created = asked.groupBy("id").agg(F.min("creation_date").alias("asked"))
    tags = asked.select("id", F.explode(F.regexp_extract_all("tags", F.lit("<([^>]*)>"), F.lit(1))).alias("tag"))
    seconds = F.expr("cast(cast(answered - asked as interval second) as decimal(20, 6))").cast("double")
    tagged = staged(tags.filter("tag <> ''").distinct().join(created, "id").join(answers, "id", "left")
                    .select("tag", "has_answer", (seconds / 3600).alias("wait")), "tagged-questions")

    placed = global_positions(tagged.filter("wait is not null").select("tag", "wait"), [F.asc("tag"), F.asc("wait")])
    span = placed.groupBy("tag").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    middle = "pos - first = (n - 1) div 2 or pos - first = n div 2"
    medians = placed.join(span, "tag").filter(middle).groupBy("tag").agg(F.avg("wait").alias("median_wait_hours"))
    return (tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"), F.count("has_answer").alias("n_answered"))
            .join(medians, "tag", "left"))


# Every KPI computed from one parse of the dump, by output name.
POST_KPIS = {
    "questions": questions,
    "questions_with_title_keyword": questions_with_title_keyword,
    "unanswered_question_count": unanswered_question_count,
    "well_answered_question_count": well_answered_question_count,
    "long_active_questions": long_active_questions,
    "tagged_questions_between": tagged_questions_between,
    "monthly_question_counts": monthly_question_counts,
    "top_questions_by_score": top_questions_by_score,
}
