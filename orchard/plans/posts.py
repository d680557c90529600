"""Q&A dump jobs over the ``post_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import posts as ops
from orchard.operators.tag_suggestions import suggest_tags, tag_list, train_tag_model
from orchard.operators.text_search import search_index, write_index
from orchard.plans._io import kpi_report, table, written
from orchard.session import staging_path
from orchard.sources.posts import POST_ATTRIBUTES
from orchard.sources.posts import parse_posts as parse_lines


SEARCHES = ["spark join", "compress HIVE output", "tune a slow kafka job"]


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(table(spark, data_dir, "post_lines"))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's row lines and write the posts as a table."""
    return written(_posts(spark, data_dir), "posts")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.questions(_posts(spark, data_dir))


def questions_with_title_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.questions_with_title_keyword(_posts(spark, data_dir), words=("hadoop",))


def unanswered_question_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unanswered_question_count(_posts(spark, data_dir))


def well_answered_question_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.well_answered_question_count(_posts(spark, data_dir), more_than=2)


def long_active_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.long_active_questions(_posts(spark, data_dir), days=180)


def tagged_questions_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tagged_questions_between(_posts(spark, data_dir))


def monthly_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_question_counts(_posts(spark, data_dir))


def top_questions_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_questions_by_score(_posts(spark, data_dir), k=10)


def tag_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions, answered questions and the median wait per tag, from one parse of the dump."""
    wanted = ("id", "post_type_id", "parent_id", "creation_date", "tags")
    return ops.tag_answer_report(written(_posts(spark, data_dir).select(*wanted), "posts"))


def index_questions(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write a word index of all questions to ``folder``; ``search_index`` answers from it."""
    asked = _posts(spark, data_dir).filter("post_type_id = 1 and id is not null")
    write_index(asked.select("id", "title", "body"), folder)


def question_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the questions and list the ten most relevant ones for each of a few searches."""
    folder = staging_path(spark, "question-index")
    index_questions(spark, data_dir, folder)
    return search_index(spark, folder, SEARCHES, k=10)


def suggest_question_tags(spark: SparkSession, data_dir: str, folder: str, since: str, k: int = 3) -> DataFrame:
    """``(id, rank, tag, is_right)`` for questions asked from ``since`` on, by a model of the older ones.

    The model is saved in ``folder``, where ``suggest_tags`` can use it for other questions.  Of rows
    that share an id the earliest counts.
    """
    asked = _posts(spark, data_dir).filter("post_type_id = 1 and id is not null and creation_date is not null")
    first = F.min(F.struct("creation_date", "title", "body", "tags")).alias("q")
    asked = written(asked.groupBy("id").agg(first).select("id", "q.*"), "questions")
    old = F.col("creation_date") < F.lit(since).cast("timestamp_ntz")
    train_tag_model(asked.filter(old), folder)
    new = asked.filter(~old)
    suggested = suggest_tags(spark, folder, new.select("id", "title", "body"), k)
    return (suggested.join(new.select("id", tag_list(F.col("tags")).alias("tags")), "id")
            .select("id", "rank", "tag", F.array_contains("tags", F.col("tag")).alias("is_right")))


def question_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three tags for each question since July 2016, learned from the questions before."""
    return suggest_question_tags(spark, data_dir, staging_path(spark, "tag-model"), "2016-07-01 00:00:00")


def posts_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump once, then compute and write every KPI.

    The parsed posts are written once as a columnar table; each KPI reads only the
    columns it needs from it and is written to its own folder.  Returns
    ``(kpi, rows, path)``, one row per KPI.
    """
    return kpi_report(spark, _posts(spark, data_dir), ops.POST_KPIS, "post-kpis")


def _decoded(expr: str) -> str:
    out = expr
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''")):
        out = f"replace({out}, '{entity}', '{char}')"
    return f"replace({out}, '&amp;', '&')"


def _attr_sql(attr: str, kind: str) -> str:
    raw = f"""CASE WHEN contains(t, ' {attr}="') THEN regexp_extract(t, ' {attr}="([^"]*)"', 1) END"""
    if kind == "string":
        return _decoded(raw)
    if kind == "timestamp_ntz":
        return f"TRY_CAST({raw} AS TIMESTAMP)"
    return f"TRY_CAST({raw} AS {kind.upper()})"


# Row lines that are complete elements, with every attribute typed.
_POSTS = "WITH rows AS (SELECT trim(line, ' \t') AS t FROM post_lines),\nposts AS (SELECT " + ",\n  ".join(
    f"{_attr_sql(attr, kind)} AS {name}" for name, attr, kind in POST_ATTRIBUTES
) + "\nFROM rows WHERE starts_with(t, '<row') AND ends_with(t, '/>'))\n"

PARSE_POSTS_SQL = _POSTS + "SELECT * FROM posts"

QUESTIONS_SQL = _POSTS + """
SELECT id, creation_date, score, answer_count, title, tags FROM posts WHERE post_type_id = 1
"""

QUESTIONS_WITH_TITLE_KEYWORD_SQL = _POSTS + """
SELECT id, title FROM posts WHERE post_type_id = 1 AND contains(lower(title), 'hadoop')
"""

UNANSWERED_QUESTION_COUNT_SQL = _POSTS + """
SELECT count(*) AS n FROM posts WHERE post_type_id = 1 AND coalesce(answer_count, 0) = 0
"""

WELL_ANSWERED_QUESTION_COUNT_SQL = _POSTS + """
SELECT count(*) AS n FROM posts WHERE post_type_id = 1 AND answer_count > 2
"""

LONG_ACTIVE_QUESTIONS_SQL = _POSTS + """
SELECT id, creation_date, last_activity_date,
       CAST((epoch_us(last_activity_date) - epoch_us(creation_date)) // 86400000000 AS BIGINT) AS active_days
FROM posts
WHERE post_type_id = 1 AND creation_date IS NOT NULL AND last_activity_date IS NOT NULL
  AND (epoch_us(last_activity_date) - epoch_us(creation_date)) // 86400000000 > 180
"""

TAGGED_QUESTIONS_BETWEEN_SQL = _POSTS + """
SELECT id, creation_date, tags FROM posts
WHERE post_type_id = 1
  AND creation_date > TIMESTAMP '2015-01-01 00:00:00' AND creation_date < TIMESTAMP '2015-01-31 00:00:00'
  AND (contains(lower(tags), 'bigdata') OR contains(lower(tags), 'hadoop') OR contains(lower(tags), 'spark'))
"""

MONTHLY_QUESTION_COUNTS_SQL = _POSTS + """
SELECT strftime(creation_date, '%Y-%m') AS month, count(*) AS n
FROM posts WHERE post_type_id = 1 AND creation_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_QUESTIONS_BY_SCORE_SQL = _POSTS + """
SELECT id, coalesce(score, 0) AS score, title FROM posts WHERE post_type_id = 1
ORDER BY coalesce(score, 0) DESC, id NULLS LAST LIMIT 10
"""

TAG_ANSWER_REPORT_SQL = _POSTS + """
, asked AS (SELECT id, min(creation_date) AS asked FROM posts WHERE post_type_id = 1 AND id IS NOT NULL GROUP BY id),
  answers AS (SELECT parent_id AS id, min(creation_date) AS answered FROM posts
              WHERE post_type_id = 2 AND id IS NOT NULL AND parent_id IS NOT NULL GROUP BY parent_id),
  tagged AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag FROM posts
             WHERE post_type_id = 1 AND id IS NOT NULL)
SELECT tag, count(*) AS n_questions, count(answers.id) AS n_answered,
       median((epoch_us(answered) - epoch_us(asked)) / 3600000000) AS median_wait_hours
FROM tagged JOIN asked USING (id) LEFT JOIN answers USING (id) WHERE tag <> '' GROUP BY tag
"""

QUESTION_SEARCH_SQL = _POSTS + f"""
, docs AS (SELECT DISTINCT id, title, body FROM posts WHERE post_type_id = 1 AND id IS NOT NULL),
words AS (
  SELECT id, title, body, list_filter(regexp_split_to_array(lower(concat_ws(' ', title, body)), '[^a-z0-9_]+'), lambda w: w <> '') AS w
  FROM (SELECT id, title, body FROM docs)),
totals AS (SELECT count(*) AS n, avg(len(w)) AS mean_length FROM words),
asked AS (
  SELECT DISTINCT search, unnest(regexp_split_to_array(lower(search), '[^a-z0-9_]+')) AS word
  FROM (SELECT unnest({SEARCHES!r}) AS search)),
tf AS (
  SELECT id, title, body, len(w) AS length, word, len(list_filter(w, lambda x: x = word)) AS n
  FROM words, (SELECT DISTINCT word FROM asked WHERE word <> '') WHERE list_contains(w, word)),
df AS (SELECT word, count(*) AS n FROM tf GROUP BY word),
scored AS (
  SELECT search, id, title, body,
         round(sum(ln(1 + (totals.n - df.n + 0.5) / (df.n + 0.5)) * tf.n * 2.2 / (tf.n + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM asked JOIN tf USING (word) JOIN df USING (word), totals GROUP BY search, id, title, body),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id, title NULLS FIRST, body NULLS FIRST) AS INTEGER) AS rank
  FROM scored)
SELECT search, rank, id, title, score FROM ranked WHERE rank <= 10
"""
