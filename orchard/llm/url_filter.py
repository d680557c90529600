"""Accepting or rejecting URLs by rules, and by character language models where no rule fits.

URLs that rules decide train two variable-order Markov models, one of accepted and one of
rejected URLs.  Any other URL is judged by the difference of its log-likelihoods per
character, against a threshold calibrated on the URLs that rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.sources.tables import staged

#: (host, path, verdict).  A rule covers its host and all subdomains, for paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Characters of context in the longest model, and the weight of the next shorter one in it.
CONTEXT = 3
BACK_OFF = 2.0
ALPHABET = 40

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path); both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null if none fits."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log-likelihood of the last character after the others, accepted minus rejected.

    The estimate after k characters mixes in the one after k - 1, down to equal chances, so a
    context never seen falls back to a shorter one.
    """
    ratio = {}
    for name in ("accepted", "rejected"):
        p = F.lit(1.0 / ALPHABET)
        for k in range(1, CONTEXT + 1):
            seen = F.sum(name).over(Window.partitionBy(F.expr(f"right(gram, {k + 1})")))
            context = F.sum(name).over(Window.partitionBy(F.expr(f"left(right(gram, {k + 1}), {k})")))
            p = (seen + BACK_OFF * p) / (context + BACK_OFF)
        ratio[name] = F.log(p)
    return grams.select("gram", (ratio["accepted"] - ratio["rejected"]).alias("ratio"))


def _threshold(scores: DataFrame) -> float | None:
    """Where a score is as many standard deviations from accepted as from rejected URLs; None without both."""
    spread = lambda n: (F.sum(F.col("score") * F.col(n)) / F.nullif(F.sum(n), F.lit(0)),
                        F.sum(F.col("score") * F.col("score") * F.col(n)) / F.nullif(F.sum(n), F.lit(0)))
    good, good2, bad, bad2 = scores.agg(*spread("accepted"), *spread("rejected")).first()
    if good is None or bad is None:
        return None
    a, b = max(good2 - good * good, 1e-12) ** 0.5, max(bad2 - bad * bad, 1e-12) ** 0.5
    return (good * b + bad * a) / (a + b)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the models'.
    ``score`` is the whole URL's log-likelihood difference per character less the threshold; without
    decided URLs to learn from it is 0, which allows.  A fifth of the decided URLs is held back from
    the models and sets the threshold; where it lacks accepted or rejected ones, all decided URLs do.
    Digits count as one character in the models.  Columns already named like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "score")
    # The page's own columns travel in one struct, so that none can clash with those made here.
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in new]
    source = pages.select(F.struct(*kept, F.lit(None).alias("")).alias("page"), F.col(url).cast("string").alias("_url"))
    host, path = url_parts(F.col("_url"))
    source = source.withColumn("host", host).withColumn("path", path)
    source = source.withColumn("choice", matching_rule(F.col("host"), F.col("path"), rules))
    shape = F.translate(F.coalesce("_url", F.lit("")), _CAPITALS + "123456789", _SMALL + "0" * 9)
    shape = F.regexp_replace(shape, r"[^a-z0./_?#=&:%+-]", "*")
    source = source.withColumn("shape", F.concat(F.lit("^" * CONTEXT), shape, F.lit("$"))).withColumn("key", F.md5("shape"))

    shapes = staged(source.groupBy("key").agg(F.first("shape").alias("shape"), *(F.count(F.when(F.col("choice.verdict") == v, 1)).alias(n)
                                              for v, n in (("allow", "accepted"), ("block", "rejected")))), "urls")
    held = F.conv(F.substring("key", 1, 4), 16, 10).cast("int") % 5 == 0
    # A look-ahead matches at every character, so all overlapping pieces come from one pass over the URL.
    pieces = shapes.select("key", "accepted", "rejected", held.alias("held"),
                           F.explode(F.regexp_extract_all("shape", F.lit(f"(?=(.{{{CONTEXT + 1}}}))"), F.lit(1))).alias("gram"))
    learned = lambda n: F.sum(F.when(F.col("held"), 0).otherwise(F.col(n))).alias(n)
    grams = pieces.groupBy("gram").agg(learned("accepted"), learned("rejected"))
    scores = staged(pieces.join(_log_ratios(grams), "gram").groupBy("key", "held")
                    .agg(F.avg("ratio").alias("score"), F.first("accepted").alias("accepted"), F.first("rejected").alias("rejected")), "scores")

    threshold = _threshold(scores.filter("held"))
    threshold = _threshold(scores) if threshold is None else threshold
    judged = source.join(scores.select("key", (F.col("score") - F.lit(threshold or 0.0)).alias("score")), "key")
    verdict = F.coalesce(F.col("choice.verdict"), F.when(F.col("score") >= 0, "allow").otherwise("block"))
    return judged.select(*(F.col(f"page.`{c}`") for c in pages.columns if c not in new), "host", "path",
                         F.col("choice.rule").alias("rule"), verdict.alias("verdict"), "score")
