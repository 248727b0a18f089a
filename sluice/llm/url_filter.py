"""Judge urls by rules, and the rest by how their characters run.

Rules allow or block hosts and paths. The urls that they decide teach two
models of character sequences, one of allowed and one of blocked urls. A model
gives each character a chance after the three before it; where it has seen
little after those three, it leans on the last two, one and none. What counts is the
difference of the two log-likelihoods per character. Some of the decided urls
teach nothing: the threshold lies between their two kinds, so it holds for
urls that the models have not seen.

All of it runs on built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.columns import ascii_lower, once
from sluice.session import written

#: (host, start of the path, verdict); a rule holds for the host and all its subdomains.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
CONTEXT = 3
_ALPHABET = 256
#: Column for the rest of a url from its first ``?`` or ``#``.
_AFTER = "_after_path"
#: Share of allowed urls below, and of blocked ones above, the two marks between which the threshold lies.
TAIL = 0.05
#: One in so many decided urls sets the threshold instead of teaching.
HELD_OUT = 4


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty for a null and without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.substring("url", F.instr("url", "://") + 3, F.length("url")))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(ascii_lower(host), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def with_rule(urls: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Add ``rule``, the longest rule that fits as host and path, and its ``decided`` verdict, else nulls."""
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
    by_length = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    pick = lambda value: F.coalesce(*[F.when(fits(r[0], r[1]), F.lit(value(r))) for r in by_length])
    return urls.withColumns({"rule": pick(lambda r: r[0] + r[1]), "decided": pick(lambda r: r[2])})


def held_out() -> Column:
    """Whether a url sets the threshold instead of teaching the models, by a hash of it."""
    return F.pmod(F.xxhash64("host", "path", _AFTER), F.lit(HELD_OUT)) == 0


def _grams(urls: DataFrame, *columns: str) -> DataFrame:
    """A row for each character of a url: ``gram`` is the character after its context."""
    padded = F.concat(F.lit("\n" * CONTEXT), "host", "path", _AFTER)
    cut = once(padded, lambda t: F.transform(F.sequence(F.lit(1), F.length(t) - CONTEXT), lambda i: F.substring(t, i, F.lit(CONTEXT + 1))))
    return urls.where(F.concat("host", "path", _AFTER) != "").select(*columns, F.explode(cut).alias("gram"))


def _by_order(grams: DataFrame, *columns: str) -> DataFrame:
    """Each gram with every length of context: ``context`` before ``ending`` = context and character."""
    orders = F.explode(F.transform(F.sequence(F.lit(0), F.lit(CONTEXT)), lambda k: F.struct(k.alias("k"), F.right("gram", k + 1).alias("ending"))))
    out = grams.select(*columns, orders.alias("o")).select(*columns, "o.*")
    return out.withColumn("context", F.left("ending", F.length("ending") - 1))


def character_model(taught: DataFrame, grams: DataFrame) -> DataFrame:
    """For each distinct gram, by how much allowed urls make it likelier than blocked ones, as a log10 ratio.

    Chances are smoothed after Witten and Bell: a context that was followed by
    ``t`` different characters ``n`` times gives ``t / (n + t)`` to the shorter context.
    """
    kinds = ("allow", "block")
    seen = taught.groupBy("gram").agg(*[F.sum((F.col("decided") == k).cast("bigint")).alias(k) for k in kinds])
    endings = _by_order(seen, *kinds).groupBy("k", "context", "ending").agg(*[F.sum(k).alias(k) for k in kinds])
    contexts = endings.groupBy("k", "context").agg(*[x for k in kinds for x in (F.sum(k).alias(f"{k}_n"), F.sum((F.col(k) > 0).cast("int")).alias(f"{k}_t"))])
    wanted = _by_order(grams.select("gram").distinct(), "gram")
    found = wanted.join(endings, ["k", "context", "ending"], "left").join(contexts, ["k", "context"], "left")

    def parts(kind: str) -> list[Column]:
        n, t = F.coalesce(f"{kind}_n", F.lit(0)), F.coalesce(f"{kind}_t", F.lit(0))
        return [F.when(n + t > 0, F.coalesce(kind, F.lit(0)) / (n + t)).otherwise(0.0).alias(f"{kind}_own"), F.when(n + t > 0, t / (n + t)).otherwise(1.0).alias(f"{kind}_rest")]

    steps = found.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("k", *parts("allow"), *parts("block")))).alias("steps"))
    chance = lambda kind: F.aggregate("steps", F.lit(1.0 / _ALPHABET), lambda p, s: s[f"{kind}_own"] + s[f"{kind}_rest"] * p)
    return steps.select("gram", (F.log10(chance("allow")) - F.log10(chance("block"))).alias("gain"))


def judge(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Add host, path, ``rule``, ``score`` (log10 ratio per character) and ``verdict`` to every page.

    Columns of these names are replaced. Rules see host and path, the models all
    that follows ``://``. Each distinct url teaches or is scored once, however
    many pages share it. A url with nothing after ``://`` scores 0. Where the held-out urls
    are all of one kind, or there are none, the threshold is 0.
    """
    keep = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "score", "verdict")]
    parts = with_parts(pages.select(*keep)).withColumn(_AFTER, F.coalesce(F.regexp_extract("url", r"^[\s\S]*?://[^?#]*([\s\S]*)", 1), F.lit("")))
    url = ["host", "path", _AFTER]
    urls = with_rule(parts.select(*url).distinct(), rules)
    grams = _grams(urls, *url, "decided")
    model = character_model(grams.where(F.col("decided").isNotNull() & ~held_out()), grams)
    scores = grams.join(model, "gram").groupBy(*url).agg(F.avg("gain").alias("score"))
    scored = written(urls.join(scores, url, "left").fillna({"score": 0.0}), "urls")
    mark = lambda kind, p: F.percentile_approx(F.when(F.col("decided") == kind, F.col("score")), p, 10_000)
    low, high = scored.where(held_out()).agg(mark("allow", TAIL), mark("block", 1 - TAIL)).first()
    threshold = 0.0 if low is None or high is None else (low + high) / 2
    verdict = F.coalesce("decided", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return parts.join(scored.withColumn("verdict", verdict).drop("decided"), url).select(*keep, "host", "path", "rule", "score", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by its characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")
