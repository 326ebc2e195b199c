"""Accept or reject URLs by rules and, where no rule fits, by a character language-model ratio.

Two variable-order Markov models are counted over the URLs that the rules accept and reject. Orders
are blended by Witten-Bell smoothing: the more often a context was seen, the more it counts against
shorter ones. A URL's score is the difference of its log-likelihoods divided by its length; the
threshold is calibrated on rule-judged URLs that the models have not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.expressions import let
from fleetcare.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, start of the path); a rule holds for its host and all subdomains.
RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]
ORDER = 5  # characters in the longest gram
START = "\x02" * (ORDER - 1)
ALPHABET = 256
CLASSES = ("accepted", "rejected")


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered])


def windows_of(address: Column) -> Column:
    """For every character of an address and its end: the character after its longest context."""
    padded = F.concat(F.lit(START), address, F.lit("\x03"))
    return let(F.split(padded, ""), lambda signs: F.transform(F.sequence(F.lit(1), F.size(signs) - ORDER + 1), lambda i: F.array_join(F.slice(signs, i, ORDER), "")))


def gram_ratios(windows: DataFrame, training: DataFrame) -> DataFrame:
    """For each distinct ``window`` the logarithm of its last character's accepted to rejected
    likelihood. ``training`` has ``window`` and how often it was ``accepted`` and ``rejected``."""
    grams = training.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda k: F.right("window", k))).alias("gram"), *CLASSES)
    grams = grams.groupBy("gram").agg(*[F.sum(c).alias(c) for c in CLASSES])
    contexts = grams.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context"), F.length("gram").alias("order")).agg(
        *[F.sum(c).alias(f"{c}_seen") for c in CLASSES], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]
    )
    parts = windows.select("window", F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("order")).select(
        "window", "order", F.expr("right(window, order)").alias("gram"), F.expr("left(right(window, order), order - 1)").alias("context")
    )
    found = parts.join(grams, "gram", "left").join(contexts, ["context", "order"], "left")
    figures = [name for c in CLASSES for name in (c, f"{c}_seen", f"{c}_kinds")]
    wide = found.groupBy("window").agg(*[F.coalesce(F.sum(F.when(F.col("order") == k, F.col(f))), F.lit(0)).alias(f"{f}_{k}") for k in range(1, ORDER + 1) for f in figures])

    def blend(c: str) -> Column:
        def longer(shorter: Column, k: int) -> Column:
            count, seen, kinds = (F.col(f"{c}{part}_{k}") for part in ("", "_seen", "_kinds"))
            trust = F.when(seen > 0, kinds).otherwise(1)
            return (count + trust * shorter) / (seen + trust)

        return reduce(longer, range(1, ORDER + 1), F.lit(1.0 / ALPHABET))

    return wide.select("window", (F.log(blend("accepted")) - F.log(blend("rejected"))).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that fits or null, the ``verdict``
    and ``score``, the log-likelihood ratio per character above the threshold.

    Host and path of a null URL, or of one without ``://``, are empty. Pages with equal URLs get
    equal scores; a repeated page row is judged once for each time it occurs. With no accepted or
    no rejected URL to learn from, scores are 0 and unruled pages are allowed."""
    shared_dir(pages.sparkSession)  # checkpoints need it
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.coalesce(F.col(url_col), F.lit("")).alias("address")).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    distinct = judged.groupBy("address").agg(F.first("found.verdict").alias("known"))
    trained = F.col("known").isNotNull() & (F.crc32(F.col("address").cast("binary")) % 5 != 0)
    counted = distinct.select(
        (trained & (F.col("known") == "allow")).cast("int").alias("a"), (trained & (F.col("known") == "block")).cast("int").alias("r"), F.explode(windows_of(F.col("address"))).alias("window")
    ).groupBy("window").agg(F.coalesce(F.sum("a"), F.lit(0)).alias("accepted"), F.coalesce(F.sum("r"), F.lit(0)).alias("rejected"))
    ratios = gram_ratios(counted.select("window"), counted.filter("accepted + rejected > 0"))
    scores = (
        distinct.select("address", "known", F.explode(windows_of(F.col("address"))).alias("window")).join(ratios, "window")
        .groupBy("address").agg(F.first("known").alias("known"), F.avg("ratio").alias("raw")).checkpoint()
    )
    unseen = F.crc32(F.col("address").cast("binary")) % 5 == 0
    figures = [f(F.when(unseen & (F.col("known") == v), F.col("raw"))).alias(f"{n}_{v}") for v in ("allow", "block") for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]
    c = scores.agg(*figures, F.count_if(F.col("known") == "allow").alias("n_allow"), F.count_if(F.col("known") == "block").alias("n_block")).first()
    threshold = 0.0
    if c["mean_allow"] is not None and c["mean_block"] is not None:
        # As many of its own spreads from one class's mean as from the other's.
        a, b = c["spread_allow"] + 1e-9, c["spread_block"] + 1e-9
        threshold = (c["mean_allow"] * b + c["mean_block"] * a) / (a + b)
    score = F.col("raw") - F.lit(threshold) if c["n_allow"] and c["n_block"] else F.lit(0.0)
    return judged.join(scores.select("address", score.alias("score")), "address").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' URLs to accept: by the longest rule that fits, else by the language models."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
