"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders. Windows of
template words are hashed and joined with those of the benchmark, and so are windows of the words as
they stand, for copies in other letter case and items full of numbers or names. Each match says how
consistently the item's values map to those of the document. They need not map one to one: equal
numbers of a question often count different things, and a copy may change only one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.expressions import let

WINDOW = 8  # words that must match in a row; all words of shorter items
LEAST_WORDS = 4  # words besides placeholders that a template window must hold
ENOUGH_WORDS = 6  # equal words in one window that make a leak by themselves
ENOUGH_WINDOWS = 4  # matched windows that make a leak whatever their values
ENOUGH_SHARE = 0.5  # share of an item's windows that does so too, if it is two windows at least
CONSISTENT = 0.5  # how consistently values must map if the match rests on placeholders
SHORTEST = 3  # words of the shortest item whose verbatim copy is a leak
FILTER_WORDS = 1 << 16  # most 64-bit words of the filter on windows (512 KB)
#: Units of measure that follow a number.
UNITS = "km|m|cm|mm|kg|g|mg|lb|oz|l|ml|s|ms|min|h|mph|kmh|usd|eur|gbp|dollars?|euros?|pounds?|cents?|miles?|feet|inches|meters?|metres?|hours?|minutes?|seconds?|days?|weeks?|months?|years?"
NUMBER, NAME, UNIT = MARKS = "\x01\x02\x03"  # each stands before the value it marks
#: Characters that separate words as a space does.
SPACES = "\t\n\x0b\f\r\x85\xa0\u2007\u2009\u2028\u2029\u202f\u3000"


def marked_words(text: Column) -> Column:
    """A text's words in lower case, with a mark before each number, name and unit. A name is a
    capitalised word that follows one in lower case without punctuation between them."""
    plain = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), MARKS + SPACES, " " * len(MARKS + SPACES)), "  +", " ")
    named = F.regexp_replace(plain, r"(?<=\p{Ll} )(?=\p{Lu}\p{Ll})", NAME)
    numbered = F.regexp_replace(named, r"(?<![\p{L}\p{N}.,])(?=\p{N})", NUMBER)
    measured = F.regexp_replace(numbered, rf"(?i)(?<=\p{{N}}) ?(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", " " + UNIT)
    marked = F.lower(F.when(plain.rlike(r"\p{N}"), measured).otherwise(named))
    # Points and commas stay inside of numbers only.
    return F.trim(F.regexp_replace(F.regexp_replace(marked, r"[.,]+(?!\p{N})", " "), r"[^\p{L}\p{N}.,\x01-\x03]+", " "))


def template(marked: Column) -> Column:
    """Marked words without the values of numbers, names and units."""
    return F.regexp_replace(marked, r"([\x01-\x03])[^ ]*", "$1")


def literal(marked: Column) -> Column:
    """Marked words without their marks."""
    return F.translate(marked, MARKS, "")


def windows_of(text: Column, sizes: list[int], likely: Callable[[Column], Column] | None = None) -> Column:
    """Place, hash and ``ends`` of all windows of so many words each. ``ends`` mixes the hashes of the
    first and the last word. If ``likely`` is given, only windows whose ``ends`` and hash pass it."""
    none = F.array().cast("array<struct<pos:int,ends:bigint,hash:bigint>>")

    def windows(words: Column, n: int) -> Column:
        ends = lambda i: F.shiftleft(F.get(words, i), 1).bitwiseXOR(F.get(words, i + (n - 1)))
        places = F.sequence(F.lit(0), F.size(words) - n)
        # Most windows fall out by their ends, before their words are copied and hashed.
        places = F.filter(places, lambda i: likely(ends(i))) if likely else places
        found = F.transform(places, lambda i: F.struct(i.alias("pos"), ends(i).alias("ends"), F.xxhash64(F.slice(words, i + 1, n)).alias("hash")))
        return F.when(F.size(words) >= n, F.filter(found, lambda w: likely(w["hash"])) if likely else found)

    words = F.transform(F.split(text, " "), lambda word: F.xxhash64(word))
    return let(words, lambda words: F.concat(*[F.coalesce(windows(words, n), none) for n in sizes]))


def window_filter(asked: DataFrame) -> Callable[[Column], Column]:
    """A test that all hashes and ends of the benchmark's windows pass, and few other numbers: their
    places in an array of bits. The array grows with the benchmark up to ``FILTER_WORDS``; beyond that
    it lets more windows through to the join, which alone decides."""
    windows = asked.select("hash", "ends").distinct()
    size = min(max(1 << windows.count().bit_length(), 1 << 13), FILTER_WORDS)
    word = lambda number: F.shiftright(number, 6).bitwiseAND(F.lit(size - 1)).cast("int")
    bit = lambda number: number.bitwiseAND(F.lit(63)).cast("int")
    numbers = windows.select(F.explode(F.array("hash", "ends")).alias("number"))
    bits = np.zeros(size, np.int64)
    for r in numbers.groupBy(word(F.col("number")).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("number")))).alias("bits")).collect():
        bits[r["word"]] = r["bits"]
    array = F.lit(bits)
    return lambda number: F.getbit(F.get(array, word(number)), bit(number)) == 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains a part of: the document's id,
    ``item_id``, ``n_windows`` matched, ``share`` of the item's windows, ``exact``: whether all
    slot values are those of the item, and ``consistent``: the distinct values on the side that has
    fewer, over the distinct pairs of an item's and the document's value. It is 1 if values map one to
    one, or if there are none, and falls as one value stands for several.

    Items of fewer than ``WINDOW`` words are one window. Texts and items that are null or have no word
    match nothing. Repeated rows and rows that share an id give one row. Windows of mostly placeholders
    only match with the item's own values."""
    return match_items(docs, benchmark, id_col, text_col, item_col, item_text_col).drop("n_same")


def match_items(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``find_leaks`` with ``n_same``: the most equal words, values included, in one window."""
    items = benchmark.select(F.col(item_col).alias("item_id"), marked_words(F.col(item_text_col)).alias("marked")).filter("marked != ''").distinct()
    items = items.withColumn("size", F.least(F.size(F.split("marked", " ")), F.lit(WINDOW)))
    sizes = [r["size"] for r in items.select("size").distinct().collect()] or [WINDOW]
    windows = lambda text: F.coalesce(*[F.when(F.col("size") == n, windows_of(text, [n])) for n in sizes])
    words_at = lambda text: F.slice(F.split(text, " "), F.col("w.pos") + 1, F.col("size"))
    entries = lambda kind, text: items.select("item_id", "marked", "size", F.explode(windows(text)).alias("w")).select(
        "item_id", F.col("w.pos").alias("item_pos"), F.col("w.hash").alias("hash"), F.col("w.ends").alias("ends"), words_at(literal(F.col("marked"))).alias("item_words"),
        F.transform(words_at(F.col("marked")), lambda w: w.rlike(r"^[\x01-\x03]")).alias("item_slots"),
    ).filter(kind)
    asked = entries(F.size(F.filter("item_slots", lambda slot: ~slot)) >= LEAST_WORDS, template(F.col("marked"))).union(entries(F.lit(True), literal(F.col("marked")))).distinct()
    likely = window_filter(asked)
    texts = docs.select(F.col(id_col).alias("doc"), marked_words(F.col(text_col)).alias("marked"))
    # Without marks, both kinds of windows are the same.
    found = lambda text: windows_of(text, sizes, likely)
    marked = F.col("marked")
    both = F.when(marked.rlike(r"[\x01-\x03]"), F.concat(found(template(marked)), found(literal(marked)))).otherwise(found(marked))
    hits = (
        texts.select("doc", "marked", both.alias("windows"))
        # An inner explode would have the optimizer test first whether there are windows, and so make
        # them twice.
        .select("doc", F.split(literal(marked), " ").alias("words"), F.explode_outer("windows").alias("w"))
        .filter(F.col("w.hash").isNotNull())
        .select("doc", F.col("w.pos").alias("pos"), F.col("w.hash").alias("hash"), F.slice("words", F.col("w.pos") + 1, WINDOW).alias("doc_words"))
    )
    matched = hits.join(asked.drop("ends"), "hash").withColumn("shift", F.col("pos") - F.col("item_pos"))
    same = F.size(F.filter(F.arrays_zip("item_words", "doc_words"), lambda p: p["item_words"] == p["doc_words"]))
    aligned = F.filter(F.arrays_zip("item_words", "doc_words", "item_slots"), lambda p: p["item_slots"])
    values = F.transform(aligned, lambda p: F.struct(p["item_words"].alias("item"), p["doc_words"].alias("doc")))
    # One copy of an item lies at one shift.
    copies = matched.withColumn("same", same).withColumn("values", values).groupBy("doc", "item_id", "shift").agg(
        F.countDistinct("item_pos").alias("n_windows"), F.bool_and(F.col("same") == F.size("item_words")).alias("exact"), F.max("same").alias("n_same"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
    )
    distinct = lambda side: F.size(F.array_distinct(F.col(f"values.{side}")))
    copies = copies.withColumn("consistent", F.when(F.size("values") == 0, 1.0).otherwise(F.least(distinct("item"), distinct("doc")) / F.size("values")))
    totals = asked.groupBy("item_id").agg(F.countDistinct("item_pos").alias("of"))
    return (
        copies.groupBy("doc", "item_id").agg(F.max("n_windows").alias("n_windows"), F.bool_or("exact").alias("exact"), F.max("n_same").alias("n_same"), F.max_by("consistent", F.struct("n_windows", "consistent")).alias("consistent"))
        .join(totals, "item_id")
        .select(F.col("doc").alias(id_col), "item_id", "n_windows", (F.col("n_windows") / F.col("of")).alias("share"), "exact", "consistent", "n_same")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain benchmark questions.

    One window of common words around placeholders also stands in ordinary sentences. A document
    only goes if ``ENOUGH_WORDS`` words of a window are equal, if ``ENOUGH_WINDOWS`` windows or
    ``ENOUGH_SHARE`` of the item match and their values map consistently enough, or if it holds a short item of ``SHORTEST`` words or more verbatim."""
    several = (F.col("n_windows") >= ENOUGH_WINDOWS) | (F.col("n_windows") > 1) & (F.col("share") >= ENOUGH_SHARE)
    sure = (F.col("n_same") >= ENOUGH_WORDS) | several & (F.col("consistent") >= CONSISTENT) | F.col("exact") & (F.col("n_same") >= SHORTEST)
    leaks = match_items(docs, benchmark, id_col, text_col).filter(sure).select(F.col(id_col).alias("_leak")).distinct()
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col("_leak")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain questions of the benchmark, and which."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
