"""Drop long lines that many documents share.

A line's key is hashed once, and the hashes are stored range-partitioned with a secondary sort by
document and position. Equal lines so lie next to each other, and a line that a third of all documents
hold still spreads over many partitions. Each partition counts the documents of its lines, and only
these counts are added up across partitions. The result says which lines of a document stay as a
compressed bitmap; no text is moved for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.llm.expressions import let
from fleetcare.operators.partitions import partitions_for
from fleetcare.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = 64  # lines per word of a bitmap


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\v\f\r")), UPPER, LOWER)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each document that loses lines: ``doc``, ``text_hash`` and ``bitmap``.

    A line is dropped if its key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents, except in the largest document id that holds it, which keeps all of its
    places. The bitmap is a map from the number of a 64-line word to the bits of its dropped lines;
    words that keep every line are left out. Documents are told apart by id and text hash, so
    repeated rows share one bitmap; a null id counts as one document, smaller than any other."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "line_dedup")
    lines = (
        docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.transform(lines_of(F.col(text_col)), line_key)).alias("pos", "key"))
        .filter(F.length("key") >= min_chars)
        .select("doc", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    order = ["h1", "h2", "doc"]
    lines.repartitionByRange(partitions_for(docs), *order).sortWithinPartitions(*order, "pos").withColumn("part", F.spark_partition_id()).write.parquet(path)
    lines = spark.read.parquet(path)
    # A document's copies of a line never lie in two partitions, so the partitions' counts add up.
    counts = lines.groupBy("part", "h1", "h2").agg(F.count_distinct(F.struct("doc")).alias("n"), F.max("doc").alias("last"))
    line = Window.partitionBy("h1", "h2")
    common = counts.select("part", "h1", "h2", F.sum("n").over(line).alias("n_docs"), F.max("last").over(line).alias("keeper")).filter(F.col("n_docs") >= min_docs)
    dropped = lines.join(common.drop("n_docs"), ["part", "h1", "h2"]).filter(~F.col("doc").eqNullSafe(F.col("keeper")))
    bit = F.expr(f"shiftleft(1L, cast(pos % {WORD} as int))")
    words = dropped.groupBy("doc", "text_hash", F.floor(F.col("pos") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the document as the struct ``row``, its ``kept`` lines as one text,
    ``n_lines`` before dropping and ``n_dropped``."""
    rows = docs.select(F.struct("*").alias("row"))
    id_, text = F.col("row")[id_col].cast("long"), F.col("row")[text_col]
    joined = rows.join(bitmaps, id_.eqNullSafe(F.col("doc")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    lines = lines_of(text)
    words = F.transform(F.sequence(F.lit(0), F.floor(F.size(lines) / WORD).cast("int")), lambda w: F.coalesce(F.col("bitmap")[w], F.lit(0).cast("long")))
    stay = let(words, lambda bits: F.filter(lines, lambda _, i: F.getbit(bits[F.floor(i / WORD).cast("int")], i % WORD) == 0))
    dropped = F.aggregate(F.map_values("bitmap"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "row", F.when(F.col("bitmap").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(stay, "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the same columns, the lines that many documents share taken out of the text."""
    marked = apply_bitmaps(docs, keep_bitmaps(docs, id_col, text_col, min_chars, min_docs), id_col, text_col)
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row")[text_col])
    return marked.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = apply_bitmaps(docs, keep_bitmaps(docs))
    return marked.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
