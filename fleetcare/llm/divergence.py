"""How far the words of one source are from those of the others.

Texts are cut at white space into chunks, which repeat far more often than documents do. Chunks are
counted per document, each distinct chunk of a language is taken apart into terms once, and a join
carries the terms back to the counts. Counts travel as one row per chunk and slab of documents. The
row names single documents only while they are fewer than a term needs to count; the term of a more
frequent chunk is known to count, and its occurrences are summed per source at once. A word that every
document holds so costs one short row per slab.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches
from fleetcare.session import run_dir

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000

# A place is one number: group, document within the slab, occurrences.
GROUP_BITS, DOC_BITS, COUNT_BITS = 18, 15, 30
NO_DOC = (1 << DOC_BITS) - 1
SLAB_ROWS = NO_DOC
SLAB_BYTES = 12 << 20  # of text, but at least one document

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
INKED = ~np.isin(BYTES, [9, 10, 11, 12, 13, 32])


def count_chunks(texts: pa.Array, groups: np.ndarray, languages: np.ndarray, min_docs: int) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
    """The chunks of a slab of texts, one entry per chunk and language: chunk, language, number of
    documents and places. ``groups`` numbers the group of each text, ``languages`` that of each group."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    ink = INKED[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    edge = ends[(ends > 0) & (ends < len(data))]  # a text ends a chunk, too
    first[edge] = ink[edge]
    last[edge - 1] = ink[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    chunks = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LOWER[data[ink]])]).dictionary_encode()

    order = np.argsort(languages[groups] * (1 << GROUP_BITS) + groups, kind="stable")  # by language, then group
    rank = np.empty(len(groups), np.int64)
    rank[order] = np.arange(len(groups))
    doc = np.repeat(rank, np.diff(np.searchsorted(start, ends)))
    seen, n = np.unique(chunks.indices.to_numpy().astype(np.int64) * len(groups) + doc, return_counts=True)
    chunk, doc = seen // len(groups), seen % len(groups)
    group = groups[order][doc]
    language = languages[group]

    new_row = np.ones(len(seen), bool)
    new_row[1:] = (chunk[1:] != chunk[:-1]) | (language[1:] != language[:-1])
    rows = np.flatnonzero(new_row)
    docs = np.diff(np.append(rows, len(seen)))
    frequent = np.repeat(docs >= min_docs, docs)
    new_place = new_row | ~frequent
    new_place[1:] |= group[1:] != group[:-1]
    at = np.flatnonzero(new_place)
    places = (group[at] << (DOC_BITS + COUNT_BITS)) + (np.where(frequent, NO_DOC, doc)[at] << COUNT_BITS) + (np.add.reduceat(n, at) if len(at) else n)
    lists = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(at, rows), len(at)).astype(np.int32)), pa.array(places.astype(np.int64)))
    return chunks.dictionary.take(pa.array(chunk[rows])), language[rows], docs, lists


def slabs(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded size, so that counting takes little memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        room = (sizes[begin - 1] if begin else 0) + SLAB_BYTES
        end = min(max(int(np.searchsorted(sizes, room, "right")), begin + 1), begin + SLAB_ROWS)
        yield batch.slice(begin, end - begin)
        begin = end


def chunk_places(docs: DataFrame, groups: list[tuple[str, str]], min_docs: int) -> DataFrame:
    """``language``, ``chunk``, ``slab``, ``docs`` and ``places`` of every slab of ``docs`` (columns
    ``lang``, ``source``, ``text``)."""
    names = sorted({lang for lang, _ in groups})
    languages = np.array([names.index(lang) for lang, _ in groups], np.int64)

    def run(batches):
        numbers, slab = {group: i for i, group in enumerate(groups)}, TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in slabs(whole, 2):
                own = np.array([numbers[g] for g in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
                chunk, language, n, places = count_chunks(batch.column(2), own, languages, min_docs)
                found = pa.RecordBatch.from_arrays(
                    [pa.array(language.astype(np.int32)), chunk.cast(pa.large_string()).cast(pa.string()), pa.array(np.full(len(n), slab)), pa.array(n.astype(np.int64)), places],
                    names=["language", "chunk", "slab", "docs", "places"],
                )
                for at in range(0, found.num_rows, 50_000):
                    yield found.slice(at, 50_000)
                slab += 1

    return map_batches(docs, run, "language int, chunk string, slab long, docs long, places array<long>")


def term_counts(docs: DataFrame, groups: list[tuple[str, str]], path: str, min_docs: int = 10) -> DataFrame:
    """Occurrences ``n`` of each term in each group, for terms in at least ``min_docs`` documents of
    their language: ``language``, ``term``, ``grp``, ``n``. Intermediate tables are stored at ``path``."""
    spark = docs.sparkSession
    chunk_places(docs, groups, min_docs).write.option("compression", "zstd").parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    distinct = places.groupBy("language", "chunk").agg(F.sum("docs").alias("docs"))
    distinct.select("*", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term")).write.option("compression", "zstd").parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")

    # The most frequent chunk of a term gives the fewest documents it can have, their sum the most.
    likely = vocabulary.groupBy("language", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most")).filter(F.col("most") >= min_docs)
    wanted = vocabulary.join(likely, ["language", "term"]).select("language", "chunk", "term", (F.col("least") >= min_docs).alias("sure"))
    hits = places.join(wanted, ["language", "chunk"]).select("language", "term", "sure", "slab", F.explode("places").alias("place"))
    doc = F.shiftright("place", COUNT_BITS).bitwiseAND(F.lit(NO_DOC))
    per_doc = hits.groupBy(
        "language", "term", "sure", F.shiftright("place", DOC_BITS + COUNT_BITS).cast("int").alias("grp"),
        F.when(~F.col("sure"), F.struct("slab", doc.alias("doc"))).alias("doc"),
    ).agg(F.sum(F.col("place").bitwiseAND(F.lit((1 << COUNT_BITS) - 1))).alias("n"))
    per_group = per_doc.groupBy("language", "term", "sure", "grp").agg(F.sum("n").alias("n"), F.count("doc").alias("docs"))
    in_language = F.sum("docs").over(Window.partitionBy("language", "term"))
    per_group.withColumn("docs", in_language).filter(F.col("sure") | (F.col("docs") >= min_docs)).select("language", "term", "grp", "n").write.option("compression", "zstd").parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/counts")


def share(n: str, total: str, terms: str) -> str:
    """A smoothed share in billionths, at least 1 (decimals hold the product)."""
    return f"CAST(1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(19, 0)) DIV CAST({total} + 2 * {terms} AS DECIMAL(19, 0)) AS BIGINT)"


def apart(p: str, q: str) -> str:
    """How much two shares of a term differ."""
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


#: Sums over all terms of a language for each two sources, without visiting terms that both lack.
#: ``zero`` is the share of a term that a source lacks: terms of one side are first compared with the
#: other side's zero share, then terms of both sides are put right.
PAIRS_SQL = f"""
WITH alone AS (
    SELECT a.lang, a.source AS a, b.source AS b, sum(a.terms * ({apart('a.p', 'b.zero')} - {apart('a.zero', 'b.zero')})) AS value
    FROM (SELECT lang, source, zero, p, count(*) AS terms FROM {{shares}} GROUP BY lang, source, zero, p) a
    JOIN {{groups}} b ON a.lang = b.lang AND a.source <> b.source
    GROUP BY ALL
), listed AS (
    SELECT lang, collect_list(struct(source, p, zero)) AS found FROM {{shares}} GROUP BY lang, term
), left_side AS (
    SELECT lang, found, explode(found) AS a FROM listed
), both_sides AS (
    SELECT lang, a, explode(filter(found, f -> f.source > a.source)) AS b FROM left_side
), together AS (
    SELECT lang, a.source AS a, b.source AS b,
           sum({apart('a.p', 'b.p')} - {apart('a.p', 'b.zero')} - {apart('a.zero', 'b.p')} + {apart('a.zero', 'b.zero')}) AS value
    FROM both_sides GROUP BY ALL
), parts AS (
    SELECT lang, a, b, value FROM alone UNION ALL SELECT lang, b, a, value FROM alone
    UNION ALL SELECT lang, a, b, value FROM together UNION ALL SELECT lang, b, a, value FROM together
    UNION ALL
    SELECT a.lang, a.source, b.source, CASE WHEN a.terms > 0 THEN a.terms * {apart('a.zero', 'b.zero')} ELSE 0 END
    FROM {{groups}} a JOIN {{groups}} b ON a.lang = b.lang AND a.source <> b.source
)
SELECT lang, a AS source, 'pair' AS part, b AS item, CAST(sum(value) AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, a ORDER BY sum(value) DESC, b) AS INT) AS rank
FROM parts GROUP BY lang, a, b
"""

TERMS_SQL = f"""
SELECT * FROM (
    SELECT lang, source, 'term' AS part, term AS item, {apart('p', 'q')} AS value,
           CAST(row_number() OVER (PARTITION BY lang, source ORDER BY {apart('p', 'q')} DESC, term) AS INT) AS rank
    FROM {{shares}} WHERE p > q
) WHERE rank <= {{top}}
"""


def audit_sources(docs: DataFrame, path: str, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty, repeated rows as further
    documents, and other columns for nothing. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: part ``pair`` has the difference to every other source of the language,
    part ``term`` the ``top`` terms that the source uses more than its language does. An empty table
    gives no rows. The sources are listed on the driver: the result has a row for each two of them."""
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    if len(groups) >= 1 << GROUP_BITS:
        raise ValueError(f"{len(groups)} sources are too many to compare with each other")
    counts = term_counts(docs, groups, path, min_docs)
    names = spark.createDataFrame([(i, *group) for i, group in enumerate(groups)], "grp int, lang string, source string")
    counts = names.join(counts, "grp").select("lang", "source", "term", "n")
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = names.join(kept, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
    sources = sources.select("lang", "source", "terms", "lang_total", "total", F.when(F.col("terms") > 0, F.expr(share("0", "total", "terms"))).alias("zero"))
    sources.write.option("compression", "zstd").parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")

    in_language = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    shares = counts.join(in_language, ["lang", "term"]).join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "zero", F.expr(share("n", "total", "terms")).alias("p"), F.expr(share("lang_n", "lang_total", "terms")).alias("q")
    )
    shares.write.option("compression", "zstd").parquet(f"{path}/shares")
    shares = spark.read.parquet(f"{path}/shares")
    return spark.sql(PAIRS_SQL, shares=shares, groups=sources).unionByName(spark.sql(TERMS_SQL, shares=shares, top=top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of all documents compared, language by language."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "divergence"))
