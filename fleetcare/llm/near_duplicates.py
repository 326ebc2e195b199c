"""Find groups of near-duplicate documents by MinHash bands and odd sketches.

Documents with equal shingle sets count once. MinHash bands bring similar ones into common buckets.
Each document also has an odd sketch: a bitmap in which each of its MinHash samples flips one bit.
Two sketches differ in at most two bits for each sample in which the documents differ, so the
population count of their XOR estimates the similarity, for texts of any length. A second bitmap
folds the whole shingle set. It is no use for long texts, but for short ones it bounds the similarity
from above, closer than samples can. Only pairs that both let through are confirmed on full sets, and
first only as many as it takes to span each group: the pairs inside a group need not be listed. What
is then still apart is compared in full, so no link between buckets' members is lost.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches
from fleetcare.session import run_dir, shared_dir

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
SAMPLE_BITS, SET_BITS = 1024, 2048  # of the sketches of a document's samples and of its whole set
MISSED = 1e-7  # probability that the samples hide a link
BLOCK = 1024  # members of a bucket that are compared with each other in one go
CACHED_WORDS = 500_000
BANDS, ROWS = 32, 5


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words. A text of fewer words is one
    shingle; one without words has none."""
    words = text.translate(LOWER).split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    total = each[:count]
    for k in range(1, size):
        total = mixed(total * MIX[0] + each[k : k + count])
    return np.unique(total)


@functools.cache
def permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, count, np.uint64)


def min_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest values that ``count`` hash functions give a set."""
    a, b = permutations(count)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512, None] * a + b).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key per band of ``rows`` samples."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in (samples >> np.uint64(16)).reshape(bands, rows).T:
        keys = mixed(keys * MIX[0] + column)
    return keys.view(np.int64)


def parity(hashes: np.ndarray, bits: int) -> bytes:
    """A bitmap in which every hash flips one bit."""
    places = (hashes >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def odd_sketch(shingles: np.ndarray, samples: np.ndarray) -> bytes:
    """The odd sketch of a document's samples, then that of its whole set."""
    numbered = mixed(samples * MIX[0] + np.arange(len(samples), dtype=np.uint64))
    return parity(numbered, SAMPLE_BITS) + parity(shingles, SET_BITS)


@functools.cache
def differing_samples(samples: int, percent: int) -> int:
    """How many of the samples may differ before a similarity of ``percent`` is ruled out."""
    p, beyond = 1 - percent / 100, 0.0
    for n in range(samples, 0, -1):
        beyond += math.comb(samples, n) * p**n * (1 - p) ** (samples - n)
        if beyond > MISSED:
            return n
    return 0


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int, bands: int, rows: int) -> DataFrame:
    """Per document: ``id``, ``n`` shingles, ``sum`` and ``xor`` of their hashes (equal for equal
    sets), bucket keys and odd sketch."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            found: list[tuple] = []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), size, hashes)
                samples = min_hashes(s, bands * rows)
                found.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mixed(s), initial=np.uint64(0)).view(np.int64)), band_keys(samples, bands, rows) if len(s) else [], odd_sketch(s, samples)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array(list(values), kind) for values, kind in zip(zip(*found), types)] if found else [pa.array([], kind) for kind in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n", "sum", "xor", "keys", "sketch"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return map_batches(texts, run, "id long, n long, sum long, xor long, keys array<long>, sketch binary")


def similar_enough(common: np.ndarray | int, total: np.ndarray | int, percent: int):
    """Whether intersection / union reaches the threshold; ``total`` is the sum of both set sizes."""
    return 100 * common >= percent * (total - common)


def likely_links(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, samples: int, percent: int, span: bool) -> list[tuple[int, int]]:
    """Pairs of a bucket's members, of different groups, that their sketches let through: all of
    them, or with ``span`` just enough to connect what they connect."""
    pairs: list[tuple[int, int]] = []
    left = np.arange(len(ids))
    sampled, whole = np.split(sketches, [SAMPLE_BITS // 64], axis=1)
    most = 2 * differing_samples(samples, percent)
    waiting: list[int] = []
    while len(left):
        if waiting:
            i = waiting.pop()
        else:
            i, left = int(left[0]), left[1:]
        differing = np.bitwise_count(whole[left] ^ whole[i]).sum(axis=1, dtype=np.int64)
        total = sizes[left] + sizes[i]
        links = similar_enough((total - differing) // 2, total, percent) & ((groups[left] != groups[i]) | span)
        links &= np.bitwise_count(sampled[left] ^ sampled[i]).sum(axis=1, dtype=np.int64) <= most
        pairs += [(int(ids[i]), int(ids[j])) for j in left[links]]
        if span:
            waiting += left[links].tolist()
            left = left[~links]
    return pairs


def candidates(members: DataFrame, samples: int, percent: int, span: bool) -> DataFrame:
    """Distinct likely links ``a`` < ``b`` inside the buckets of ``members`` (``key``, ``n_members``,
    ``id``, ``group``, ``n``, ``sketch``). Large buckets are compared in pairs of blocks."""
    blocks = F.ceil(F.col("n_members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (
        members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "group", "n", "sketch")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")
    )

    def pairs_of(rows: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        table = pa.Table.from_batches(rows)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        return likely_links(table["id"].to_numpy(), table["group"].to_numpy(), table["n"].to_numpy(), sketches, samples, percent, span)

    def run(batches):
        last, waiting = None, []
        for batch in batches:
            places = np.stack([batch.column(i).to_numpy() for i in range(3)])
            starts = [0, *(np.flatnonzero((np.diff(places) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            pairs: list[tuple[int, int]] = []
            for start, end in zip(starts, starts[1:]):
                if end > start:
                    place = tuple(places[:, start])
                    if place != last and waiting:
                        pairs += pairs_of(waiting)
                        waiting = []
                    last = place
                    waiting.append(batch.slice(start, end - start))
            yield as_batch(pairs)
        if waiting:
            yield as_batch(pairs_of(waiting))

    def as_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        found = sorted({(min(p), max(p)) for p in pairs})
        return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

    return map_batches(dealt, run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Those of the pairs whose full shingle sets are similar enough."""

    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingle_set(t.as_py(), size, hashes).tobytes() for t in batch.column(1)], pa.binary())], names=["id", "shingles"])

    def check(batches):
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                common = len(left) + len(right) - len(np.union1d(left, right))
                linked.append(bool(similar_enough(common, len(left) + len(right), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).join(wanted, F.col("id") == F.col("wanted"), "left_semi")
    full = map_batches(texts, sets, "id long, shingles binary")
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(full.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return map_batches(both.select("a", "b", "left", "right"), check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """For every ``id`` in the links its ``group``: the smallest id that it is connected with.

    Labels spread along links and jump to their labels' labels until none changes."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group")).select("id", F.least("id", "group").alias("group")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        jump = labels.select(F.col("id").alias("group"), F.col("group").alias("far"))
        after = (
            labels.join(near, "id").join(jump, "group", "left")
            .select("id", F.least("group", "near", "far").alias("new"), "group").checkpoint()
        )
        labels = after.select("id", F.col("new").alias("group"))
        if after.filter("new < group").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id it is linked
    with, directly or through others) and ``kept`` (whether that is its own id).

    Documents are linked if their sets of ``size``-word shingles, in lower case, overlap by at least
    ``percent`` of their union. Texts of fewer words count as one shingle; null texts and texts
    without words have none and are linked with nothing. Rows without an id stand alone and are
    kept; rows that repeat an id count as one document if their texts are equal, and should not
    differ. With the defaults a link is missed with a probability below one in 100,000."""
    spark = docs.sparkSession
    shared_dir(spark)
    path = run_dir(spark, "near_duplicates")
    signatures(docs, id_col, text_col, size, bands, rows).write.parquet(path)
    signed = spark.read.parquet(path)
    sets = signed.filter("n > 0 and id is not null").groupBy("n", "sum", "xor").agg(F.min("id").alias("first")).checkpoint()
    firsts = signed.join(sets.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    placed = firsts.select("id", F.explode("keys").alias("key"))
    shared = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n_members")).filter("n_members > 1")
    members = placed.join(shared, "key").join(firsts.select("id", "n", "sketch"), "id").checkpoint()

    confirm = lambda pairs: confirmed(pairs.checkpoint(), docs, id_col, text_col, size, percent)
    links = confirm(candidates(members.withColumn("group", F.col("id")), bands * rows, percent, span=True)).checkpoint()
    groups = components(links)
    grouped = members.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    apart = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most").select("key")
    more = confirm(candidates(grouped.join(apart, "key", "left_semi"), bands * rows, percent, span=False)).checkpoint()
    if not more.isEmpty():
        groups = components(links.union(more))

    found = sets.join(groups.withColumnRenamed("id", "first"), "first", "left").select("n", "sum", "xor", F.coalesce("group", "first").alias("group"))
    return signed.select("id", "n", "sum", "xor").join(found, ["n", "sum", "xor"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("group", "id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, **options)
    dropped = found.filter(~F.col("kept")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col).cast("long") == F.col("_dropped"), "left_anti")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: sets of 3-word shingles that overlap by 85 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=85)
