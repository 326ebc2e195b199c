"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths reaches the driver; its size is bounded by the sequence length.
Over it stands the configuration linear program: a configuration is a set of lengths that share a
sequence, and every piece must be covered. Multiplicative weights solve it: lengths that are covered
less than others weigh more, and a knapsack dynamic program finds the heaviest configuration that
fits. The solution uses configurations a fractional number of times. It is rounded to whole
sequences, and the few pieces left are placed by best fit. The resulting plan says where the n-th
piece of each length goes; Spark numbers the pieces.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches
from fleetcare.session import run_dir

PRICED_AT_ONCE = 96  # lengths that one knapsack chooses from
PLACED_BY_BEST_FIT = 2000  # pieces left for best fit
SHARPNESS = 4.0  # how fast the weight of a length falls as it is covered
WEIGHED = 0.01  # how far weights move the price of a length from its number of tokens
NOTHING = 1e-6  # pieces that count as none in fractional solutions

END = 1  # the token id that ends a document
CACHED = 500_000  # words, and parts, that a worker remembers
#: Runs that the tokenizer's model takes one at a time: letters, single digits and other signs.
RUN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")


def fill(lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The dearest choice of lengths, each at most ``counts`` times, that fits the capacity."""
    best = np.zeros(capacity + 1)
    items: list[tuple[int, int]] = []
    taken: list[np.ndarray] = []
    for length, price, count in zip(lengths.tolist(), prices.tolist(), counts.tolist()):
        left, times = min(count, capacity // length), 1
        while left:
            times = min(times, left)
            left -= times
            size = times * length
            better = best[: capacity + 1 - size] + times * price
            wins = better > best[size:]
            np.copyto(best[size:], better, where=wins)
            items.append((length, times))
            taken.append(wins)
            times *= 2
    chosen: dict[int, int] = {}
    room = int(np.argmax(best))
    for (length, times), wins in zip(reversed(items), reversed(taken)):
        size = length * times
        if room >= size and wins[room - size]:
            chosen[length] = chosen.get(length, 0) + times
            room -= size
    return chosen


def best_fit(lengths: list[int], capacity: int, plan: list[tuple[int, dict[int, int]]]) -> None:
    """Add pieces to a plan: largest first, each into the fullest single sequence with room, or a new one."""
    rooms = sorted((capacity - sum(length * n for length, n in choice.items()), at) for at, (times, choice) in enumerate(plan) if times == 1)
    for length in sorted(lengths, reverse=True):
        i = bisect_left(rooms, (length, -1))
        room, at = rooms.pop(i) if i < len(rooms) else (capacity, len(plan))
        if at == len(plan):
            plan.append((1, {}))
        plan[at][1][length] = plan[at][1].get(length, 0) + 1
        insort(rooms, (room - length, at))


def fractional_solution(counts: np.ndarray, capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """How often to use each configuration, as pairs of length and pieces, to cover ``counts[length]``
    pieces of every length exactly. Uses need not be whole."""
    left, solution = counts.astype(float), {}
    while True:
        present = np.flatnonzero(left)
        if len(present) == 0:
            return solution
        weights = np.exp(SHARPNESS * left[present] / counts[present])
        if len(present) > PRICED_AT_ONCE:
            heavy = np.argpartition(-weights * present, PRICED_AT_ONCE // 2)[: PRICED_AT_ONCE // 2]
            spread = np.linspace(0, len(present) - 1, PRICED_AT_ONCE // 2).astype(int)
            chosen = np.union1d(heavy, spread)
            present, weights = present[chosen], weights[chosen]
        # Large pieces weigh a little more, as small ones still fit in later.
        prices = present * (1 + WEIGHED * weights / weights.max() * (1 + present / capacity))
        choice = fill(present, prices, np.ceil(left[present] - NOTHING).astype(int), capacity)
        times = min(left[length] / count for length, count in choice.items())
        for length, count in choice.items():
            left[length] -= times * count
            if left[length] < NOTHING:
                left[length] = 0
        configuration = tuple(sorted(choice.items()))
        solution[configuration] = solution.get(configuration, 0) + times


def configurations(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences to build, as (how many, {length: pieces in each}); together they hold every piece.

    Uses of the fractional solution are rounded down, then up as long as there are pieces for it,
    the largest fractions first. If many pieces are left, they are solved anew."""
    left, plan = np.zeros(capacity + 1, np.int64), []
    for length, count in histogram.items():
        left[length] = count
    while left.any():
        solution = fractional_solution(left, capacity)
        whole = {choice: int(times + NOTHING) for choice, times in solution.items()}
        by_fraction = sorted((whole[choice] - times, choice) for choice, times in solution.items() if times - whole[choice] > NOTHING)
        for choice, times in [*whole.items(), *((choice, 1) for _, choice in by_fraction)]:
            times = min(times, *(int(left[length]) // count for length, count in choice))
            if times:
                plan.append((times, dict(choice)))
                for length, count in choice:
                    left[length] -= times * count
        if left.sum() <= PLACED_BY_BEST_FIT:
            rest = np.flatnonzero(left)
            best_fit(np.repeat(rest, left[rest]).tolist(), capacity, plan)
            break
    return plan


class Places:
    """Where the n-th piece of each length goes, as sorted runs of pieces in equal sequences."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]) -> None:
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        placed: dict[int, int] = {}
        sequence = 0
        for times, choice in plan:
            offset = 0
            for length, count in choice.items():
                first = placed.get(length, 0)
                runs.setdefault(length, []).append((first, count, sequence, offset))
                placed[length] = first + times * count
                offset += length * count
            sequence += times
        self.runs = {length: np.array(found, np.int64).T for length, found in runs.items()}

    def of(self, length: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ids and offsets of the pieces ``numbers`` (from 0) of one length."""
        first, count, sequence, offset = self.runs[length]
        run = np.searchsorted(first, numbers, "right") - 1
        at = numbers - first[run]
        return sequence[run] + at // count[run], offset[run] + at % count[run] * length


class TokenIds(dict):
    """Token ids of text parts without blanks or line feeds, as packed 32-bit numbers.

    The tokenizer drops white space, so a text's ids are those of its parts. Most parts are plain
    words, for which the tokenizer's model alone gives the same ids much faster."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {}

    def word(self, text: str) -> bytes:
        ids = self.words.get(text)
        if ids is None:
            if len(self.words) >= CACHED:
                self.words = {}
            found = self.model.tokenize(text if text.isascii() else text.encode("utf-8").decode("latin-1").translate(self.letters))
            ids = self.words[text] = b"".join([self.packed[token.id] for token in found])
        return ids

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        runs = RUN.findall(part)
        if sum(map(len, runs)) == len(part) and "<|" not in part:
            ids = b"".join([self.word(run.lower()) for run in runs])
        else:
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(part, add_special_tokens=False).ids])
        self[part] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.words = {}

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def token_ids(path: str) -> TokenIds:
    """One tokenizer for each Python worker. Workers outlive their tasks, which so have to ``forget``."""
    return TokenIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document's token ids: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, with ``keep_ids``, the ids themselves as little-endian 32-bit numbers."""
    end = struct.pack("<I", END)

    def run(batches):
        cache = token_ids(tokenizer)
        for batch in batches:
            rows: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": [], "ids": []}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = cache.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for name, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None)):
                        rows[name].append(value)
            types = dict(zip(rows, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())))
            yield pa.RecordBatch.from_arrays([pa.array(values, types[name]) for name, values in rows.items() if keep_ids or name != "ids"], names=[n for n in rows if keep_ids or n != "ids"])
        cache.forget()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(texts, run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (a table that reads the same each time) with ``sequence_id`` and ``offset``.

    Pieces of equal length are numbered in groups whose count and size both grow with the square
    root of the table, so that no length, however frequent, is numbered by one task."""
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = Places(configurations(histogram, capacity))
    groups = int(sum(histogram.values()) ** 0.5) + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n")).select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("number", F.row_number().over(inside) - 1).join(sizes, ["length", "group"]).select(*pieces.columns, (F.col("number") + F.col("before")).alias("number"))
    names = [*pieces.columns, "sequence_id", "offset"]
    at_length, at_number = names.index("length"), len(pieces.columns)

    def run(batches):
        for batch in batches:
            lengths, numbers = (batch.column(i).to_numpy() for i in (at_length, at_number))
            sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    sequences[rows], offsets[rows] = places.of(int(lengths[rows[0]]), numbers[rows])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences), pa.array(offsets)], names=names)

    return map_batches(numbered, run, ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and place their pieces in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Each
    document ends with the id 1; only documents longer than a sequence are cut. Returns one row per
    piece as ``tokenized_pieces`` does, with its ``sequence_id`` and ``offset`` there. A null text
    counts as empty (one piece of one token); repeated rows are each packed; an empty table gives
    no rows. The pieces are stored in the shared folder, as three steps read them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_dir(docs.sparkSession, "packing")
    tokenized_pieces(docs, tokenizer, capacity, id_col, text_col, keep_ids).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
