"""Encode documents with a byte-level BPE tokenizer, reusing the ids of text that documents share.

A text is cut wherever a rolling hash over its last characters hits a pattern, so that equal
passages are cut alike wherever they stand. Each chunk is encoded once and remembered. Ids around a
cut can differ from those of the whole text; there the end of one chunk and the start of the next
are encoded again together, over a growing stretch, until it ends where both sides split anyway.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches

WINDOW = 12  # characters under the rolling hash
CHUNK = 1024  # characters that a chunk has on average
BASE, MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)
REMEMBERED = 24_000_000  # characters of chunks, and of words, that a task remembers

LETTER = "0-9A-Za-zÀ-ÖØ-öø-ɏぁ-ゖァ-ヺ一-龥"
#: Between these the tokenizer always splits, whatever stands before and after.
SPLIT = re.compile(rf"(?<=[{LETTER}])(?=[\s,.;:!?。，、])")
BLANKS = re.compile(r"\s ")
BEFORE_BLANK = re.compile(r"(?<=\S)(?= )")
#: What the tokenizer's model takes at a time in plain text: letters, digits or signs, maybe after a
#: blank, and single line ends.
PLAIN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\n(?=\S)")


def byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def cuts(text: str) -> list[int]:
    """Where the chunks of a text start, and its length."""
    if len(text) <= WINDOW:
        return [0, len(text)] if text else [0]
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    size = len(codes) - WINDOW + 1
    rolling = np.zeros(size, np.uint32)
    for i in range(WINDOW):
        rolling *= BASE
        rolling += codes[i : i + size]
    hits = np.flatnonzero((rolling * MIX) >> np.uint32(8) & np.uint32(CHUNK - 1) == 0) + WINDOW
    return [0, *hits[hits < len(codes)].tolist(), len(codes)]


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, equal to those of the tokenizer."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or rules.get("normalizer") or rules["model"].get("dropout"):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer that splits text by the usual pattern and leaves it as it is")
        if any(SPLIT.search(t["content"]) or re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]):
            raise ValueError(f"{path} has special tokens that reach over blanks or punctuation")
        self.special = re.compile("|".join([re.escape(t["content"]) for t in rules["added_tokens"]]) or "(?!)")
        self.signs, self.model = byte_signs(), self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.word_chars = self.chunk_chars = 0

    def word(self, text: str) -> bytes:
        """Ids of a stretch that stands between places where the tokenizer splits."""
        ids = self.words.get(text)
        if ids is None:
            parts = PLAIN.findall(text)
            if sum(map(len, parts)) != len(text) or self.special.search(text):
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif len(parts) > 1:
                ids = b"".join(map(self.word, parts))
            else:
                signs = text.encode().decode("latin-1").translate(self.signs)
                ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(signs)])
            self.word_chars += len(text) + 50
            if self.word_chars > REMEMBERED:
                self.words, self.word_chars = {}, 0
            self.words[text] = ids
        return ids

    def stretch(self, text: str) -> bytes:
        """Ids of a longer stretch, word by word: a run of white space always starts a new token."""
        if BLANKS.search(text):
            return b"".join(map(self.word, BEFORE_BLANK.split(text)))
        first, *others = text.split(" ")
        known, ids = self.words, [self.word(first)] if first else []
        for other in others:
            other = " " + other
            ids.append(known.get(other) or self.word(other))
            known = self.words
        return b"".join(ids)

    def chunk(self, text: str) -> tuple[str, bytes, str] | None:
        """A chunk as its start, up to the first sure split, the ids from there to the last sure
        split, and the rest; None if it has no sure split."""
        if text in self.chunks:
            return self.chunks[text]
        found = None
        if first := SPLIT.search(text):
            last = first.start()
            for back in (64, len(text)):
                if later := [m.start() for m in SPLIT.finditer(text, max(last, len(text) - back))]:
                    last = later[-1]
                    break
            found = text[: first.start()], self.stretch(text[first.start() : last]) if last > first.start() else b"", text[last:]
        self.chunk_chars += 2 * len(text) + 200
        if self.chunk_chars > REMEMBERED:
            self.chunks, self.chunk_chars = {}, 0
        self.chunks[text] = found
        return found

    def encode(self, text: str) -> bytes:
        ids, seam = [], []
        places = cuts(text)
        for start, end in zip(places, places[1:]):
            part = text[start:end]
            found = self.chunk(part)
            if found is None:  # no agreement yet: the stretch to encode again grows
                seam.append(part)
                continue
            head, inner, tail = found
            ids += [self.stretch("".join([*seam, head])), inner]
            seam = [tail]
        return b"".join([*ids, self.stretch("".join(seam))])


class Decoder:
    """Texts of token ids, as the tokenizer decodes them with special tokens kept."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        values = {sign: b for b, sign in byte_signs().items()}
        self.pieces = {i: bytes([values[c] for c in t]) if all(c in values for c in t) else t.encode() for t, i in vocabulary.items()}

    def decode(self, ids: bytes) -> str:
        piece = self.pieces.get
        return b"".join([piece(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@functools.cache
def encoder(path: str) -> Encoder:
    """One for each Python worker. Workers outlive their tasks, which so have to ``forget``."""
    return Encoder(path)


@functools.cache
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_texts(rows: DataFrame, text_col: str, tokenizer: str) -> DataFrame:
    """``rows`` with their token ``ids`` (little-endian 32-bit numbers) in place of the text column.
    A null text counts as empty and has no ids; repeated rows stay repeated."""
    at = rows.columns.index(text_col)

    def run(batches):
        own = encoder(tokenizer)
        for batch in batches:
            ids = pa.array([own.encode(text.as_py() or "") for text in batch.column(at)], pa.binary())
            others = [(n, c) for i, (n, c) in enumerate(zip(batch.schema.names, batch.columns)) if i != at]
            yield pa.RecordBatch.from_arrays([*(c for _, c in others), ids], names=[*(n for n, _ in others), "ids"])
        own.forget()

    return map_batches(rows, run, rows.drop(text_col).schema.add("ids", "binary"))


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` stand for."""
    at = rows.columns.index("ids")

    def run(batches):
        own = decoder(tokenizer)
        for batch in batches:
            texts = pa.array([own.decode(ids.as_py()) for ids in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return map_batches(rows, run, rows.select("*").schema.add("text", "string"))


def token_round_trips(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests. ``tokenizer`` is a file, by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, "text", tokenizer), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
