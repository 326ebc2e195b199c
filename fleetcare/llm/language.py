"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads each word's UTF-8 bytes forwards and backwards and labels every position with a
language; a document's probabilities are the mean over all its positions. It starts anew at each
word, so a word that comes again needs no second reading. It is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches

SPAN = 24  # bytes read in one go; longer words are read in parts
CACHED_WORDS = 400_000
AT_ONCE = 1 << 22  # bytes of text whose words a task holds at the same time
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, A-Z in lower case."""
    return text.translate(LETTERS).split()


def portions(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in turn, from about ``AT_ONCE`` bytes at a time."""
    at = 0
    while at < len(text):
        end = at + AT_ONCE
        while end < len(text) and LETTERS[text[end]] != 0x20:
            end += 1
        yield words_of(text[at:end])
        at = end


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def as_steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as (position, word), filled up with zeros, and the words' lengths."""
    lengths = np.array([len(w) for w in words])
    steps = np.zeros((int(lengths.max(initial=1)), len(words)), np.uint8)
    steps.T[np.arange(len(steps)) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return steps, lengths


class Direction:
    """One gated recurrent layer: update gate z, reset gate r and candidate state c."""

    def __init__(self, hidden: int, rng: np.random.Generator) -> None:
        self.hidden = hidden
        self.weights = {
            "input": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
            "gates": rng.normal(0, hidden**-0.5, (hidden, 2 * hidden)).astype(np.float32),
            "state": rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32),
        }

    def forward(self, steps: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step; a word's state rests outside of it."""
        h, n = np.zeros((steps.shape[1], self.hidden), np.float32), self.hidden
        states, trace = [], []
        for bytes_, live in zip(steps, inside):
            x = self.weights["input"][bytes_]
            gates = sigmoid(x[:, : 2 * n] + h @ self.weights["gates"])
            z, r = gates[:, :n] * live, gates[:, n:]
            c = np.tanh(x[:, 2 * n :] + (r * h) @ self.weights["state"])
            trace.append((bytes_, h, z, r, c, live))
            h = h + z * (c - h)
            states.append(h)
        return np.stack(states), trace

    def backward(self, wanted: np.ndarray, trace: list) -> dict[str, np.ndarray]:
        """Gradients of the weights from those of the states, back through all steps."""
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        dh = np.zeros_like(wanted[0])
        read, inputs = [], []
        for (bytes_, h, z, r, c, live), extra in zip(reversed(trace), wanted[::-1]):
            dh = dh + extra
            dc = dh * z * (1 - c * c)
            drh = dc @ self.weights["state"].T
            gate_z, gate_r = dh * (c - h) * z * (1 - z) * live, drh * h * r * (1 - r)
            dgates = np.concatenate([gate_z, gate_r], axis=1)
            grads["state"] += (r * h).T @ dc
            grads["gates"] += h.T @ dgates
            read.append(bytes_)
            inputs.append(np.concatenate([dgates, dc], axis=1))
            dh = dh * (1 - z) + drh * r + dgates @ self.weights["gates"].T
        flat = np.concatenate(read)
        order = np.argsort(flat, kind="stable")
        present, first = np.unique(flat[order], return_index=True)
        grads["input"][present] = np.add.reduceat(np.concatenate(inputs)[order], first, axis=0)
        return grads


@dataclass
class Model:
    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray  # (2 * hidden + 1, languages)

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list, list]:
        """Probabilities of the languages at (position, word), and what training needs."""
        steps, lengths = as_steps(words)
        inside = (np.arange(len(steps))[:, None] < lengths).astype(np.float32)[:, :, None]
        ahead, trace_ahead = self.ahead.forward(steps, inside)
        back, trace_back = self.back.forward(steps[::-1], inside[::-1])
        states = np.concatenate([ahead, back[::-1], np.ones((*steps.shape, 1), np.float32)], axis=2)
        scores = states @ self.output
        chances = np.exp(scores - scores.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), inside, states, trace_ahead, trace_back

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Per word: the languages' probabilities summed over its positions, and their number."""
        parts = [(i, w[at : at + SPAN]) for i, w in enumerate(words) for at in range(0, len(w), SPAN)]
        parts.sort(key=lambda x: len(x[1]))
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for at in range(0, len(parts), 2048):
            some = parts[at : at + 2048]
            chances, inside, *_ = self.read([p for _, p in some])
            np.add.at(out, [i for i, _ in some], np.concatenate([(chances * inside).sum(axis=0), inside.sum(axis=0)], axis=1))
        return out


def train(words: list[bytes], labels: np.ndarray, languages: list[str], hidden: int = 16, rounds: int = 400, batch: int = 256, rate: float = 0.01, seed: int = 0) -> Model:
    """Fit a model to words and the numbers of their languages, by Adam on random batches."""
    rng = np.random.default_rng(seed)
    model = Model(languages, Direction(hidden, rng), Direction(hidden, rng), np.zeros((2 * hidden + 1, len(languages)), np.float32))
    weights = {**{("ahead", k): v for k, v in model.ahead.weights.items()}, **{("back", k): v for k, v in model.back.weights.items()}, "output": model.output}
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, rounds + 1 if len(languages) > 1 else 1):
        chosen = np.concatenate([rng.choice(own, max(1, batch // len(languages))) for own in by_language])
        chances, inside, states, trace_ahead, trace_back = model.read([words[i][:SPAN] for i in chosen])
        chances[:, np.arange(len(chosen)), labels[chosen]] -= 1
        wrong = chances * inside / inside.sum()
        dstates = wrong @ model.output.T
        grads = {"output": np.tensordot(states, wrong, ([0, 1], [0, 1]))}
        grads |= {("ahead", k): g for k, g in model.ahead.backward(dstates[:, :, :hidden], trace_ahead).items()}
        grads |= {("back", k): g for k, g in model.back.backward(dstates[::-1, :, hidden : 2 * hidden], trace_back).items()}
        for k, w in weights.items():
            mean[k] = 0.9 * mean[k] + 0.1 * grads[k]
            square[k] = 0.999 * square[k] + 0.001 * grads[k] ** 2
            w -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 300, chars: int = 20_000, languages: int = 200) -> Model | None:
    """Train on about ``per_language`` documents of each of the most frequent ``languages``, at most
    ``chars`` characters of each; this bounds what reaches the driver. Documents are chosen by a hash
    of their id. None if no labelled document holds a letter."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(languages).collect()
    if not counts:
        return None
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(min(1.0, per_language / r["n"]))) for r in counts], F.lit(0.0))
    sample = rows.filter(place < share).select("id", "lang", F.substring("text", 1, chars).cast("binary").alias("text")).collect()
    words: dict[tuple[str, bytes], None] = {}
    for r in sorted(sample, key=lambda r: (r["lang"], r["id"])):
        words.update(dict.fromkeys((r["lang"], w) for w in words_of(bytes(r["text"]))))
    known = sorted({lang for lang, _ in words})
    number = {lang: i for i, lang in enumerate(known)}
    return train([w for _, w in words], np.array([number[lang] for lang, _ in words]), known) if known else None


def identify(docs: DataFrame, model: Model | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there is no
    model. Whole texts are read; repeated rows are each labelled."""

    def run(batches):
        known: dict[bytes, int] = {}
        table = np.zeros((0, 1), np.float32)

        def add(waiting: list[tuple[int, list[bytes]]], totals: np.ndarray) -> None:
            """Add the words' sums to those of their documents; only new words are read."""
            nonlocal known, table
            if len(known) > CACHED_WORDS:
                known = {}
            new = [w for w in dict.fromkeys(w for _, words in waiting for w in words) if w not in known]
            table = np.concatenate([table[: len(known)], model.sums(new)]) if known else model.sums(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            for row, words in waiting:
                totals[row] += table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)

        for batch in batches:
            totals = np.zeros((batch.num_rows, len(model.languages) + 1 if model else 1))
            waiting, size = [], 0
            for row, (text, has) in enumerate(zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1).to_pylist())):
                for words in portions(text.as_py()) if has and model else ():
                    waiting.append((row, words))
                    size += sum(map(len, words)) + len(words)
                    if size >= AT_ONCE:
                        add(waiting, totals)
                        waiting, size = [], 0
            if waiting:
                add(waiting, totals)
            read = totals[:, -1] > 0
            best = np.argmax(totals[:, :-1], axis=1) if model else np.zeros(batch.num_rows, np.int64)
            labels = [model.languages[k] if has else "und" for k, has in zip(best.tolist(), read.tolist())]
            scores = np.minimum(1.0, totals[np.arange(batch.num_rows), best] / np.where(read, totals[:, -1], 1.0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(labels, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.select(*keep)
    schema = "".join(f"`{name}` {kind}, " for name, kind in kept.dtypes) + "lang_pred string, score double"
    return map_batches(docs.select(*keep, text.cast("binary").alias("_text"), text.rlike(r"\p{L}").alias("_letters")), run, schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))
    return identify(docs.withColumn("held_out", held_out()), model, ["doc_id", "held_out"])
