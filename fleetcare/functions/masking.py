"""Deterministic masks for copies of production data (pseudonymisation).

With a key k, every mask is a pure function of (k, value): equal inputs give equal outputs in
every table and run, so masked keys still join. Length, letter case, digit positions,
punctuation, sign and digit count stay visible. NULL stays NULL. Masks of numbers are built-in
Spark expressions (SHA-256 via ``sha2``); texts are masked in Arrow batches.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash60(text: Column) -> Column:
    """The first 15 hex digits of SHA-256 of ``text`` (UTF-8), as a BIGINT."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


MASKED_AT_ONCE = 1 << 16  # bytes of text whose characters are classified and replaced together


def _text_masker(key: str) -> Callable[[pa.Array], pa.Array]:
    """The function that masks an array of texts. It needs nothing else of this package, so the
    executors can run it without having the package installed."""

    def drawn_from(code: int) -> int:
        """The first of the characters that may replace a character, 0 if it stays."""
        kind = unicodedata.category(chr(code))
        return ord("0") if 48 <= code <= 57 else ord("A") if kind == "Lu" else ord("a") if kind[0] == "L" else 0

    def mask_some(values: list[bytes]) -> list[str]:
        texts = [v.decode("utf-8", "replace") for v in values]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").copy()
        seen = np.flatnonzero(np.bincount(codes))
        first = np.zeros(codes.max(initial=0) + 1, "u8")
        first[seen] = [drawn_from(c) for c in seen.tolist()]
        first = first[codes]
        replaced = first > 0
        flags, places = replaced.tobytes(), [b"%d" % i for i in range(1, max(map(len, texts)) + 1)]
        digests, start = bytearray(), 0
        for value, text in zip(values, texts):
            # What all characters of a value have in common is hashed once.
            copy = hashlib.sha256(f"{key}:{hashlib.sha256(value).hexdigest()}:".encode()).copy
            for place in compress(places, flags[start:start + len(text)]):
                h = copy()
                h.update(place)
                digests += h.digest()
            start += len(text)
        drawn, first = np.frombuffer(digests, ">u8")[::4] >> 4, first[replaced]
        codes[replaced] = first + drawn % np.where(first == ord("0"), 10, 26).astype("u8")
        masked, ends = codes.tobytes().decode("utf-32-le"), list(accumulate(map(len, texts)))
        return [masked[i:j] for i, j in zip([0, *ends], ends)]

    def mask(texts: pa.Array) -> pa.Array:
        distinct = texts.dictionary_encode()
        masked, some, size = [], [], 0
        for value in distinct.dictionary.cast(pa.large_binary()):
            some.append(value.as_py())
            size += len(some[-1])
            if size >= MASKED_AT_ONCE:
                masked += mask_some(some)
                some, size = [], 0
        if some:
            masked += mask_some(some)
        return pa.array(masked, texts.type).take(distinct.indices)

    return mask


def mask_text(c: str | Column, key: str) -> Column:
    """Mask each character of a text: an upper-case letter becomes a random upper-case ASCII
    letter, any other letter (caseless ones included) a lower-case one, an ASCII digit a
    digit; everything else stays. Character i draws from SHA-256(k:D:i), where D is the
    value's own SHA-256.

    These hashes, one for each letter and digit, are nearly all of the work. They are computed on
    Arrow batches, where k:D: is hashed once for a value and a value once for a batch."""
    return F.arrow_udf(_text_masker(key), "string")(_col(c))


def mask_texts(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its ``mask_text``."""
    return df.withColumns({c: mask_text(c, key) for c in columns}) if columns else df


LONG_MAX = 9_223_372_036_854_775_807
INT_MAX = 2_147_483_647


def mask_integer(c: str | Column, key: str, largest: int = LONG_MAX) -> Column:
    """Mask an integer keeping its sign and digit count: with d digits the result is
    lo + h mod (hi - lo + 1), lo = 10^(d-1) (0 for one digit), hi = min(10^d - 1, largest),
    h = hash60(k:x), negated for negative x. Digits are counted on the text form so the type
    minimum works; the arithmetic runs in DECIMAL(38,0)."""
    x = _col(c)
    text = x.cast("string")
    d = F.length(F.regexp_replace(text, "^-", ""))
    lo = F.when(d == 1, F.lit(0).cast("decimal(38,0)")).otherwise(F.pow(F.lit(10), d - 1).cast("decimal(38,0)"))
    hi = F.least(F.pow(F.lit(10), d).cast("decimal(38,0)") - F.lit(1), F.lit(largest).cast("decimal(38,0)"))
    h = hash60(F.concat(F.lit(f"{key}:"), text)).cast("decimal(38,0)")
    m = lo + F.pmod(h, hi - lo + F.lit(1))
    signed = F.when(x < 0, -m).otherwise(m)
    return F.when(x.isNull(), F.lit(None)).otherwise(signed.cast("long"))


def mask_decimal(c: str | Column, key: str, precision: int = 18, scale: int = 2) -> Column:
    """Mask a decimal amount by masking its unscaled digits (the value times 10^scale) as an
    integer whose largest value has ``precision`` digits; precision, scale, sign and digit
    count are kept. Doubles are first rounded half up to DECIMAL(precision, scale)."""
    dec = _col(c).cast(f"decimal({precision},{scale})")
    unscaled = (dec * F.lit(10 ** scale)).cast("long")
    masked = mask_integer(unscaled, key, largest=10 ** precision - 1)
    return (masked.cast(f"decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Per-character masks are CPU-bound. When a scan yields fewer partitions than the cluster
    has cores (a few large files), spread the rows round-robin first; large inputs already
    have enough partitions and are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
