"""Column functions: fingerprints, masks and text length."""

import hashlib
import re

import regex
from pyspark.sql import functions as F

from fleetcare.functions.fingerprint import fingerprint
from fleetcare.functions.masking import mask_decimal, mask_integer, mask_text, mask_texts
from fleetcare.operators.constraints import utf16_length


def py_fingerprint(s):
    s = s.lower()
    s = re.sub(r"'(?:[^']|'')*'", "?", s)
    s = regex.sub(r"(?<![\p{L}0-9_])[0-9]+(?:\.[0-9]+)?(?![\p{L}0-9_])", "?", s)
    s = re.sub(r"\s+", " ", s)
    s = re.sub(r"\([ ,]*\?[?, ]*\)", "(?)", s)
    return s.strip()


STATEMENTS = [
    "EXEC dbo.usp_post_ledger_entry @id = 74286, @since = '2025-07-03'",
    "exec   DBO.usp_post_ledger_entry @id=1,@since='it''s'",
    "select a1, b_2 from t3 where x in (1, 2, 3.5) and y = 'a'  -- note 42",
    "SELECT * FROM t WHERE id IN ( 4 ,5 )\n\tAND z = 7x",
    "", "   ", "v2.5 = 10.25", "select 'unterminated",
]


def test_fingerprint_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in STATEMENTS] + [(None,)], "s string")
    got = [r[0] for r in df.select(fingerprint("s")).collect()]
    assert got[:-1] == [py_fingerprint(s) for s in STATEMENTS]
    assert got[-1] is None


def test_fingerprint_law_literals_case_spacing(spark):
    a = "EXEC dbo.p @id = 1, @since = '2025-01-01'"
    b = "exec  DBO.P @id = 99,   @since = '1999-12-31'"
    df = spark.createDataFrame([(a,), (b,)], "s string")
    fps = {r[0] for r in df.select(fingerprint("s")).collect()}
    assert len(fps) == 1


def py_h(text):
    return int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)


def py_mask_text(v, k):
    if v is None:
        return None
    d = hashlib.sha256(v.encode()).hexdigest()
    out = []
    for i, ch in enumerate(v, start=1):
        r = py_h(f"{k}:{d}:{i}")
        if ch.isalpha() and ch.isupper():
            out.append(chr(65 + r % 26))
        elif ch.isalpha():
            out.append(chr(97 + r % 26))
        elif "0" <= ch <= "9":
            out.append(chr(48 + r % 10))
        else:
            out.append(ch)
    return "".join(out)


def test_mask_texts_matches_the_column_mask(spark):
    # Made-up values for the test: two text columns masked together, NULLs and odd characters.
    rows = [("Año-Ñ9 中", "x😀y"), (None, "corp\\usr2786"), ("", None), ("ÉCOLE 42", "ÉCOLE 42")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [tuple(r) for r in mask_texts(df, ["a", "b"], "k").collect()]
    assert got == [(py_mask_text(a, "k"), py_mask_text(b, "k")) for a, b in rows]
    assert mask_texts(df, ["a", "b"], "k").columns == ["a", "b"]


def test_mask_text_of_long_and_repeated_values(spark):
    # Made-up values for the test: longer than what is masked at once, repeated, and empty ones only.
    vals = ["SELECT 'Ünï 中' -- 42\n" * 5000, "x1", None, "x1", "", "Y2" * 40000, "x1"]
    for part in (vals, ["", None, ""], [None]):
        df = spark.createDataFrame([(v,) for v in part], "v string").coalesce(1)
        assert [r[0] for r in df.select(mask_text("v", "key: é")).collect()] == [py_mask_text(v, "key: é") for v in part]


def test_mask_text_examples_and_laws(spark):
    # Made-up values for the test, including caseless letters, an emoji and punctuation.
    vals = ["Customer#000000000", "Año-Ñ9 中", "", None, "corp\\usr2786", "x😀y", "ÉCOLE 42"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(mask_text("v", "k")).collect()]
    assert got[0] == "Jijxvhxc#287994730"
    assert got == [py_mask_text(v, "k") for v in vals]
    for v, m in zip(vals, got):
        if v is None:
            assert m is None
            continue
        assert len(m) == len(v)
        for a, b in zip(v, m):
            if a.isdigit() and a.isascii():
                assert b.isdigit()
            elif a.isalpha():
                assert b.isalpha() and (b.isupper() == a.isupper() or not a.isupper())
            else:
                assert a == b


def py_mask_int(x, k, largest):
    if x is None:
        return None
    t = str(x)
    d = len(t.lstrip("-"))
    lo = 0 if d == 1 else 10 ** (d - 1)
    hi = min(10 ** d - 1, largest)
    m = lo + py_h(f"{k}:{t}") % (hi - lo + 1)
    return -m if x < 0 else m


def test_mask_integer_examples_limits(spark):
    vals = [1499, 0, -1, 7, 10, -10, 2**63 - 1, -(2**63), None, 123456789]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got = [r[0] for r in df.select(mask_integer("x", "k")).collect()]
    assert got[0] == 3599
    assert got == [py_mask_int(v, "k", 2**63 - 1) for v in vals]
    for v, m in zip(vals, got):
        if v is not None:
            assert len(str(abs(v))) == len(str(abs(m))) and (v < 0) == (m < 0)


def test_mask_decimal_example(spark):
    df = spark.createDataFrame([(1863.84,), (-0.05,), (None,), (0.0,)], "d double")
    got = [r[0] for r in df.select(mask_decimal("d", "k")).collect()]
    assert str(got[0]) == "6018.73"
    assert got[2] is None
    assert got[1] < 0


def test_utf16_length_counts_surrogates(spark):
    df = spark.createDataFrame([("a😀",), ("中",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(utf16_length(F.col("s"))).collect()] == [3, 1, 0, None]
