"""The whole-table jobs against plain versions, every column included, on small tables that the tests
build with null, empty, repeated and odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcare.llm import byte_pairs, divergence, manifest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n ", "One", "ÉTÉ été-été", "a/a A.a", "x\x1cy", "<|endoftext|> <|end", "don't  stop\n\n now", "中文，中文。" * 30, "z" * 5000, "12 345,6"]


def made_documents():
    """Made-up texts; one source holds most of them and one language has a single source."""
    rng = random.Random(3)
    words = "river Stone under, morning light (carries) small boats Toward distant harbour".split()
    rows = [(i, t, "en", None if i % 2 else "a", i) for i, t in enumerate(ODD)]
    for i in range(len(ODD), 330):
        source = "a" if i % 3 else rng.choice(["b", "ß", "", None])
        lang = "fr" if source == "b" and i % 2 else rng.choice(["en", "en", None])
        rows.append((i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), lang, source, None if i % 7 == 0 else i))
    return [*rows, (1000, "alone", "de", "alone", 5)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents with a further column whose name the jobs use themselves."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_documents(), COLUMNS).withColumn("id", F.lit("x")).withColumn("number", F.lit(1)).repartition(3).write.parquet(f"{root}/documents.parquet")
    return root


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(level):
    """The last node above a list of nodes, and for each the runs on its way there."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append((level[first : first + 16], place - first))
        at = [place // 16 for place in at]
        level = [digest("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], paths


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest("".join(map(field, (r[0], r[3], r[2], r[4], text))))
    by_source = defaultdict(list)
    for r in sorted(rows):
        by_source[r[3]].append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(by_source[s], *plain_levels([leaf(r, r[1]) for r in by_source[s]])) for s in sources]
    root, above = plain_levels([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), top in zip(trees, above):
        for r, path in zip(own, paths):
            changed = r[1] and zlib.crc32(str(r[0]).encode()) % 5 == 0
            now, siblings = leaf(r, r[1].translate(LOWER) if changed else r[1]), ""
            for run, i in path + top:
                siblings += "".join(run[:i] + run[i + 1 :])
                now = digest("".join([*run[:i], now, *run[i + 1 :]]))
            yield r[0], leaf(r, r[1]), subroot, root, digest(siblings), now, now == root


def test_manifest_matches_plain_version(spark, tables):
    found = sorted(map(tuple, manifest.verified_documents(spark, tables).collect()))
    assert found == sorted(plain_manifest(made_documents()))
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("rows", [0, 1])
def test_manifest_of_hardly_any_rows(spark, tmp_path, rows):
    docs = spark.createDataFrame(made_documents()[:rows], COLUMNS)
    found = manifest.verify(*manifest.build_manifest(docs, str(tmp_path / "m")), str(tmp_path / "climb")).collect()
    assert [(r["verified"], r["root"] == r["leaf"] == r["subroot"], r["proof"]) for r in found] == [(True, True, "")] * rows


def test_manifest_holds_repeated_rows_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "A", "en", "s", 1), (1, "B", "en", "s", 1), (1, "B", "en", "s", 1), (1, "C", "en", "s", 1)] * 9, COLUMNS)
    found = manifest.verify(*manifest.build_manifest(docs, str(tmp_path / "m"), found=F.regexp_replace("text", "C", "c")), str(tmp_path / "climb"))
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found.collect()) == [(0, True)] * 9 + [(1, False)] * 9 + [(1, True)] * 18


def plain_divergence(rows, min_docs=10):
    uses, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        own = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))
        groups.add((lang, source))
        uses[lang, source] += own
        holders[lang].update(own.keys())
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g[0] for g in groups}:
        terms, sources = [t for t, n in holders[lang].items() if n >= min_docs], [s for g, s in groups if g == lang]
        share = lambda n: {t: 1 + 10**9 * (n[t] + 2) // (sum(n[x] for x in terms) + 2 * len(terms)) for t in terms}
        p, q = {s: share(uses[lang, s]) for s in sources}, share(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in terms), o.encode()) for o in sources if o != s)
            own = sorted((-apart(p[s][t], q[t]), t.encode()) for t in terms if uses[lang, s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", own[:10])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_divergence_matches_plain_version(spark, tables):
    found = sorted(map(tuple, divergence.source_divergence(spark, tables).collect()))
    assert found == sorted(plain_divergence(made_documents()))
    assert {r[2] for r in found} == {"pair", "term"}


def test_divergence_counts_documents_of_rare_chunks_once(spark, tmp_path, monkeypatch):
    """Ten documents hold the term, each in several chunks of its own; nine hold another one."""
    monkeypatch.setattr(divergence, "SLAB_BYTES", 60)
    rows = [(i, f"word{i} word-{i} (word) {'rare' if i else ''}{i}", "en", f"s{i % 2}", 0) for i in range(10)]
    docs = spark.createDataFrame(rows, COLUMNS).coalesce(1)
    found = divergence.audit_sources(docs, str(tmp_path / "d"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_divergence(rows))
    assert divergence.audit_sources(docs.filter("false"), str(tmp_path / "e")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trips_match_the_tokenizer(spark, tables, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for r in made_documents():
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids
        want.append((r[0], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, byte_pairs.token_round_trips(spark, tables).collect())) == sorted(want)


def test_chunks_joined_at_any_place_give_the_ids_of_the_whole_text(tokenizer_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 8)
    encoder, decoder, rng = byte_pairs.Encoder(tokenizer_file), byte_pairs.Decoder(tokenizer_file), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "3", "é", "中文", "。", "<|endoftext|>", "<|", ".", ",", "\x1c", "\x85", "_", "²", "👍", "́", "ี", "'ll", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 80)))
        ids = encoder.encode(text)
        assert ids == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
        assert decoder.decode(ids) == text


def test_shared_chunks_are_encoded_once(tokenizer_file, monkeypatch):
    encoder, rng = byte_pairs.Encoder(tokenizer_file), random.Random(2)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000))
    encoder.encode(passage)
    calls = []
    stretch = encoder.stretch
    monkeypatch.setattr(encoder, "stretch", lambda text: calls.append(len(text)) or stretch(text))
    encoder.encode("Another start. " + passage)
    assert sum(calls) < len(passage) / 5
