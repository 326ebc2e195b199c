"""Every operator against a brute-force version, an exact round trip or held-out accuracy, on small
tables with null, empty, very long and repeated texts and further columns."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetcare.llm import decontamination, html_text, language, licences, line_dedup, near_duplicates, packing, url_filter, vector_search, warc

WORDS = "river stone under morning light carries small boats toward distant harbour while gulls circle over quiet water".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = [prose(rng, 60) for _ in range(12)]
    changed = [" ".join(w if i % 40 else "changed" for i, w in enumerate(t.split())) for t in base[:6]]
    shared = "this long line of text stands in many of the documents"
    return [None, "", " \n\t", "one", "Two words", *base, *changed, base[0], base[0].upper(), *(f"{prose(rng, 20)}\n {shared.title()} \nend {i}" for i in range(7)), prose(rng, 30_000), "!!! ,,, 12"]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "x", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long")


def test_licence_places_and_expressions(spark):
    texts = [None, "", "The MIT-License, mit license; apache\nlicense cc by by", "x\n// SPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause\nMIT License", "SPDX-License-Identifier: OR MIT"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_words"] for r in found[:3]] == [0, 0, 10]
    assert [(f["labels"], f["word"]) for f in found[2]["findings"]] == [(["mit"], 1), (["mit"], 3), (["apache"], 5), (["cc-by"], 7)]
    assert [(f["kind"], f["labels"], f["word"], f["freedom"]) for f in found[3]["findings"]] == [("phrase", ["mit"], 13, 1.0), ("tag", ["bsd", "gpl", "mit"], 1, 1.0)]
    assert found[4]["findings"] == []
    assert licences.evaluate("gpl-2.0 with classpath-exception-2.0")[1] > licences.evaluate("gpl-2.0")[1]
    assert licences.evaluate("(mit or gpl") is None
    assert licences.scan("SPDX-License-Identifier: MIT für É".encode())[1][0]["expression"] == "mit"


def test_licence_expressions_end_where_prose_begins():
    labels = lambda text: [f["labels"] for f in licences.scan(text.encode())[1] if f["kind"] == "tag"]
    tag = "SPDX-License-Identifier:"
    assert labels(f"{tag} MIT (see LICENSE)") == labels(f"({tag} MIT)") == labels(f"# {tag} MIT and all rights reserved") == [["mit"]]
    assert labels(f"{tag} (MIT OR Zlib) and more") == [["mit", "zlib"]]
    assert labels(f"{tag} (MIT OR") == labels(f"{tag}\nMIT") == labels(f"{tag} )") == []
    many = licences.scan(f"{tag} MIT OR GPL-2.0 ".encode() * 30_000)[1]
    assert len(many) == 30_000 and {f["expression"] for f in many} == {"mit or gpl-2.0"}


def test_windows_of_long_addresses(spark):
    plain = lambda a: [t[i : i + url_filter.ORDER] for t in [f"{url_filter.START}{a}\x03"] for i in range(len(t) - url_filter.ORDER + 1)]
    addresses = ["", "a", "http://é\U0001f600.org/?q=1", "http://a/" + "xyz" * 100_000]
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    assert [r[0] for r in df.select(url_filter.windows_of(F.col("a"))).collect()] == [plain(a) for a in addresses]


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: 1", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c", ""), (5, "http://d", "long " * 300_000), (None, "http://e", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("id", F.lit(0))
    warc.write_archive(df, str(tmp_path / "a"), frame_bytes=100)
    rows = {r["record_id"]: r for r in warc.read_archive(spark, str(tmp_path / "a"), payloads=True).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {1: ("revisit", 3), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for key, _, html in pages:
        assert rows[key]["payload_bytes"] == len((html or "").encode())
        assert rows[key]["payload"] is None if key in (1, 2) else bytes(rows[key]["payload"]) == (html or "").encode()
    for bundle in spark.read.parquet(str(tmp_path / "a")).collect():
        for entry in bundle["index"]:
            assert warc.read_record(bytes(bundle["content"]), entry.asDict())["record_id"] == entry["record_id"]


def test_url_rules_and_model(spark):
    rng = random.Random(1)
    good = [f"http://www.{rng.choice(WORDS)}.org/a/{i}" for i in range(150)]
    bad = [f"https://x{rng.randint(100, 999)}z{rng.randint(100, 999)}.example.org/es/{i}" for i in range(150)]
    new = ["https://light.net/a/7", "https://x555z321.net/es/4", None, "no url", "ftp://U:1@EXAMPLE.org?x", "http://org/en"]
    rows = [(i, u, "other") for i, u in enumerate(good + bad + new)]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["rule"] == ("org/" if i < 150 else "example.org/es/") for i in range(300))
    assert [found[300 + i]["verdict"] for i in range(2)] == ["allow", "block"]
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in (302, 303, 304, 305)] == [("", "", None), ("", "", None), ("u:1@example.org", "", None), ("org", "/en", "org/")]


def test_packing_places_every_token_once(spark, docs, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    pieces = packing.pack_documents(docs, path, capacity, keep_ids=True).collect()
    by_doc, room = defaultdict(dict), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]][p["start"]] = np.frombuffer(bytes(p["ids"]), "<u4").tolist()
        room[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(odd_texts):
        assert sum((ids for _, ids in sorted(by_doc[i].items())), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in room.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity


def test_packing_is_close_to_the_lower_bound():
    rng = np.random.default_rng(2)
    lengths = Counter(np.clip(rng.lognormal(6.5, 1, 20_000), 1, 4096).astype(int).tolist())
    plan, packed = packing.configurations(lengths, 4096), Counter()
    for times, choice in plan:
        assert sum(length * n for length, n in choice.items()) <= 4096
        for length, n in choice.items():
            packed[length] += times * n
    assert packed == lengths
    assert sum(t for t, _ in plan) <= 1.005 * math.ceil(sum(k * n for k, n in lengths.items()) / 4096) + 1


def test_packing_rounds_a_fractional_solution():
    counts = np.zeros(11, int)
    counts[[3, 4]] = 3, 2
    solution = packing.fractional_solution(counts, 10)
    assert solution == {((3, 2), (4, 1)): 1.5, ((4, 1),): 0.5}
    assert sum(times for times, _ in packing.configurations({3: 3, 4: 2}, 10)) == 2
    # Best fit alone, largest first, needs three sequences for these.
    assert sum(times for times, _ in packing.configurations(dict.fromkeys(range(4, 10), 1), 20)) == 2


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", language.held_out())
    model = language.fit(docs.filter(~F.col("held_out")))
    found = language.identify(docs.filter("held_out"), model, ["doc_id", "lang"])
    right = found.filter(F.col("lang").isNotNull()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !!"), (3, "The and of the")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.identify(odd, model, ["doc_id"]).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert language.fit(docs.filter("false")) is None
    assert {r["lang_pred"] for r in language.identify(odd, None, ["doc_id"]).collect()} == {"und"}


def test_documents_stay_if_none_has_a_language_label(spark, docs, odd_texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.in_a_language(spark, unlabelled, "")
    assert found.columns == unlabelled.columns
    assert sorted(r["doc_id"] for r in found.collect()) == [i for i, t in enumerate(odd_texts) if re.search("[^\\W\\d_]", t or "")]


def test_gradients_of_the_recurrent_network():
    rng = np.random.default_rng(0)
    layer = language.Direction(4, rng)
    layer.weights = {k: w.astype(np.float64) for k, w in layer.weights.items()}
    steps, lengths = language.as_steps([b"abc", b"ab", b"b"])
    inside = (np.arange(len(steps))[:, None] < lengths).astype(np.float64)[:, :, None]
    wanted = rng.normal(size=(*steps.shape, 4))
    loss = lambda: float((layer.forward(steps, inside)[0] * wanted).sum())
    grads = layer.backward(wanted, layer.forward(steps, inside)[1])
    for name, at in (("input", (97, 2)), ("input", (98, 9)), ("gates", (1, 5)), ("gates", (2, 1)), ("state", (3, 0))):
        before = layer.weights[name][at]
        layer.weights[name][at] = before + 1e-4
        up = loss()
        layer.weights[name][at] = before - 1e-4
        slope = (up - loss()) / 2e-4
        layer.weights[name][at] = before
        assert grads[name][at] == pytest.approx(slope, rel=0.02, abs=2e-3)


def test_leaks_with_other_values(spark):
    question = "A train leaves the station at 7 km per hour and Anna waits for 7 hours before it comes back again"
    texts = {
        0: f"before it. {question} after that", 1: question.replace("7", "12").replace("Anna", "Maria"),
        2: question.replace("7 hours", "9 hours"), 3: "nothing of the kind is asked in this text at all, by 7 km or so", 4: None, 5: "",
    }
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(0, texts[0], 1)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["exact"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): False, (2, 1): False}
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(docs, benchmark.filter("false")).count() == 0


def test_leaks_whose_equal_numbers_become_different_ones(spark):
    question = "how many fruits are in the bowl if we put 3 apples and 3 pears there"
    docs = spark.createDataFrame([(1, question.replace("3 apples", "5 apples").replace("3 pears", "7 pears"))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert [(r["share"], r["exact"], r["consistent"]) for r in found] == [(1.0, False, 0.5)]


def test_leaks_that_begin_with_another_name(spark):
    question = "Anna has 5 apples and gives 2 of them to her little brother. How many apples are left in the end?"
    docs = spark.createDataFrame([(1, question.replace("Anna", "Maria").replace("5", "6").replace("2", "3"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(r["n_windows"] >= decontamination.ENOUGH_WINDOWS, r["exact"], r["consistent"]) for r in found] == [(True, False, 1.0)]
    assert decontamination.drop_leaks(docs, benchmark).count() == 0


def test_leaks_tell_how_consistently_values_map(spark):
    question = "how many fruits are in the bowl if we put 3 apples and 4 pears there for young Anna"
    texts = {1: question, 2: question.replace("3", "8").replace("4", "9").replace("Anna", "Maria"), 3: question.replace("3", "5").replace("4", "5")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["consistent"] for r in found} == {1: 1.0, 2: 1.0, 3: pytest.approx(2 / 3)}


def test_verbatim_leaks_of_short_slot_heavy_and_name_bearing_items(spark):
    items = {
        1: "Who painted the Night Watch?", 2: "What is 12 + 7 + 30 + 5 + 18 + 4?", 3: "in which old town did young Anna meet her friend Maria and then Peter again",
    }
    texts = {1: f"Well. {items[1]} Nobody", 2: f"So: {items[2]} Think", 3: items[3].upper(), 4: items[3].lower(), 5: items[3].replace(" ", "\n   "), 6: "what is 1 + 2 + 3 + 4 + 5 + 6 and who painted"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): (r["share"], r["exact"]) for r in found.collect()} == {(k, min(k, 3)): (1.0, True) for k in range(1, 6)}


def test_ordinary_sentences_with_numbers_are_no_leaks(spark):
    question = "the bill of 30 usd for 5 days was far too high so what did each guest of the small hotel pay"
    texts = {1: "In spring the bill of 12 eur for 3 weeks came late", 2: question.replace("30 usd", "12 eur").replace("5 days", "3 weeks"), 3: "He asked: who wrote Hamlet?", 4: "nobody can define entropy here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, "Who wrote Hamlet?"), (3, "Define entropy")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()) == [1, 2, 3, 4]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()) == [1, 4]


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_match_brute_force(spark, docs, odd_texts, sf001):
    for rows, texts in ((docs, odd_texts), (None, None)):
        if rows is None:
            table = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(500).select("text").collect()
            texts = [r["text"] for r in table]
            chain = texts[3].split()[:200]  # each link is close to the next one only
            texts += [" ".join(chain[:i * 4] + [f"new{k}" for k in range(4 * i)] + chain[i * 4 + 4 * i:]) for i in range(1, 12)]
            rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = near_duplicates.near_duplicates(rows, size=3, percent=85).orderBy("doc_id").collect()
        assert [(r["n_shingles"], r["component_id"]) for r in found] == brute_groups(texts, 3, 85)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicates.near_duplicates(docs.filter("false")).count() == 0


def test_samples_rule_out_long_texts_that_share_a_third():
    rng = np.random.default_rng(5)
    common, *rest = (np.sort(rng.integers(0, 2**63, 20_000, np.uint64) * np.uint64(2)) for _ in range(3))
    sets = [np.union1d(common, rest[0]), np.union1d(common, rest[1]), np.union1d(common, rest[0][:18_000])]
    sketches = np.stack([np.frombuffer(near_duplicates.odd_sketch(s, near_duplicates.min_hashes(s, 160)), np.uint64) for s in sets])
    ids, sizes = np.arange(3), np.array([len(s) for s in sets])
    assert near_duplicates.likely_links(ids, ids, sizes, sketches, 160, 85, span=False) == [(0, 2)]


def test_lines_match_brute_force(spark, docs, odd_texts):
    lines = [(t or "").split("\n") for t in odd_texts]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, own in enumerate(lines):
        for line in own:
            holders[key(line)].add(i)
    dropped = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    kept = ["\n".join(x for x in own if not dropped(i, x)) for i, own in enumerate(lines)]
    assert sum(k != (t or "") for k, t in zip(kept, odd_texts)) == 6
    found = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.doc_id", "kept", "n_lines", "n_dropped").orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == kept
    assert [r["n_lines"] for r in found] == [len(x) for x in lines]
    assert line_dedup.drop_common_lines(docs).columns == docs.columns


def test_line_keys_lose_only_the_listed_white_space(spark):
    """Each of three line ends that other rules strip makes a key of its own, in three documents."""
    line = "a line that is long enough to count as one that repeats"
    texts = [line + end for end in ("", "\x85", "\u2028", "\u2029") for _ in range(3)] + [f"{line[:20]}{' ' * 300_000}{line[20:]}\nend"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_dropped"] for r in line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.doc_id", "n_dropped").collect()}
    assert found == {i: int(12 <= i < 16) for i in range(17)}


def test_main_text_rules():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice"><p>We use cookies and it is for you that we ask you to accept all of them now.</p></div>
    <article><header><h1>A &amp; B</h1><p>by someone</p></header><p>Of.<p>One<br>two&nbsp; three <b>x<p>last</b></p>
    <div class="ad">Buy it</div><section class="comments"><p>Nice text!</p></section></article><aside>more</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nOf.\nOne two three x\nlast"
    assert html_text.main_text("") == html_text.main_text("<nav>only a menu") == ""
    assert html_text.main_text("<p>plain page</p><form><p>Name</p></form>") == "plain page"
    assert html_text.settle([None, True, None, None, False, None]) == [True, True, True, False, False, False]


def test_main_text_of_articles_as_blogs_mark_them():
    long = "It was late in the year when the boats came back to the harbour, and the people stood waiting on the stones."
    page = f"""<div class="category-social post-widget"><article class="post category-social tag-comments"><h2><a href=x>A linked title</a></h2>
    <p>Share this</p><p>Read 3 min</p><p>{long}</p><div class="comment-list"><p>First!</p></div>
    <ol><li><a href=y>A cited source</a></li></ol><p><a href=z>Next</a></p></article></div>"""
    assert html_text.main_text(page) == f"A linked title\n{long}\nA cited source"
    assert html_text.main_text(f'<article hidden>{long}</article><main id="sidebar">{long}</main>') == long
    assert html_text.main_text(f"<div><p>Share this</p><p>{long}</p></div>") == long


def test_main_text_in_any_language_beside_links():
    polish = "Rzeka płynie powoli przez dolinę, a nad brzegiem stoją stare domy, których okna świecą wieczorem."
    chinese = "清晨的河水慢慢流过山谷。"
    links = "<p><a href=x>Zobacz także</a></p>"
    assert html_text.main_text(f"<article><p>{polish}</p>{links}<p>{chinese}</p><p>{polish}</p></article>") == f"{polish}\n{chinese}\n{polish}"
    assert html_text.main_text(f"<div>{links}<p>{polish}</p>{links}</div>") == polish


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(900)}
    vectors |= {i: vectors[7] for i in range(200, 260)} | {901: None, 902: [1.0, None], 903: [float("nan")] * 8, 904: [float("inf")] * 8}
    df = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, score int")
    found = defaultdict(list)
    for r in vector_search.top_k(df.filter("vec_id % 100 = 0"), df, vectors_in_block=100, queries_in_block=3).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items() if i < 900}
    assert found == {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10] for q in range(0, 900, 100)}
    assert vector_search.top_k(df.filter("false"), df).count() == 0


def test_top_k_keeps_ties_when_the_threshold_rises():
    rng = np.random.default_rng(6)
    few = np.round(rng.normal(size=(400, 6)))  # many equal scores
    table = lambda ids: pa.table({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array([few[i].tolist() for i in ids], pa.list_(pa.float32()))})
    found = vector_search.search_block(table(range(0, 400, 20)), table(range(400)), 10, 1.0, part=30).to_pylist()
    wanted = [(q, s, i) for q in range(0, 400, 20) for s, i in sorted(((-int(few[q] @ few[i]), i) for i in range(400) if i != q))[:10]]
    assert [(r["query_id"], -r["score"], r["vec_id"]) for r in found] == wanted


def test_digest_of_an_empty_text():
    assert warc.digest_of(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39")
