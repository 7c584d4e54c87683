"""Corpus operators against brute force, round trips and held-out accuracy, on small rows.

All texts, personal data and secrets here are made up for the tests.
"""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallystream.llm import decontaminate, exact_dedup, line_dedup, near_dedup, packing, page_text, quality, secret_ledger, surrogates, toxicity
from tests.conftest import data_root

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, kept string, score string, spans string, _text string"


def documents(spark, texts):
    """Texts by id, with columns whose names clash with those that operators add or use."""
    return spark.createDataFrame([(i, t, None, "k", None, "s", "t") for i, t in texts], SCHEMA)


def odd_texts():
    pick = random.Random(3)
    line = "A line that many documents share."
    texts = [None, "", "\n", "a", " A\t", line, f"{line}\nown {line}", "ä" * 70, "ä" * 70, "ä" * 69 + "a"]
    texts += [f"{line}\n" + "x" * pick.choice([63, 64, 65, 3000]) for _ in range(12)]
    texts += ["word " * 30_000, "word " * 30_000 + "end"]
    return list(enumerate(texts)) + [(40, "twice"), (40, "twice"), (None, "no id")]


def test_exact_copies(spark):
    rows = odd_texts()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    got = exact_dedup.group_equal_texts(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(ids, key=lambda i: -1 if i is None else i), len(ids))
    assert sum(r.kept for r in got) == len(groups)


def test_repeated_lines(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None]
    key = line_dedup.BLANKS
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(key).lower()].add(i)

    def stays(i, line):
        k = line.strip(key).lower()
        return len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i

    want = sorted((i, "\n".join(x for x in (t or "").split("\n") if stays(i, x))) for i, t in rows)
    assert sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()) == want


def test_benchmark_spans_map_to_the_original(spark):
    item = "One two three, four five six seven eight NINE ten eleven."
    texts = [(1, f"Ü. {item.upper()} A b"), (2, "one two three"), (3, None), (4, "Short! item, here"), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (9, "...")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_spans(documents(spark, texts), benchmark).collect()}
    (span,) = found[1].spans
    assert dict(texts)[1][span.start : span.end] == item.upper().rstrip(".")
    assert (span.item_id, span.first_word, span.last_word, found[1].n_words) == (7, 1, 11, 14)
    assert [s.item_id for s in found[4].spans] == [8]
    assert not found[2].spans and not found[3].spans and found[3].n_words == 0


@pytest.mark.parametrize("block", [40, decontaminate.BLOCK_CHARS])
def test_benchmark_hits_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    pick = random.Random(5)
    some = [f"w{i}" for i in range(600)] + ["字", "a1"]  # more words than one character of a code tells apart
    items = [(i, " ".join(pick.choices(some, k=pick.choice([1, 3, 4, 12])))) for i in range(4)] + [(9, " ".join(some))]
    texts = [(i, " ".join(pick.choices(some[:3], k=20) + item.upper().split()[pick.randrange(3) :])) for i, (_, item) in enumerate(items * 3)]
    texts += [(50, "w1 " * 20_000 + items[3][1]), (51, None), (51, None)]

    def hits(text):
        found, hit = (text or "").lower().split(), {}
        for key, item in items:
            words = item.split()
            for i in range(max(1, len(words) - 3)):
                run = words[i : i + 4]
                for at in range(len(found) - len(run) + 1):
                    if found[at : at + len(run)] == run:
                        hit.setdefault(key, set()).update(range(at, at + len(run)))
        return hit

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_spans(documents(spark, texts), benchmark, size=4).collect()
    assert len(got) == len(texts)
    for r in got:
        found = defaultdict(set)
        for s in r.spans:
            found[s.item_id].update(range(s.first_word, s.last_word + 1))
        assert found == hits(r.text)


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = [(i, t) for i, t in odd_texts() if i not in (40, None)] + [(50, "it's ＡB <|endoftext|> 12 İ K don't!!")]
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=48)
    docs = documents(spark, rows).withColumn("prompt", F.lit(3))
    pieces = packing.pack_sequences(docs, VOCABULARY, loss_from="prompt", limits=limits).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in rows:
        ids = b"".join(p.ids for p in sorted(texts[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        assert len(parts) <= 4 and sum(p.length for p in parts) <= 64
        assert sum(max(0, p.start + p.length - max(3, p.start)) for p in parts) <= 48


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_alignment():
    pick = random.Random(1)
    for _ in range(2000):
        a, b = ([pick.randrange(3) for _ in range(pick.randrange(14))] for _ in range(2))
        most = pick.randrange(8)
        assert near_dedup.edit_distance_within(a, b, most) == (plain_distance(a, b) <= most)


def test_near_copies(spark):
    pick = random.Random(5)
    word = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(500)]
    rows, n = [], 0
    for _ in range(6):
        base = pick.choices(word, k=120)
        for _ in range(5):
            copy = [pick.choice(word) if pick.random() < 0.04 else w for w in base]
            rows.append((n, " ".join(copy)))
            n += 1
    rows += [(90, None), (91, ""), (92, "a b"), (93, "a b"), (94, "a c"), (None, "alone")]
    got = {r.doc_id: r for r in near_dedup.group_near_copies(documents(spark, rows)).collect()}
    assert all(got[i].group_id == i // 5 * 5 and got[i].group_size == 5 and got[i].kept == (i % 5 == 4) for i in range(30))
    assert [got[i].group_id for i in (90, 91, 92, 93, 94, None)] == [90, 90, 92, 92, 94, None]


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    got = near_dedup.group_near_copies(documents(spark, [(None, text), (None, f"{text} end"), (1, "other")])).collect()
    assert sorted(r.group_size for r in got) == [1, 2, 2]


def test_near_copies_amid_a_shared_passage(spark):
    # Made-up texts: 300 unrelated ones share three quarters of their words, and 60 have a copy.
    pick = random.Random(11)
    word = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(20_000)]
    passage = pick.choices(word, k=150)
    texts = [passage + pick.choices(word, k=50) for _ in range(300)]
    copies = [[pick.choice(word) if pick.random() < 0.12 else w for w in t] for t in texts[:60]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + copies)]
    sketches = [set(near_dedup.sketch(near_dedup.word_numbers(pa.array([t]))[0]).tolist()) for _, t in rows]
    meet = [i for i in range(60) if sketches[i] & sketches[300 + i] and near_dedup.similar(np.array(texts[i]), np.array(copies[i]))]
    got = {r.doc_id: r.group_id for r in near_dedup.group_near_copies(documents(spark, rows)).collect()}
    assert len(meet) > 40 and [i for i in meet if got[300 + i] != got[i]] == []
    assert len({got[i] for i in range(300)}) == 300


def test_disguised_words(spark):
    texts = spark.createDataFrame([("the idiot and the clown said so " * 20,), ("that stupid moron is here",), (None,)], "text string")
    restorer = toxicity.Restorer.from_counts(toxicity.count_letters(texts))
    assert [restorer.restore(w) for w in ("1d1ot", "cl0wn", "s\x01t\x01u\x01p\x01i\x01d", "idiooot")] == ["idiot", "clown", "stupid", "idiot"]
    labelled = spark.createDataFrame([(f"w{i} v{i} u{i} " + ("clown" if i % 2 else "table"), i % 2) for i in range(60)], "text string, label int")
    docs = documents(spark, [(1, "you c l o w n"), (2, "what a cl0wn"), (3, "what a table"), (4, None), (5, "")])
    assert {r.doc_id for r in toxicity.score_toxicity(docs, labelled).where("score >= 0.5").collect()} == {1, 2}


def test_signs_at_the_end_and_doubled_letters(spark):
    # Made-up labelled texts; the words stand for insults.
    toxic = ["kill", "ass", "stupid"]
    labelled = [(f"w{i} v{i} u{i} " + (toxic[i % 3] if i % 2 else "table as god"), i % 2) for i in range(120)]
    docs = [(1, "we ki11"), (2, "an a$$, he"), (3, "so stuupid!"), (4, "a table!"), (5, "as good as it gets")]
    docs += [(10 + i, "they will kill the stupid ass said the man") for i in range(20)]
    scored = toxicity.score_toxicity(documents(spark, docs), spark.createDataFrame(labelled, "text string, label int"))
    assert {r.doc_id for r in scored.where("score >= 0.5 and doc_id < 10").collect()} == {1, 2, 3}


def test_copies_with_a_word_in_front_share_a_weight(spark):
    text = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"w{i}" for i in reversed(range(80)))
    rows = spark.createDataFrame([(text, 1), (f"new {text}", 1), (other, 0)], "text string, label int")
    assert {r.text: r.weight for r in toxicity.weigh_copies(rows).collect()} == {text: 0.5, f"new {text}": 0.5, other: 1.0}


def test_quality_of_texts_not_learned_from(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.85


def test_page_text():
    page = "<title>t</title><nav><a>Home</a></nav><article><h1>A &amp; b</h1><p>One\n two<p><b>Three</b><div class=comments>x</div></article><footer>c"
    assert page_text.main_text(page_text.page_lines(page), None) == "A & b\nOne two\nThree"
    plain = [page_text.page_lines(f"<div>Menu</div><p>{x}</p><p>Terms</p>") for x in ("first", "second")]
    assert page_text.main_text(*plain) == "first"
    assert page_text.page_lines("") == [] and page_text.main_text([], None) == ""
    assert len(page_text.shared_positions(list("abcbdab"), list("bdcaba"))) == 4


def test_page_neighbours(spark):
    pages = [(i, f"http://h.example/{p}", f"<p>Menu</p><p>text {i}</p>") for i, p in enumerate(["a/1", "a/2", "b/1"])] + [(9, None, None)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id for r in got.collect()} == {0, 1, 2, 9}


def test_neighbours_that_differ_in_the_query_string(spark):
    pages = [(i, f"http://h.example/article.php?id={i}", f"<p>Menu</p><p>text {i}</p>") for i in range(3)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"text {i}" for i in range(3)}


def test_surrogates(spark):
    rows = [(1, "Ann.Lee@corp.example or +1 (269) 555-3296, 4524132264652876 at 10.2.3.4."), (2, "ann.lee@corp.example 4524-1322-6465-2876"),
            (3, "Mr John Smith met Mrs Smith"), (4, None), (5, ""), (6, "version 3.0"), (None, "10.2.3.4")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(documents(spark, rows), "key").collect()}
    one, two = got[1].text.split(), got[2].text.split()
    assert one[0] == two[0] != "Ann.Lee@corp.example" and one[5] == two[1].replace("-", "") and got[None].text + "." == one[7]
    assert got[3].text.split()[-1] == got[3].text.split()[2] != "Smith"
    assert (got[4].text, got[5].text, got[6].text) == (None, "", "version 3.0") and got[1].n_replaced == 4


def test_surrogates_of_names_without_title(spark):
    # Made-up people.
    rows = [(1, "Mr John Smith came. Then John Smith sat, and Smith spoke."), (2, "Smith is a trade."), (3, "Frau Weber's car: Weber drove")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(documents(spark, rows), "key").collect()}
    _, given, family, *_ = got[1].text.split()
    assert got[1].text == f"Mr {given} {family} came. Then {given} {family} sat, and {family} spoke." and family != "Smith"
    assert (got[1].n_replaced, got[2].text) == (3, "Smith is a trade.") and "Weber" not in got[3].text


def test_colliding_surrogates_are_drawn_again(spark):
    # Only 1000 numbers of four digits begin with 1, so some of the first draws collide.
    short = spark.createDataFrame([("card", f"1{i:03d}") for i in range(0, 600, 10)], "kind string, entity string")
    got = surrogates.assign_surrogates(short, "key").collect()
    assert len(got) == len({r.surrogate for r in got}) == 60
    assert not {r.surrogate for r in got} & {r.entity for r in got}


def test_ledger_scans_only_new_blobs(spark):
    made_up = hashlib.md5(b"x").hexdigest()
    rows = [(1, f"password = '{made_up}'"), (2, f"password = '{made_up}'"), (3, None), (4, "TOKEN: abc")]
    docs = documents(spark, rows)
    first = secret_ledger.scan_new_blobs(docs).cache()
    assert first.count() == 3 and secret_ledger.scan_new_blobs(docs, ledger=first).count() == 0
    more = docs.union(documents(spark, [(5, "AKIA" + "Z" * 16)]))
    assert secret_ledger.scan_new_blobs(more, ledger=first).count() == 1
    found = {r.doc_id: [f.kind for f in r.findings] for r in secret_ledger.findings_by_path(docs, first).collect()}
    assert found == {1: ["assign", "hex"], 2: ["assign", "hex"], 3: [], 4: []}


def test_findings_of_a_replaced_rule_are_gone(spark):
    made_up = hashlib.md5(b"x").hexdigest()
    docs = documents(spark, [(1, f"password = {made_up}"), (2, "password = 12345678")])
    first = secret_ledger.scan_new_blobs(docs).cache()
    stricter = tuple(replace(r, version=2, length=40) if r.kind == "assign" else r for r in secret_ledger.RULES)
    both = first.union(secret_ledger.scan_new_blobs(docs, ledger=first, rules=stricter))
    found = {r.doc_id: [f.kind for f in r.findings] for r in secret_ledger.findings_by_path(docs, both, rules=stricter).collect()}
    assert found == {1: ["hex"], 2: []}


def test_secrets_with_an_earlier_ledger(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    earlier = secret_ledger.scan_new_blobs(docs.where("doc_id % 2 = 0")).cache()
    whole = secret_ledger.document_secrets(spark, folder)
    assert sorted(secret_ledger.document_secrets(spark, folder, earlier).collect()) == sorted(whole.collect())


@pytest.mark.parametrize("name", ["exact", "lines", "near", "pack", "surrogates", "benchmark", "toxicity", "quality", "pages", "secrets"])
def test_empty_tables(spark, name):
    none = documents(spark, [])
    run = {
        "exact": exact_dedup.group_equal_texts, "lines": line_dedup.drop_repeated_lines, "near": near_dedup.group_near_copies,
        "pack": lambda d: packing.pack_sequences(d, VOCABULARY), "surrogates": lambda d: surrogates.replace_personal_data(d, "key"),
        "benchmark": lambda d: decontaminate.find_benchmark_spans(d, d.select(F.col("doc_id").alias("item_id"), "text")),
        "toxicity": lambda d: toxicity.score_toxicity(d, d.select("text", F.lit(1).alias("label"))),
        "quality": lambda d: quality.score_quality(d, d.select("text", F.lit(1).alias("label"))),
        "pages": lambda d: page_text.extract_text(d, html="text", url="lang", id="doc_id"),
        "secrets": lambda d: secret_ledger.findings_by_path(d, secret_ledger.scan_new_blobs(d)),
    }
    assert run[name](none).count() == 0


def test_pipeline_keeps_whole_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer, parts = Tokenizer.from_file(VOCABULARY), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
    assert len(parts) > len(texts) / 2
    for i, found in parts.items():
        ids = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert zlib.crc32(b"".join(p.ids for p in sorted(found, key=lambda p: p.start))) == zlib.crc32(ids)


def test_learning_many_words_at_once_takes_little_memory():
    words = [f"{chr(97 + i % 26)}{i:x}q" for i in range(60_000)]
    tokenizer = packing.WordTokenizer(VOCABULARY)
    tracemalloc.start()
    try:
        ids, counts = tokenizer.encode(pa.array([" ".join(words), None, words[-1]]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = Tokenizer.from_file(VOCABULARY).encode(" ".join(words), add_special_tokens=False).ids
    assert ids[: counts[0]].tolist() == expected
    assert counts[1] == 0 and ids[counts[0] :].tolist() == expected[-counts[2] :]
    assert peak < 300 * len(words)
