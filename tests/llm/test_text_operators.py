"""Corpus operators against brute force over small texts made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martgraph.llm import (contamination, language, packing, page_text, quality_model, quality_rules,
                           repeated_bytes, secrets, similar_texts)
from martgraph.llm.frames import read_documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, ledger string, Found string"


def _text(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}é" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Unrelated texts, chains of edited copies, exact copies, texts that repeat themselves, odd ones."""
    rng = random.Random(3)
    out: dict[int, str | None] = {i: _text(rng, rng.randrange(5, 300)) for i in range(40)}
    for i in range(40, 90):
        words = (out[rng.randrange(i)] or "x").split()
        for _ in range(len(words) // 60 + i % 2):
            words[rng.randrange(len(words))] = f"new{i}"
        out[i] = " ".join(words)
    out |= {90: None, 91: "", 92: " \n\t ", 93: "one two", 94: "ONE  two", 95: "a b c d e", 96: "na " * 300,
            97: "na " * 310, 98: out[5], 99: "\n".join([out[7] or ""] * 3), 100: "x" * 99, 101: "x" * 100}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept", "kept") for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, KIND).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").encode().lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts(docs, texts, empty):
    sets = {i: _shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert similar_texts.similar_texts(empty).count() == 0


def test_similarity_index_is_shuffled_in_parts(docs, texts):
    parts = [part.select("token").collect() for part in similar_texts._index_entries(docs)]
    total = sum(map(len, parts))
    assert max(map(len, parts)) < 0.6 * total
    assert sum(len(set(part)) for part in parts) == len({row for part in parts for row in part})


def test_repeated_bytes(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        left = bytes(x for x, c in zip(data, covered) if not c)
        spans = len(re.findall(rb"\x01+", bytes(covered)))
        expected[i] = (len(data), sum(covered), spans, hashlib.sha256(left).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in repeated_bytes.drop_repeated_bytes(docs).collect()}
    assert found == expected
    assert repeated_bytes.drop_repeated_bytes(empty).count() == 0


def test_benchmark_leaks(spark, empty):
    rng = random.Random(9)
    items = [(i, _text(rng, 12 + i % 40, 3000)) for i in range(60)]
    docs = []
    for i, (_, item) in enumerate(items):
        words = item.split()
        for _ in range(int(len(words) * 0.2) * (i % 2)):
            words[rng.randrange(len(words))] = "edited"
        docs.append((i, " ".join([_text(rng, 30), *words, _text(rng, 30)])))
    docs += [(100 + i, _text(rng, 200, 3000)) for i in range(40)] + [(200, None), (201, "")]
    corpus = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(98, None), (99, "too short")], "item_id long, text string")
    found = contamination.benchmark_leaks(corpus, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert all(a == b for a, b in pairs) and len(pairs) >= 0.97 * len(items)
    assert {r.doc_id for r in found if r.distance == 0} >= set(range(0, 60, 2))
    exact = next(r for r in found if r.doc_id == 0)
    assert dict(docs)[0][exact.start:exact.end] == items[0][1]
    clean = contamination.drop_contaminated(corpus, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {a for a, _ in pairs}
    assert contamination.benchmark_leaks(empty, benchmark).count() == 0
    assert contamination.benchmark_leaks(corpus, benchmark.limit(0)).count() == 0


def test_quality_ledger(docs, texts, empty):
    ledger = quality_rules.with_ledger(docs, "judged").select("doc_id", "judged.*").cache()
    for r in ledger.collect():
        words = WORD.findall((texts[r.doc_id] or "").encode())
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines, r.word_chars) == (
            len(words), len(covered), len(lines) - len(set(lines)), sum(len(x.decode()) for x in words))
        assert bool(r.failed_rules & 1) == (len(words) < 10)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.filter("failed_rules = 0").count()
    effects = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality_rules.ablation(ledger, "base").collect()}
    assert effects["few_words"][0] == ledger.filter("failed_rules & 1 = 1").count()
    assert quality_rules.keep_good_documents(empty).count() == 0
    assert quality_rules.ablation(ledger.limit(0), "base").count() == 2


def test_packing(docs, texts, empty):
    file = packing.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    special = docs.sparkSession.createDataFrame([(500, "it's <|endoftext|> 12  x\n\n y ", None, None)], KIND)
    rows = packing.pack_documents(docs.unionByName(special)).collect()
    for i, text in {**texts, 500: "it's <|endoftext|> 12  x\n\n y "}.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 2048))
        assert all(r.ids == ids[r.start:r.start + r.length].tobytes() for r in own)
        assert sum(r.length for r in own) == own[0].doc_tokens == len(ids)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_pipeline_packs_the_token_ids(spark, docs, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    found = [x for ids in sequences.values() for x in tokenizer.decode(ids, skip_special_tokens=False)
             .split(tokenizer.id_to_token(packing.END_OF_DOCUMENT))[:-1]]
    assert sorted(found) == sorted(text or "" for text in texts.values())


def test_packing_job_gives_checksums(spark, sf001):
    whole = packing.pack_documents(read_documents(spark, sf001)).collect()
    thin = packing.pack_documents_job(spark, sf001)
    assert thin.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in thin.collect()) == sorted(
        (r.doc_id, r.start, zlib.crc32(r.ids)) for r in whole)


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><header><h2>Site</h2></header>
      <div class="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav>
      <article><h1>News &amp; more</h1><p>First <b>bold<br>line<p>Second &lt;p&gt;
      <script>var x = "<p>no</p>"</script><aside>Aside</aside><form>Name <input></form>
      <div id=comments><p>Nice!</p></div></article><footer>&copy;</footer>"""
    plain = "<div><ul><li><a href=/>Menu</a></li></ul></div><div><p>Story {0}</p><p>All rights reserved</p></div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "", "just text"), (3, "", "just text")]
    rows += [(10 + i, "http://b.example/x", plain.format(i)) for i in range(12)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts[1] == "News & more\nFirst bold line\nSecond <p>"
    assert texts[2] == "" and texts[3] == "just text"
    assert all(texts[10 + i] == f"Story {i}" for i in range(12))


def test_template_despite_failed_pages(spark):
    notice = "All rights reserved " * 30
    page = "<div><p>Story {0}</p><p>" + notice + "</p></div>"
    rows = [(i, "http://d.example/x", page.format(i)) for i in range(12)]
    rows += [(20, "http://d.example/x", None), (21, "http://d.example/x", ""), (22, "http://d.example/x", "<p>Error</p>")]
    rows += [(30 + i, "http://e.example/x", "<p>One story</p>") for i in range(12)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == (
        {i: f"Story {i}" for i in range(12)} | {20: "", 21: "", 22: "Error"} | {30 + i: "One story" for i in range(12)})


def test_links_of_an_article_stay(spark):
    page = ("<div><ul><li><a href=/>Menu</a></li></ul></div><article><p>Story {0}</p>"
            "<ul><li><a href=/{0}>Source {0}</a></li></ul></article>")
    rows = [(i, "http://c.example/x", page.format(i)) for i in range(12)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}\nSource {i}" for i in range(12)}


def test_secrets(spark, empty):
    # every credential and number below is made up for this test
    rng = random.Random(4)
    rows = []
    for i in range(60):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        card = "".join(rng.choice("0123456789") for _ in range(16))
        rows.append((i, f'some words token = "{key}" and {card} paid by user.name@mail{i}.example.com', "src"))
    rows += [(100, None, None), (101, "", "src"), (102, "no candidate here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = secrets.scan_secrets(docs).collect()
    assert {(r.doc_id, len(r.candidate)) for r in found if r.is_secret} == {(i, 40) for i in range(60)}
    assert all(dict((a, b) for a, b, _ in rows)[r.doc_id][r.start:].startswith(r.candidate) for r in found)
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == re.sub('"[0-9a-f]{40}"', '"[SECRET]"', rows[0][1]) and texts[100] is None
    assert secrets.scan_secrets(empty).count() == 0


def test_secrets_of_any_length_and_alphabet(spark):
    # every credential below is made up for this test
    rng = random.Random(8)
    rows = [(i, f'token = "{rng.getrandbits(160):040x}" and {rng.getrandbits(60):020d} paid, max_tokens = 512') for i in range(60)]
    secret = {100: ('password = "', "Summer2024!x", '" is set'), 101: ("DB_PASSWORD=", "correct,horse#Battery", "\nNEXT=1"),
              102: ("API_KEY=", "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "\n"), 103: ("{'secret': '", "two Words", "'}"),
              104: ("export API_KEY_PROD=", "QwErTyUiOpAsDfGhJkL", "")}
    rows += [(i, "".join(parts)) for i, parts in secret.items()] + [(200, "Your password: please do not share it")]
    masked = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert {i: texts[i] for i in secret} == {i: f"{a}[SECRET]{b}" for i, (a, _, b) in secret.items()}
    assert texts[200] == rows[-1][1] and texts[0].endswith("max_tokens = 512")


def test_languages_and_quality_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in language.document_languages_job(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.97 * len(rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality_model.quality_scores_job(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.93 * len(rows)


def test_languages_of_odd_texts(spark, empty):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x y", None)]
    model = language.fit_language_model(spark.createDataFrame(rows * 5, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, "12 % 3"), (3, "The dog and the cat"), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: "en", 4: "und"}
    none = language.fit_language_model(empty.selectExpr("doc_id", "text", "ledger AS lang"))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}
