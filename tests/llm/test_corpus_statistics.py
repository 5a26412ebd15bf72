"""Periodic runs, token alignment and text likelihoods against brute force, and the pipeline's stages, on made-up texts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ingestra.llm import exchange
from ingestra.llm.alignment import Incidence, TokenizerPair, align_tokenizers
from ingestra.llm.decontamination import leaked_items
from ingestra.llm.language_id import train_language_models
from ingestra.llm.licenses import find_licenses
from ingestra.llm.ngram_model import EliasFano, Trie, restored, score_texts
from ingestra.llm.periodic_runs import collapse, find_runs, periodic_runs, strongest_run
from ingestra.llm.secrets import dismissal_limits, secret_spans
from tests.llm.test_operators import JSON_FILE, SCHEMA, TOKENIZERS, odd_rows, prose, random_texts

MODEL_FILE = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_runs(words, copies, least):
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            run = words[start:start + length]
            if length >= max(least, copies * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 2, 3, 5]), []
        while len(words) < rng.randrange(90):
            unit = [rng.randrange(letters) for _ in range(rng.randrange(1, 14))]
            words += unit * rng.randrange(1, 8) + unit[:rng.randrange(len(unit) + 1)]
        limits = rng.choice([(4, 6), (3, 1), (3, 17), (5, 9)])
        assert find_runs(np.array(words, np.int64), *limits) == brute_runs(words, *limits)


def test_periodic_text(spark, docs, nothing):
    assert collapse(9, [(1, 8, 2)]).tolist() == [True] * 3 + [False] * 6
    text = "say " + "again and " * 5 + "x " * 9 + "end"
    df = spark.createDataFrame([(text,), ("a b " * 4,), (None,)], "text string").select(periodic_runs(F.col("text")))
    found = df.select("periodic.*", strongest_run(F.col("periodic.runs")).alias("best")).collect()
    assert found[0].collapsed == "say again and x end" and tuple(found[0].best) == (11, 9, 1)
    assert found[1].collapsed == "a b" and (found[2].runs, found[2].collapsed, found[2].best) == ([], "", None)
    assert docs.select(periodic_runs(F.col("text"))).where("size(periodic.runs) > 0").count() == 0
    assert nothing.select(periodic_runs(F.col("text"))).count() == 0


def test_incidence_product_equals_dense_product():
    rng = np.random.default_rng(2)
    a, b = (rng.random((9, 7)) < 0.4).astype(int), (rng.random((7, 8)) < 0.4).astype(int)
    sparse = lambda m: Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1], m.shape[1])
    dense = np.zeros((9, 8), int)
    for rows, columns, values in sparse(a).times(sparse(b)):
        dense[rows, columns] = values
    assert (dense == a @ b).all()
    assert (sparse(a).transposed().columns == np.nonzero(a.T)[1]).all()


def brute_alignment(texts):
    pair = TokenizerPair(open(JSON_FILE, encoding="utf-8").read(), open(MODEL_FILE, "rb").read())
    a_model, b_model = Tokenizer.from_file(JSON_FILE), sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)
    a_model.encode_special_tokens = True
    aligned = []
    for text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        same = b"".join(map(pair.bytes_a.__getitem__, a)) == b"".join(map(pair.bytes_b.__getitem__, b)) == (" " + (text or "")).encode()
        groups, i, j, gap = [], 0, 0, 0
        while same and (i < len(a) or j < len(b)):
            if not gap:
                groups.append(([], []))
            if gap <= 0 and i < len(a):
                groups[-1][0].append(a[i])
                gap, i = gap + len(pair.bytes_a[a[i]]), i + 1
            else:
                groups[-1][1].append(b[j])
                gap, j = gap - len(pair.bytes_b[b[j]]), j + 1
        aligned.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    count = Counter(link for of in links for link in of)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(of.values()),
             sum(n for link, n in of.items() if count[link] == best[link[0]]), sum(n * count[link] for link, n in of.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))
            for groups, of in zip(aligned, links)]


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(exchange, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(exchange, "SHARD_BYTES", 40_000)


def test_alignment_equals_brute_force(spark, nothing, blocks):
    texts = [r[1] for r in odd_rows()] + random_texts(300) + ["<s> and <|endoftext|> are plain", "a▁b", "naïve  café\n\n x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("ids", F.lit("clash"))
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(rows, JSON_FILE, MODEL_FILE).collect()}
    assert [found[i] for i in range(len(texts))] == brute_alignment(texts)
    assert align_tokenizers(nothing, JSON_FILE, MODEL_FILE).count() == 0


def test_elias_fano_list():
    rng = np.random.default_rng(3)
    for size, top in ((1, 1), (5, 2), (3000, 40), (3000, 10**9), (700, 0)):
        values = np.sort(rng.integers(0, top + 1, size))
        assert (EliasFano(values)[np.arange(size)] == values).all()


def test_likelihood_equals_brute_force(spark, nothing, blocks):
    phrases = [prose(i, 5, 60) for i in range(40)]
    say = lambda seed, count: " ".join(random.Random(seed).choices(phrases, k=count))
    texts = [say(i % 37, 4 + i % 18) for i in range(120)] + [None, "", "  ", "NEW Words ÄÖ new words äÖ", say(5, 4000)]
    rows = [(i if i else None, text, None if i % 5 == 4 else i % 5 > 0, "clash") for i, text in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, "doc_id int, text string, trains boolean, tokens string"), "trains").collect()
    split = lambda text: [w.decode() for w in (text or "").encode().lower().split()] + [""]
    counts, pairs = Counter(), Counter()
    for _, text, trains, _ in rows:
        if trains:
            words = split(text)
            counts.update(words)
            pairs.update(zip(["", *words], words))
    total, known = sum(counts.values()), len(counts)
    expected = {}
    for i, text, trains, _ in rows:
        words = split(text)
        expected[i] = (bool(trains), len(words), sum(w in counts for w in words), total,
                       sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words))
    assert {r.doc_id: tuple(r)[1:5] for r in found} == {i: e[:4] for i, e in expected.items()}
    assert all(math.isclose(r.base_score, expected[r.doc_id][4], rel_tol=1e-9) for r in found)
    assert all(r.score < 0 for r in found)
    # Word pairs carry most of these texts, so knowing them must pay off for texts the model hasn't seen, too.
    unseen = [r for r in found if not r.trains and r.n_tokens > 5]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_texts(nothing.withColumn("trains", F.lit(True)), "trains").count() == 0


def test_probabilities_after_each_word_add_up():
    rng = np.random.default_rng(4)
    words = np.sort(rng.integers(1, 1 << 63, 30).astype(np.uint64))
    firsts, seconds = rng.integers(0, 29, 900), rng.integers(0, 40, 900).astype(np.uint32)
    counts = rng.integers(0, 4, 900)
    trie = Trie(words, firsts, seconds, counts)
    every = np.tile(np.arange(40, dtype=np.uint32), 30)
    found = restored(trie.probabilities(words, np.full(30, 40), every)).reshape(30, 40)
    # What is not given to a word's own successors is left for all words by their frequency.
    assert np.allclose(found.sum(axis=1) + restored(trie.freed(words)), 1, atol=1e-3)
    seen = np.zeros((30, 40), int)
    np.add.at(seen, (firsts, seconds), counts)
    assert ((found > 0) == (seen > 0)).all()


def test_item_with_one_changed_word_is_leaked(spark):
    item = prose(60, 38, 9000).split()
    items = spark.createDataFrame([(1, " ".join(item[:19]), " ".join(item[19:]))], "item_id int, question string, answer string")
    texts = [f"{prose(61, 80, 9000)} {' '.join([*item[:i], 'changed', *item[i + 1:]])} {prose(62, 80, 9000)}" for i in range(38)]
    texts.append(" ".join(w if i % 9 else "changed" for i, w in enumerate(item)))
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", F.size(leaked_items(F.col("text"), items)).alias("n"))
    assert {r.i for r in found.where("n = 1").collect()} == set(range(38))


def test_wordings_that_go_on_without_a_cue_word():
    header = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
int main() { return 0; }"""
    names = lambda text: [x["license"] for x in find_licenses(text)]
    assert names(header) == ["MPL-2.0"]
    assert names("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert names("Licensed under CC BY-SA 4.0.") == ["CC-BY-SA-4.0"]


def test_language_with_one_text_copied_many_times_is_learnt(spark):
    rows = spark.range(20_000).select(F.lit("aa").alias("lang"), F.lit("kato miru").alias("text"))
    rows = rows.union(spark.createDataFrame([("aa", prose(i, 30)) for i in range(20)], "lang string, text string"))
    assert train_language_models(rows, rows_per_language=100).languages == ["aa"]


def test_text_with_very_many_keys(spark):
    text = " ".join(f"{i:032x}" for i in range(20_000))
    df = spark.createDataFrame([(text,)], "text string")
    spans = df.select(secret_spans(F.col("text"), {5: 0.01}).alias("s")).first().s
    assert [(s.start, s.end) for s in spans] == [(33 * i, 33 * i + 32) for i in range(20_000)]


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    good = [prose(i, 120, 9000) for i in range(6)]
    leaked = prose(90, 40, 9000)
    rows = [(1, good[0], 5), (1, good[0], 5), (1, good[1], 5), (2, good[0], 5), (None, good[2], 5), (None, good[2], 5), (3, None, 0),
            (4, "", 0), (5, f"{good[3]} {leaked}", 5), (6, good[4] + " password = hunter2hunter2", 5)]
    docs = spark.createDataFrame([(i, t, "en", "s", n) for i, t, n in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    run = dict(corpus_pipeline.STAGES)
    ids = lambda name, df=docs: sorted((r.doc_id for r in run[name](spark, df, str(tmp_path)).collect()), key=str)
    assert ids("quality rules") == [1, 1, 1, 2, 5, 6, None, None]
    assert ids("near duplicates") == [1, 1, 3, 5, 6, None]
    assert ids("benchmark decontamination") == [1, 1, 1, 2, 3, 4, 6, None, None]
    masked = {(r.doc_id, r.text, r.n_chars) for r in run["secret scan"](spark, docs, str(tmp_path)).collect()}
    assert (3, None, 0) in masked and any(i == 6 and t.endswith("[SECRET]") and n == len(t) for i, t, n in masked)
    assert run["secret scan"](spark, docs.drop("n_chars"), str(tmp_path)).count() == len(rows)
    encoded = run["byte-pair encoding"](spark, docs, str(tmp_path)).collect()
    assert len(encoded) == len(rows) and all(r.round_trip for r in encoded)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
