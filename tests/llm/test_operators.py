"""Every corpus operator against a brute-force version or an exact round trip, on small rows.

All texts, keys and insults here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestra.llm.components import connected_components
from ingestra.llm.decontamination import leaked_items
from ingestra.llm.language_id import identify_language, train_language_models
from ingestra.llm.licenses import find_licenses, stated_licenses
from ingestra.llm.quality import judge_quality
from ingestra.llm.secrets import KINDS, dismissal_limits, mask_spans, secret_spans
from ingestra.llm.simhash import BKTree, fingerprint, near_duplicate_groups
from ingestra.llm.substrings import _Copies, remove_repeated_passages
from ingestra.llm.token_counts import MergeCounter, token_count
from ingestra.llm.toxicity import counterfactuals, fit, toxicity_score, train_toxicity
from ingestra.llm.tree_codec import TreeEncoder, decode_bpe, encode_bpe, read_ranks

TOKENIZERS = os.environ["TOKENIZER_DIR"]
JSON_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
RANK_FILE = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Extra columns have names that operators use for their own results.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, id string, fingerprint string, `group` string"


def prose(seed, size, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice('aeiou')}" for _ in range(size))


def odd_rows():
    long = prose(1, 30_000)
    texts = [None, "", "  \n\t ", "word", prose(2, 120), prose(2, 120), prose(2, 119), long, "é" * 300, "..." * 50, "a\x00b"]
    return [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", "x", "y", "z", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def random_texts(count, letters=" \n\t\r\x0b\x1c\x85\xa0 aabb'st1²éß中😀-.#"):
    rng = random.Random(5)
    parts = [*letters, "<|endoftext|>", "  ", " the", "'ll", "tion", "aaaa"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(count)]


def test_token_counts_equal_the_library(spark, docs, nothing):
    library = Tokenizer.from_file(JSON_FILE)
    with open(JSON_FILE, encoding="utf-8") as file:
        counter = MergeCounter(file.read())
    size = lambda text: len(library.encode(text or "", add_special_tokens=False))
    assert all(counter.count(text) == size(text) for text in random_texts(3000))
    rows = docs.select("text", token_count(spark, F.col("text"), JSON_FILE).alias("n")).collect()
    assert all(r.n == size(r.text) for r in rows)
    assert nothing.select(token_count(spark, F.col("text"), JSON_FILE)).count() == 0


@pytest.mark.parametrize("leaf", [1, 3, 32])
def test_tree_encoding_equals_the_library(leaf):
    with open(RANK_FILE, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*random_texts(2000), "a" * 3000 + "ab" * 500, "unbroken" * 200, None, ""]
    # The second encoder forgets often and takes few texts at a time.
    for encoder in TreeEncoder(ranks, leaf), TreeEncoder(ranks, leaf, memory=500, group=100):
        ids = [memoryview(found).cast("i").tolist() for found in encoder.encode(texts)]
        assert ids == [library.encode_ordinary(text or "") for text in texts]


def test_encoding_round_trip(spark, docs, nothing):
    coded = lambda df: (df.select("text", encode_bpe(spark, F.col("text"), RANK_FILE).alias("ids"))
                        .select("text", decode_bpe(spark, F.col("ids"), RANK_FILE).alias("data")))
    assert all(bytes(r.data).decode() == (r.text or "") for r in coded(docs).collect())
    assert coded(nothing).count() == 0


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(3)
    values = list({rng.getrandbits(10) << 20 for _ in range(400)})
    tree = BKTree()
    for value in values:
        tree.add(value)
    for value in values[:50]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def test_near_duplicate_groups_equal_brute_force(spark, docs, nothing):
    rng = random.Random(4)
    base = prose(9, 200).split()
    rows = odd_rows()
    for i in range(100, 160):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "en", "s", "x", "y", "z", None))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 2).collect()
    prints = {r[0]: fingerprint(r[1], 3) & (2**64 - 1) for r in rows}
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(names[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= least < names[a]
            names[a] = min(names[a], least)
    assert {r.doc_id: r.component_id for r in found} == names
    assert near_duplicate_groups(nothing, 3, 2).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "node bigint, other bigint")).collect())
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_outliers(spark, docs, nothing):
    rows = odd_rows() + [(100 + i, prose(i, 80 + i), "en", "s", "x", "y", "z", None) for i in range(100)]
    rows += [(300 + i, prose(i, 90).replace(" ", "### "), "en", "s", "x", "y", "z", None) for i in range(5)]
    rows += [(400, "a b c\n" * 30, "en", "s", "x", "y", "z", None)]
    result = judge_quality(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text", "n_words", "quality.*").drop("n_words")
    counts = judge_quality(spark.createDataFrame(rows, SCHEMA)).select("text", "quality").collect()
    for r in counts:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute_counts(r.text)
    kept = {r.doc_id: r.kept for r in result.collect()}
    assert all(kept[100 + i] for i in range(100))
    assert not any(kept[300 + i] for i in range(5))
    assert not kept[0] and not kept[1] and not kept[400]
    assert judge_quality(nothing).count() == 0


def test_each_quality_statistic_rejects_alone(spark):
    clean = [prose(i, 100, 9000).replace(" ", "\n", 9) for i in range(100)]
    once = prose(200, 200, 9000).split()
    # Made-up texts, each unusual in one statistic, and two that are only a little unusual.
    odd = {"long words": " ".join(word * 3 for word in once),
           "symbols": " ".join(word + "|" * (i % 2) for i, word in enumerate(once)),
           "lines": "\n".join(random.Random(1).choices(once[:20], k=150)),
           "words": " ".join(once[:45] + once[100:120] + once[:45] + once[120:])}
    usual = {"one symbol": " ".join(once) + " &", "one repeat": " ".join(once + once[:5])}
    rows = [*enumerate(clean), *odd.items(), *usual.items()]
    df = spark.createDataFrame([(str(name), text, "en", "s") for name, text in rows], "name string, text string, lang string, source string")
    found = {r.name: r.quality for r in judge_quality(df).collect()}
    assert not any(q.base_failed for q in found.values())
    assert {name for name, q in found.items() if not q.kept} == set(odd)


def test_leaked_items(spark, docs, nothing):
    question, answer = prose(50, 20, 9000), prose(51, 8, 9000)
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, prose(52, 30, 9000), "")],
                                  "item_id bigint, question string, answer string")
    around = prose(53, 500, 9000)
    texts = [f"{around} {question} {answer} {around}", f"{around} {question} {around}", f"{question.upper()}! {answer}.", around, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for block in (1000, 1):
        found = {r.doc_id: [x.item_id for x in r.leaks] for r in
                 df.select("doc_id", leaked_items(F.col("text"), items, index_items=block).alias("leaks")).collect()}
        assert found == {0: ["1"], 1: [], 2: ["1"], 3: [], 4: [], 5: []}
    assert docs.select(leaked_items(F.col("text"), items.limit(0))).count() == docs.count()
    assert nothing.select(leaked_items(F.col("text"), items)).count() == 0


def test_licenses_need_the_exact_wording(docs, nothing):
    names = lambda text: [x["license"] for x in find_licenses(text)]
    assert names("Some prose.\nLicensed under the Apache License, Version 2.0.\nMore.") == ["Apache-2.0"]
    assert names("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert names("Licensed under CC BY 4.0.") == ["CC-BY-4.0"]
    assert names("Released under the MIT License.\nLicensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0", "MIT"]
    assert names("The licence of the driver was released under protest.") == []
    assert all(r[0] == [] for r in docs.select(stated_licenses(F.col("text"))).collect())
    assert nothing.select(stated_licenses(F.col("text"))).count() == 0


@pytest.mark.parametrize("expected, name, version", [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"), (None, "General", "4")])
def test_gnu_licenses_are_told_apart(expected, name, version):
    for thing in ("program", "library"):
        header = f"""# This {thing} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {name} Public License as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version."""
        assert [x["license"] for x in find_licenses(header)] == ([expected] if expected else [])


def test_bsd_licenses_are_told_apart():
    terms = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    names = lambda text: [x["license"] for x in find_licenses(text)]
    assert names(terms + end) == ["BSD-2-Clause"]
    assert names(terms + third + end) == ["BSD-3-Clause"]


def test_language_identification(spark, docs, nothing):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"]}
    say = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(40))
    rows = [(lang, say(lang)) for lang in syllables for _ in range(40)]
    models = train_language_models(spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string"))
    test = spark.createDataFrame([(lang, say(lang)) for lang in syllables for _ in range(20)], "lang string, text string")
    found = test.select("lang", identify_language(test, F.col("text"), models).alias("f")).collect()
    assert all(r.lang == r.f.language and 0 <= r.f.confidence <= 1 for r in found)
    odd = {r.doc_id: r.f.language for r in docs.select("doc_id", identify_language(docs, F.col("text"), models).alias("f")).collect()}
    assert [odd[i] for i in (0, 1, 2, 9)] == ["und"] * 4
    assert train_language_models(nothing) is None
    assert docs.select(identify_language(docs, F.col("text"), None).alias("f")).where("f.language <> 'und'").count() == 0


def test_toxicity_ignores_swapped_groups(spark, docs, nothing):
    texts = [{"dolt", "women", f"w{i}"} for i in range(40)] + [{"fine", f"w{i}"} for i in range(200)]
    vocabulary = ["dolt", "women", "men", "girls", "boys"]
    weight = lambda penalty: fit(vocabulary, texts, [1] * 40 + [0] * 200, swap_penalty=penalty).weights
    assert abs(weight(10.0)["women"]) < 0.2 < weight(0.0)["women"]
    assert weight(10.0)["dolt"] > 2
    assert {"dolt", "men"} in counterfactuals({"dolt", "women"})
    rows = [(i, prose(i, 30, 5000) + (" dolt" if i % 5 == 0 else "")) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    model = train_toxicity(df, labels)
    scores = df.where("doc_id >= 200").select("doc_id", toxicity_score(df, F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 5 == 0) for r in scores)
    assert all(0 <= r[0] < 0.5 for r in docs.select(toxicity_score(docs, F.col("text"), model)).collect())
    assert train_toxicity(nothing, labels).score(None) <= 0.5


def test_secrets(spark, docs, nothing):
    rng = random.Random(6)
    key = lambda n, chars: "".join(rng.choice(chars) for _ in range(n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    hidden = key(64, base64)
    texts = [f'é API_KEY = "{key(20, base64[:62])}" end', "AKIA" + key(16, "ABCDEFGH234567"), "x " + key(40, "0123456789abcdef"),
             f"see {hidden} here", "the-quick-brown-fox-jumps-over-the-lazy-dog-again-and-again-2024", "password: token: abcdefghijklmnop", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = df.select("text", secret_spans(F.col("text"), dismissal_limits(df)).alias("s"))
    found = spans.withColumn("masked", mask_spans(F.col("text"), F.col("s"))).collect()
    assert [[KINDS[s.kind] for s in r.s] for r in found] == [["assign"], ["access"], ["hex"], ["random"], [], [], []]
    assert [r.masked for r in found][:4] == ['é [SECRET]" end', "[SECRET]", "x [SECRET]", "see [SECRET] here"]
    assert found[6].masked is None
    assert docs.select(secret_spans(F.col("text"), dismissal_limits(nothing)).alias("s")).where("size(s) > 0").count() == 0


def test_dismissals_follow_the_corpus(spark):
    rng = random.Random(8)
    # Keys and names made up for the test; some of the keys have no digit.
    keys = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(24)) for _ in range(1000)]
    names = ["-".join(rng.choice(["old", "blue", "river", "stone", "table"]) for _ in range(5)) + "-2024" for _ in range(1000)]
    assert any(not re.search("[0-9]", key) for key in keys)
    random_runs = spark.createDataFrame([(key,) for key in keys], "text string")
    mixed = spark.createDataFrame([(text,) for text in keys[:100] + names], "text string")
    few, many = dismissal_limits(random_runs), dismissal_limits(mixed)
    assert few[4] < 0.001 < many[4]
    found = lambda df, limits: df.where(F.size(secret_spans(F.col("text"), limits)) > 0).count()
    assert found(random_runs, few) == len(keys)
    assert found(mixed, many) <= len(keys) // 10 + len(names) // 20


@pytest.mark.parametrize("group_rows", [1, 20_000])
def test_repeated_passages_equal_brute_force(spark, nothing, group_rows):
    rng = random.Random(11)
    shared = [prose(70 + i, 12) for i in range(4)]
    rows = [(i, " ".join(rng.choice(shared) if rng.random() < 0.6 else prose(rng.random(), 5) for _ in range(6))) for i in range(40)]
    rows += [(r[0], r[1]) for r in odd_rows() if r[0] >= 40] + [(90, None), (91, ""), (92, "a " * 60), (93, rows[0][1]), (None, rows[0][1])]
    window = 15
    words = {i: (text or "").split() for i, text in rows}
    seen = Counter(tuple(w[k:k + window]) for i, w in words.items() if i is not None for k in range(len(w) - window + 1))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if i is not None and seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("id", F.lit("clash"))
    found = remove_repeated_passages(df, window, group_rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert remove_repeated_passages(nothing, window).count() == 0


def test_copies_of_a_window_are_settled_where_they_are_read():
    copies = _Copies(window=3)
    passed_on = sum(copies.is_first(digest, one, start) for one in range(1000) for start, digest in enumerate([b"abc", b"bcd"]))
    assert passed_on == 2
    assert sorted(copies.take()) == [[one, 0, 4] for one in range(1000)]
    assert not copies.is_first(b"abc", 1000, 7)
    assert copies.take() == [[1000, 7, 10]]


def test_encoder_remembers_a_bounded_number_of_words():
    encoder = TreeEncoder({bytes([byte]): byte for byte in range(256)})
    letters = str.maketrans("0123456789", "abcdefghij")
    # Made-up words, each of which stands once.
    texts = (" ".join(str(10**9 + i).translate(letters) for i in range(start, start + 1000)) for start in range(0, 500_000, 1000))
    assert sum(len(ids) // 4 for ids in encoder.encode(texts)) == 500 * (11 * 1000 - 1)
    assert sum(map(len, encoder._known)) < 4_000_000
