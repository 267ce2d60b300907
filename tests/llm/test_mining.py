"""Phrases, hard negatives and token files on small tables made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelkit.llm import packing, phrases, token_files, vector_topk, warc
from funnelkit.llm.hard_negatives import mine_hard_negatives

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def phrases_by_hand(rows, least, top):
    """Phrases mined with plain dictionaries."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        ranked = []
        for p in candidates.keys() - inside:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(5)
    names = np.array(["New", "new", "york", "city", "ÄRA", "ära", "hall,", "a", "b", "the", "the", "x\x1cy", "co op"])
    rows = [("en" if i % 3 else None, " ".join(draw.choice(names, draw.integers(0, 60)))) for i in range(300)]
    return rows + [("en", None), ("fr", ""), ("fr", " \t.\n"), ("en", "new york city hall " * 40), ("en", "so be it\r\n" * 9), ("en", "a" * 200_000)]


@pytest.mark.parametrize("limits", [{}, {"TRIE_PHRASES": 7, "SHARD_WORDS": 500, "HELD_WORDS": 700}])
def test_phrases_equal_plain_counting(spark, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(*row, "clash") for row in texts], "lang string, text string, phrase string").repartition(3)
    found = sorted(map(tuple, phrases.mine_phrases(docs, least=5, top=40).collect()))
    assert found == phrases_by_hand(texts, 5, 40)
    assert len(found) > 60


def test_words_with_equal_numbers_are_told_apart(spark, texts, monkeypatch, tmp_path):
    docs = spark.createDataFrame(texts, "lang string, text string")
    wanted = sorted(map(tuple, phrases.count_phrases(docs, str(tmp_path / "plain"), 5)[0].collect()))
    shards = phrases._shards
    clashing = lambda docs, lang, text, seed: shards(docs, lang, text, seed).withColumn("ids", F.transform("ids", lambda x: x % 3 if seed == 0 else x))
    monkeypatch.setattr(phrases, "_shards", clashing)
    assert sorted(map(tuple, phrases.count_phrases(docs, str(tmp_path / "clash"), 5)[0].collect())) == wanted
    assert (tmp_path / "clash" / "shards-1").exists()


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_finds_what_follows_every_phrase():
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 12, 5000).astype(np.uint32)
    ids = np.append(0, draw.permutation(10**6)[:11])
    runs = Counter(tuple(ids[codes[i : i + 3]]) for i in range(len(codes) - 2) if codes[i : i + 3].all())
    wanted = sorted(runs)[::3]
    pairs = sorted({run[:2] for run in wanted})
    trie = phrases.Trie(np.array(pairs), np.arange(len(pairs)))
    found = {(*pairs[name], after): n for name, after, n in zip(*trie.continuations(codes, ids))}
    assert found == {run: n for run, n in runs.items() if run[:2] in set(pairs)}


def negatives_by_hand(rows, is_anchor):
    """Hard negatives by comparing every pair in unbounded integers."""
    usable = [(i, label, [int(np.floor(256.0 * x)) for x in v]) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, -s) for s, n, other in scored if other != label and -50 * positive <= -100 * s <= -95 * positive][:3]
            out += [(anchor, i, rank, n, -positive, score) for rank, (n, score) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(0, 4)), (draw.integers(-4, 12, 6) / 8).tolist()) for i in range(400)]
    rows += [(400, 1, None), (401, None, [1.0] * 6), (402, 1, [1.0, None, 1.0]), (403, 2, [float("inf")] * 6), (None, 1, [1.0] * 6), (410, 1, [0.0] * 6), (420, 1, [1.0] * 3), (421, 2, [0.7] * 3), (422, 1, [1.0] * 3), (430, 9, [3e6] * 6), (431, 9, [3e6] * 6), (432, 8, [2e6] * 6)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, label int, embedding array<double>, score double").repartition(5)
    found = sorted(map(tuple, mine_hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert found == negatives_by_hand(rows, lambda i: i % 10 == 0)
    assert {430, 420} <= {row[0] for row in found}
    assert sorted(map(tuple, mine_hard_negatives(table.union(table), "vec_id % 10 = 0").collect())) == found


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(empty, "true").collect() == []


def test_largest_products_of_huge_components(spark):
    rows = [(0, [1.0, 0.0]), (1, [3e5, 0.0]), (2, [4e5, 0.0]), (3, [1e14, 1.0]), (4, [1e14, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_topk.top_products(table, "vec_id = 0", k=4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 256 * 256 * 10**14), (4, 256 * 256 * 10**14), (2, 65536 * 400000), (1, 65536 * 300000)]


TEXTS = [None, "", "Two words", "naïve café 中文 😀", "<|endoftext|> and more", " " * 1_000_000 + "x", "long text " * 30_000, "twice"]


def test_token_files_equal_the_library_and_keep_the_order(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = [(3 * i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "orc"), RANKS, files=3)
    found = {r.doc_id: r for r in token_files.checksum_ids(token_files.read_token_files(spark, str(tmp_path / "orc"))).collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert len(found) == len(rows)


def test_token_files_have_indexes_and_pass_conditions_on(spark, tmp_path):
    docs = spark.range(0, 5000, 2).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    token_files.write_token_files(docs, str(tmp_path / "orc"), RANKS, files=2)
    assert {orc.ORCFile(str(path)).row_index_stride for path in (tmp_path / "orc").glob("*.orc")} == {token_files.INDEX_STRIDE}
    asked = token_files.read_token_files(spark, str(tmp_path / "orc")).where("doc_id = 2004")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,2004)" in asked._jdf.queryExecution().toString()
    assert [tuple(r)[:3] for r in asked.collect()] == [(2004, 4 * 1002, 4)]


def test_token_files_of_nulls_repeats_and_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (1, "c"), (1, "c")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "some"), RANKS)
    found = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in found] == [(None, 0), (None, 2), (1, 4), (1, 6)]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), RANKS)
    assert spark.read.schema("doc_id long").orc(str(tmp_path / "none")).count() == 0


def test_packing_a_long_run_of_spaces(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x<|endoftext|>")], "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    n = len(library.encode(" " * 1_000_000 + "x<|endoftext|>", add_special_tokens=False).ids)
    assert {r.doc_tokens for r in packing.pack_documents(docs, RANKS).collect()} == {n + 1}


def test_archives_of_both_versions_are_read(spark, tmp_path):
    # An archive made up for the test; one payload speaks of versions itself.
    blocks = [b"first", b"WARC/1.0\r\nand WARC/1.7", b""]
    records = [b"WARC/1.%d\r\nWARC-Type: resource\r\nWARC-Record-ID: <r%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i % 2, i, len(b), b) for i, b in enumerate(blocks)]
    (tmp_path / "old.warc").write_bytes(b"".join(records))
    found = warc.read_archives(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_id, bytes(r.block)) for r in found] == [(f"r{i}", b) for i, b in enumerate(blocks)]
