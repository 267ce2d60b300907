"""Phrases whose words belong together, per language, counted exactly over all texts.

A phrase can only be frequent if its beginning is. So phrases are found by length: a trie
of the frequent ones of n words is sent to all tasks, every position of the text
walks through it at once, and what stands behind an accepted position is a candidate of
n + 1 words. Each shard of text gives its candidates with their counts, and Spark adds them up.

The texts are read once. A pass over them stores shards of word numbers, one language
each, with the shard's own vocabulary; later passes only look at numbers. The trie is a
double array (``base`` and ``check``), so one step for a million positions is two
array look-ups. It has a fixed greatest size: more phrases make more tries, which go over
the shards one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.session import new_work_dir

#: Words of one language that a shard holds, and words of all languages that a task holds.
SHARD_WORDS, HELD_WORDS = 1_000_000, 2_500_000
#: Phrases of one trie. With four words each it takes well under 200 MB, however large the corpus.
TRIE_PHRASES = 1_000_000
#: Bases tried at a time for a trie state, and the stretch of them after which crowded places are given up.
CANDIDATES, CROWDED = 256, 4096
TRIED = np.arange(CANDIDATES)[:, None]
LONGEST = 4
UNDETERMINED = "und"
#: Signs that no phrase reaches across; they and tabs are turned into line breaks and spaces.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
SPACES = re.compile(rb"[ \n]+")
SHARDS = pa.schema([("lang", pa.string()), ("codes", pa.binary()), ("ids", pa.list_(pa.int64())), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def word_id(lang: str, word: bytes, seed: int) -> int:
    """A 64-bit number for a word of a language."""
    return int.from_bytes(blake2b(word, digest_size=8, key=lang.encode()[:64], salt=seed.to_bytes(16, "little")).digest(), "little", signed=True)


class _Shard:
    """Words of one language as numbers of the shard's own vocabulary; 0 separates pieces."""

    def __init__(self, lang: str, seed: int):
        self.lang, self.seed = lang, seed
        self.known: dict[bytes, int] = {b"\n": 0}
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        """Append a whole text, lower-cased in A-Z."""
        pieces = text.encode().lower().translate(PLAIN).replace(b"\n", b" \n ")
        words = [word for word in pieces.split(b" ") if word]
        known = self.known
        codes = np.fromiter((known.setdefault(word, len(known)) for word in words), np.uint32, len(words))
        self.codes += [codes, np.zeros(1, np.uint32)]
        self.size += len(codes) + 1

    def packed(self) -> pa.RecordBatch:
        """The shard as one row; compressed numbers keep the batches small in which Spark hands rows over."""
        codes = np.concatenate(self.codes)
        words = list(self.known)
        counts = np.bincount(codes, minlength=len(words))
        ids = [word_id(self.lang, word, self.seed) for word in words[1:]]
        row = {"lang": self.lang, "codes": zstandard.compress(codes.tobytes(), 1), "ids": ids, "words": [w.decode() for w in words[1:]], "counts": counts[1:].tolist()}
        return pa.RecordBatch.from_pylist([row], SHARDS)


def _shards(docs: DataFrame, lang: Column, text: Column, seed: int) -> DataFrame:
    """The texts as shards of word numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    shard = shards.setdefault(lang, _Shard(lang, seed))
                    shard.add(text)
                    if shard.size >= SHARD_WORDS:
                        yield shards.pop(lang).packed()
                    elif sum(s.size for s in shards.values()) >= HELD_WORDS:
                        yield shards.pop(max(shards, key=lambda name: shards[name].size)).packed()
            del batch  # before the next one arrives
        for shard in shards.values():
            yield shard.packed()

    source = docs.select(F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInArrow(run, "lang string, codes binary, ids array<long>, words array<string>, counts array<long>")


class Trie:
    """Phrases of word ids as a double array: from state s, word w leads to ``base[s] + w`` if ``check`` holds s there."""

    def __init__(self, phrases: np.ndarray, names: np.ndarray):
        """``phrases`` has one row of word ids a phrase, ``names`` a number for each."""
        self.words, codes = np.unique(phrases, return_inverse=True)
        codes = codes.reshape(phrases.shape) + 1
        self.depth = phrases.shape[1]
        order = np.lexsort(codes.T[::-1])
        codes, names = codes[order], names[order]
        size = len(self.words) + 2
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.check[0] = 0  # the root
        states = np.zeros(len(codes), np.int64)
        for level in range(self.depth):
            changed = np.ones(len(codes), bool)
            changed[1:] = (states[1:] != states[:-1]) | (codes[1:, level] != codes[:-1, level])
            first = np.flatnonzero(changed)
            parents, labels = states[first], codes[first, level]
            self._place(parents, labels)
            states = (self.base[parents] + labels)[np.cumsum(changed) - 1]
        self.names = np.zeros(len(self.check), np.int64)
        self.names[states] = names

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give every parent a base at which all its children's places are free."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(starts, len(parents)))
        # Large families first, each in fresh places after the last one; single children fill the gaps.
        end = len(self.check)
        families = np.flatnonzero(sizes > 1)
        spans = labels[starts[families] + sizes[families] - 1] - labels[starts[families]] + 1
        dense = spans <= 4 * sizes[families]
        room = int(spans[dense].sum()) + len(parents)
        self._grow(end + room)
        at = end + np.cumsum(spans[dense]) - spans[dense]
        self.base[parents[starts[families[dense]]]] = at - labels[starts[families[dense]]]
        placed = np.zeros(len(starts), bool)
        placed[families[dense]] = True
        self._mark(parents, labels, np.repeat(placed, sizes))
        begin = int(end + spans[dense].sum())
        for i in families[~dense][np.argsort(-sizes[families[~dense]], kind="stable")]:
            own = labels[starts[i] : starts[i] + sizes[i]]
            first = begin
            while True:
                self._grow(first + CANDIDATES + int(own[-1] - own[0]) + 1)
                fits = (self.check[first - own[0] + own + TRIED] < 0).all(axis=1)
                if fits.any():
                    break
                first += CANDIDATES
            if first > begin + CROWDED:
                begin = first
            base = first - own[0] + int(fits.argmax())
            self.base[parents[starts[i]]] = base
            self.check[own + base] = parents[starts[i]]
        single = starts[sizes == 1]
        gaps = np.flatnonzero(self.check < 0)
        if len(gaps) < len(single):
            self._grow(len(self.check) + len(single))
            gaps = np.flatnonzero(self.check < 0)
        self.base[parents[single]] = gaps[: len(single)] - labels[single]
        self.check[gaps[: len(single)]] = parents[single]

    def _mark(self, parents: np.ndarray, labels: np.ndarray, chosen: np.ndarray) -> None:
        self.check[self.base[parents[chosen]] + labels[chosen]] = parents[chosen]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = size - len(self.check) + len(self.check) // 4
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def continuations(self, codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What follows the trie's phrases in a shard: phrase names, ids of the next word, counts.

        ``ids`` are those of the shard's vocabulary; the first one belongs to the separator.
        """
        found = np.searchsorted(self.words, ids)
        known = self.words[np.minimum(found, len(self.words) - 1)] == ids
        known[0] = False  # the separator
        symbols = np.where(known, found + 1, 0).astype(np.int32)[codes]
        at = np.flatnonzero(symbols[: max(0, len(codes) - self.depth)]).astype(np.int32)
        states = np.zeros(len(at), np.int32)
        for level in range(self.depth):
            word = symbols[at + level]
            to = self.base[states] + word
            # A word's place may lie outside the arrays, where nothing is accepted.
            inside = (word > 0) & (to >= 0) & (to < len(self.check))
            inside[inside] = self.check[to[inside]] == states[inside]
            at, states = at[inside], to[inside]
        following = codes[at + self.depth]
        states, following = states[following > 0], following[following > 0]
        accepted, counts = np.unique(states.astype(np.int64) << 32 | following, return_counts=True)
        return self.names[accepted >> 32], ids[accepted & 0xFFFFFFFF], counts


def _walked(trie: Trie, shards: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The continuations in each shard of a batch."""
    for codes, ids in zip(*shards.columns):
        found = trie.continuations(np.frombuffer(zstandard.decompress(codes.as_buffer()), np.uint32), np.append(0, ids.values.to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["name", "next_id", "a"])


def _extended(spark: SparkSession, shards: DataFrame, phrases: DataFrame, least: int) -> DataFrame:
    """Phrases of one more word that occur ``least`` times or more: ``name``, ``next_id``, ``a``."""
    tries = ceil(phrases.count() / TRIE_PHRASES)
    parts = []
    for number in range(tries):
        part = phrases.where(F.pmod(F.xxhash64("name"), F.lit(tries)) == number).select("name", "word_ids").toArrow()
        names = part.column("name").to_numpy()
        if not len(names):
            continue
        ids = part.column("word_ids").combine_chunks().flatten().to_numpy().reshape(len(names), -1)
        sent = spark.sparkContext.broadcast(Trie(ids, names))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _walked(sent.value, batch)
                del batch  # before the next one arrives

        parts.append(shards.select("codes", "ids").mapInArrow(run, "name long, next_id long, a long"))
    found = parts[0] if parts else spark.createDataFrame([], "name long, next_id long, a long")
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("name", "next_id").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def count_phrases(docs: DataFrame, folder: str, least: int = 30, longest: int = LONGEST, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Frequent phrases and the size of each language.

    The first table has ``lang``, ``phrase`` (joined by spaces), ``n_words`` (1 to ``longest``)
    and ``a`` (its occurrences, ``least`` or more); the second ``lang`` and ``n`` (all words).
    """
    spark = docs.sparkSession
    for seed in count():
        _shards(docs, F.col(lang_col).cast("string"), F.col(text_col), seed).write.parquet(f"{folder}/shards-{seed}")
        shards = spark.read.parquet(f"{folder}/shards-{seed}")
        listed = shards.select("lang", F.explode(F.arrays_zip("ids", "words", "counts")).alias("w"))
        words = listed.groupBy(F.col("w.ids").alias("name")).agg(
            F.min("lang").alias("lang"), F.min("w.words").alias("phrase"), F.sum("w.counts").alias("a"),
            ((F.min("lang") != F.max("lang")) | (F.min("w.words") != F.max("w.words"))).alias("clash"),
        )
        words.write.parquet(f"{folder}/words-{seed}")
        words = spark.read.parquet(f"{folder}/words-{seed}")
        # Two words with one number are found here, and another seed tells them apart.
        if words.where("clash").isEmpty():
            break
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = words.where(F.col("a") >= least).select("lang", "phrase", "a", "name", F.array("name").alias("word_ids"))
    levels = [frequent]
    for level in range(2, longest + 1):
        found = _extended(spark, shards, levels[-1], least)
        before, following = levels[-1].withColumnRenamed("a", "_"), frequent.select(F.col("name").alias("next_id"), F.col("phrase").alias("next"))
        longer = found.join(before, "name").join(following, "next_id").select(
            "lang", F.concat_ws(" ", "phrase", "next").alias("phrase"), "a", F.monotonically_increasing_id().alias("name"), F.array_append("word_ids", F.col("next_id")).alias("word_ids")
        )
        longer.write.parquet(f"{folder}/phrases-{level}")
        levels.append(spark.read.parquet(f"{folder}/phrases-{level}"))
    counted = levels[0].select("lang", "phrase", F.lit(1).alias("n_words"), "a")
    for level, table in enumerate(levels[1:], 2):
        counted = counted.union(table.select("lang", "phrase", F.lit(level).alias("n_words"), "a"))
    return counted, sizes


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    Texts are lower-cased in A-Z, split at ``. , ; : ! ?`` and line breaks into pieces, and
    these at spaces and tabs into words. Of a phrase with ``a`` occurrences, the weakest cut
    counts: with ``l`` and ``r`` occurrences of its two parts, the score is
    floor(2000000 * a / (l + r)), and equal scores go to the earlier cut. A phrase inside a longer one that has at
    least 80 hundredths of its occurrences is left out. Returns the first ``top`` of each
    language by score, occurrences and phrase: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (the language's words) and ``score``. NULL languages count as ``und``, NULL texts as
    empty; repeated rows count as often as they come.
    """
    counted, sizes = count_phrases(docs, new_work_dir(docs.sparkSession, "phrases"), least, LONGEST, lang_col, text_col)
    phrases = counted.where("n_words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    wide = lambda c: F.col(c).cast("decimal(38,0)")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    of = lambda side, name: counted.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(31,0)) AS DECIMAL(38,0)) div (CAST(l AS DECIMAL(38,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("start")
    inner = phrases.where("n_words > 2").select("lang", "phrase", "a", "w", "n_words", starts)
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.least(F.col("n_words") - 1, F.col("n_words") - F.col("start") + 1))).alias("length"))
    covered = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * 80))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
