"""Exact near-duplicate join: documents whose word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets count as one set. Two similar sets must share a token
among the first fifth of each, in any order of tokens that all sets agree on. So each set
is entered in the index lists of its first fifth only, with very frequent tokens ordered
last, which keeps passages that many documents share out of the index.

First, every set is compared with the first set of each of its lists and with the one
before it. That covers all pairs of short lists. As only components are asked for, sets
linked by then answer for each other, and in longer lists only pairs from different
components are left.

No pair is compared by text before two bounds have passed it: the positions of the shared
token bound the overlap from above, and the bits in which the sets' parities differ bound
the number of shingles that only one of them has from below.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.components import connected_components
from funnelkit.session import new_work_dir

WORDS = 5
#: Similarity as a fraction, so that borderline pairs are decided in whole numbers.
SHARED, OF = 80, 100
#: A token with at least this share of all shingles is ordered last; there are at most so many of them.
MOST_FREQUENT = 1 << 22
#: With how many sets ahead of it in each list a set is compared before it is with all.
NEIGHBOURS = 3
#: Bits of the bitmap that picks the documents to compare.
PICK_BITS = 1 << 24


def shingle_set(text: str) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct five-word shingles of a text.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
    and return, with A-Z lower-cased. A text of fewer words is one shingle; one
    without words gives an empty set.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = hashes[:n].copy()
    for k in range(1, WORDS):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k : n + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def set_key(found: np.ndarray) -> int | None:
    """64-bit name of a shingle set; None for an empty one."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def parities(found: np.ndarray) -> bytes:
    """Whether an odd number of a set's hashes falls on each of ``n`` to ``2 n`` bits, a power of two."""
    bits = max(64, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of hashes that only one of two sets has at the least, by their parities."""
    short, long = sorted((a, b), key=len)
    x, size = int.from_bytes(long, "little"), len(long)
    while size > len(short):
        size //= 2
        x = (x >> (8 * size)) ^ (x & ((1 << (8 * size)) - 1))
    return (x ^ int.from_bytes(short, "little")).bit_count()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def _profile(docs: DataFrame) -> DataFrame:
    """One row per document with its set's size, key and parities, and rows for tokens frequent in a task."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("parities", pa.binary()), ("token", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, total = [], [], 0

        def profiled() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        def frequent() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, total / (2 * MOST_FREQUENT))
            tokens, counts = tokens[often], counts[often]
            none = pa.nulls(len(tokens))
            columns = [none.cast(pa.int64()), pa.array(counts, pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), pa.array(tokens.view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for doc_id, text in _texts(batches):
            found = shingle_set(text)
            rows.append((doc_id, len(found), set_key(found), parities(found) if len(found) else None, None))
            held.append(found)
            total += len(found)
            if len(rows) == 4096 or total > 4_000_000:
                yield profiled()
                rows = []
            if total > 4_000_000:
                yield frequent()
                held, total = [], 0
        if rows:
            yield profiled()
        if held:
            yield frequent()

    return docs.mapInArrow(run, "doc_id long, n long, set long, parities binary, token long")


def _frequent_tokens(profile: DataFrame) -> np.ndarray:
    """Ascending hashes of the most frequent tokens, ``2 * MOST_FREQUENT`` at most."""
    total = profile.where("token IS NULL").agg(F.sum("n")).first()[0] or 0
    often = profile.where("token IS NOT NULL").groupBy("token").agg(F.sum("n").alias("n"))
    # Counts of different tokens add up to the total, so this filter bounds how many pass.
    kept = often.where(F.col("n") >= F.lit(max(4.0, total / (2 * MOST_FREQUENT)))).select("token").toArrow()
    return np.sort(kept.column(0).to_numpy().view(np.uint64))


def _index_entries(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Index entries of each set: ``token``, ``set``, the set's size ``n`` and the token's position ``at``."""
    last = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, seen = last.value, set()
        names = ["token", "set", "n", "at"]
        parts, size = [], 0

        def given() -> pa.RecordBatch:
            tokens, keys, sizes, places = zip(*parts)
            lengths = [len(t) for t in tokens]
            columns = [np.concatenate(tokens).view(np.int64), np.repeat(np.array(keys, np.int64), lengths), np.repeat(np.array(sizes, np.int32), lengths), np.concatenate(places)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        for (text,) in _texts(batches):
            found = shingle_set(text)
            n, key = len(found), set_key(found)
            if not n or key in seen:
                continue  # an equal set of this task is in the index
            seen.add(key)
            if len(late):
                at = np.minimum(np.searchsorted(late, found), len(late) - 1)
                is_late = late[at] == found
                found = np.concatenate([found[~is_late], found[is_late]])
            first = n - (SHARED * n + OF - 1) // OF + 1
            parts.append((found[:first], key, n, np.arange(first, dtype=np.int32)))
            size += first
            if size > 200_000:
                yield given()
                parts, size = [], 0
        if parts:
            yield given()

    return docs.select("text").mapInArrow(run, "token long, set long, n int, at int")


def _may_link(n: str, at: str, m: str, to: str) -> str:
    """SQL: may sets of sizes n and m be similar, given the positions of a token they share?"""
    overlap = f"(least({at}, {to}) + 1 + least({n} - {at}, {m} - {to}) - 1)"
    return f"{OF} * least({n}, {m}) >= {SHARED} * greatest({n}, {m}) AND {OF + SHARED} * {overlap} >= {SHARED} * ({n} + {m})"


def _lists(entries: DataFrame) -> DataFrame:
    """Index lists of two sets or more, each set beside the list's ``first`` and the one ``before`` it if they may be similar."""
    whole = Window.partitionBy("token")
    place = F.struct("set", "n", "at")
    listed = entries.select("*", F.count(F.lit(1)).over(whole).alias("length"), F.first(place).over(whole.orderBy("set")).alias("f"), F.lag(place).over(whole.orderBy("set")).alias("b"))
    # Equal sets of several tasks follow each other; one of them stays.
    listed = listed.where("length > 1 AND (b IS NULL OR b.set <> set)")
    beside = (F.expr(f"CASE WHEN {c}.set <> set AND {_may_link('n', 'at', f'{c}.n', f'{c}.at')} THEN {c}.set END").alias(name) for c, name in (("f", "first"), ("b", "before")))
    return listed.select("token", "set", "n", "at", "length", *beside)


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose parities leave room for a link, with a document of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, a, b = (batch.column(c).to_pylist() for c in ("both", "parities_u", "parities_v"))
            near = [(OF + SHARED) * least_difference(x, y) <= (OF - SHARED) * n for n, x, y in zip(both, a, b)]
            yield batch.select(["u", "v", "doc_u", "doc_v"]).filter(pa.array(near, pa.bool_()))

    u, v = (sets.select(F.col("set").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("doc", "n", "parities"))) for c in "uv")
    told = pairs.join(u, "u").join(v, "v").select("u", "v", "doc_u", "doc_v", (F.col("n_u") + F.col("n_v")).alias("both"), "parities_u", "parities_v")
    return told.mapInArrow(run, "u long, v long, doc_u long, doc_v long")


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compressed texts ``packed`` of the sets in ``pairs``, and of few others.

    The documents are picked where they are read, by a bitmap over hashes of their ids,
    so the other texts are not shuffled. Ids that share a bit with a wanted one only cost
    some work.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(PICK_BITS)).cast("int")
    wanted = np.zeros(PICK_BITS, bool)
    wanted[pairs.select(F.explode(F.array(bit("doc_u"), bit("doc_v"))).alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    picked = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(picked.value).view(bool)
        for batch in batches:
            chosen = batch.filter(pa.array(bits[batch.column(1).to_numpy()]))
            for start in range(0, chosen.num_rows, 256):
                texts = chosen.column(0).slice(start, 256).to_pylist()
                keys = [set_key(shingle_set(t)) for t in texts]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([zlib.compress(t.encode()) for t in texts], pa.binary())], names=["set", "packed"])

    return docs.select("text", bit("doc_id").alias("bit")).mapInArrow(run, "set long, packed binary")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``u``, ``v`` that are similar, compared by their whole shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = lambda packed: shingle_set(zlib.decompress(packed).decode())
        last, a = None, None
        for batch in batches:
            linked = []
            for u, x, y in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if u != last:
                    last, a = u, unpacked(x.as_py())
                b = unpacked(y.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(OF * common >= SHARED * (len(a) + len(b) - common))
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    u, v = (texts.select(F.col("set").alias(c), F.col("packed").alias(f"packed_{c}")) for c in "uv")
    return pairs.select("u", "v").join(v, "v").join(u, "u").select("u", "v", "packed_u", "packed_v").mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sizes and components: ``doc_id``, ``n_shingles``, ``component_id``, one row for each input row.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    NULL texts and texts without words have an empty set and no links; rows with a NULL
    id keep a NULL component. Ids must be whole numbers; rows that share an id count as
    one document that has all their links.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = docs.where("doc_id IS NOT NULL")
    profile = stored(_profile(docs), "profile")
    lists = stored(_lists(_index_entries(named, _frequent_tokens(profile))), "lists")

    with_set = profile.where("set IS NOT NULL AND doc_id IS NOT NULL")
    sets = with_set.groupBy("set").agg(F.min(F.struct("doc_id", "n", "parities")).alias("s")).select("set", F.col("s.doc_id").alias("doc"), "s.n", "s.parities")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(_plausible(pairs, sets), f"{name}-pairs")
        return stored(_links(pairs, _texts_of(named, pairs)), name)

    # Sets of rows that share an id belong together.
    owned = with_set.groupBy("doc_id").agg(F.min("set").alias("u"), F.max("set").alias("last"))
    shared = with_set.join(owned.where("u <> last"), "doc_id").select("u", F.col("set").alias("v"))
    beside = lists.select(F.explode(F.array("first", "before")).alias("u"), F.col("set").alias("v")).where("u IS NOT NULL").distinct()
    found = connected_components(shared.union(compared(beside, "beside")))
    for pairs in (_next_apart, _all_apart):
        links = compared(pairs(_mixed_lists(lists, found)), pairs.__name__.strip("_"))
        found = connected_components(found.select(F.col("node").alias("u"), F.col("component_id").alias("v")).union(links))

    component = F.coalesce("component_id", "u")
    placed = owned.join(found, F.col("u") == F.col("node"), "left").select("doc_id", component.alias("c"))
    smallest = placed.groupBy("c").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(smallest, "c").select(F.col("doc_id").alias("id"), "component_id")
    return profile.where("token IS NULL").join(placed, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _mixed_lists(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Lists with sets of different components ``c``, except those of up to three sets.

    In such a short list, each pair holds the first set or follows one another.
    """
    members = lists.where("length > 3").select("token", "set", "n", "at").join(found, F.col("set") == F.col("node"), "left")
    members = members.select("token", "set", "n", "at", F.coalesce("component_id", "set").alias("c"))
    mixed = members.groupBy("token").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high").select("token")
    return members.join(mixed, "token", "left_semi")


def _next_apart(members: DataFrame) -> DataFrame:
    """Pairs from different components that lie close together in an order of its own for each list.

    A set that was not linked yet meets many others of its kind here, so few are left to be compared with all.
    """
    ahead = Window.partitionBy("token").orderBy(F.xxhash64("token", "set")).rowsBetween(-NEIGHBOURS, -1)
    met = members.withColumn("near", F.collect_list(F.struct("set", "n", "at", "c")).over(ahead)).withColumn("b", F.explode("near"))
    return met.where("b.c <> c AND " + _may_link("n", "at", "b.n", "b.at")).select(F.least("set", "b.set").alias("u"), F.greatest("set", "b.set").alias("v")).distinct()


def _all_apart(members: DataFrame) -> DataFrame:
    """All pairs within a list that are in different components and may be similar."""
    a, b = members.alias("a"), members.alias("b")
    apart = F.expr("a.set < b.set AND a.c <> b.c AND " + _may_link("a.n", "a.at", "b.n", "b.at"))
    return a.join(b, (F.col("a.token") == F.col("b.token")) & apart).select(F.col("a.set").alias("u"), F.col("b.set").alias("v")).distinct()
