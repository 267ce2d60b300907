"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree holds every word of the training texts with a discounted
probability, and the rest of the mass for unseen words. Deeper states are contexts of
one or two words. A next word is told apart in a context once both were seen together
``LEAST_SEEN`` times, and a context is retained if its next words diverge from those of
its suffix by more than the description length of its own parameters. A word is scored
in the longest retained state that its history ends with, smoothed with the shorter ones.

The tree grows with the corpus, so it never meets in one place: texts are stored in
chunks of some million words. Words, then runs of two and of three, are counted in a
shuffle by ranges of their keys: a chunk sends its ascending keys, packed, to each range
and gets back their totals in the same order, so neither keys nor chunks travel again. A
run is only looked for where its two shorter parts are frequent, which loses none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.session import new_work_dir

CHUNK_TOKENS = 1_000_000
#: Runs are counted by ranges of their keys; one range has the runs of about so many tokens.
RANGE_TOKENS = 2_000_000
#: Most words of a run: a context and the word after it.
LONGEST = 3
#: A context with its next word is told apart when seen so often, however large the corpus.
LEAST_SEEN = 5
#: Weight of the shorter context, in words.
SMOOTHING = 16.0
END = np.uint64(xxhash.xxh64_intdigest(b""))


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as indices into the ascending distinct word hashes of their chunk."""
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, found, size = TaskContext.get().partitionId() << 24, [], [], 0

        def given() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(found), return_inverse=True)
            ids, flags = zip(*rows)
            chunk = {"chunk": number, "doc_ids": ids, "held_out": flags, "ends": np.cumsum([len(f) for f in found]).tolist(), "words": words.tobytes(), "tokens": tokens.astype(np.uint32).tobytes()}
            return pa.RecordBatch.from_pylist([chunk], schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for doc_id, held, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    words = text.encode().lower().split()
                    hashes = np.empty(len(words) + 1, np.uint64)
                    hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                    hashes[-1] = END
                    rows.append((doc_id, held))
                    found.append(hashes)
                    size += len(hashes)
                    if size >= CHUNK_TOKENS:
                        yield given()
                        number, rows, found, size = number + 1, [], [], 0
        if rows:
            yield given()

    return docs.mapInArrow(run, "chunk long, doc_ids array<long>, held_out array<boolean>, ends array<long>, words binary, tokens binary")


@dataclass
class _Chunk:
    """A stored chunk: its documents' bounds, distinct words, token indices and which tokens train."""

    doc_ids: list[int]
    held_out: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def of(row: dict) -> _Chunk:
        return _Chunk(row["doc_ids"], np.array(row["held_out"], bool), np.array(row["ends"]), np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], np.uint32))

    @property
    def trains(self) -> np.ndarray:
        return np.repeat(~self.held_out, np.diff(self.ends, prepend=0))

    def runs(self, facts: list[np.ndarray]) -> tuple[_Known, list[np.ndarray], np.ndarray, np.ndarray]:
        """What is known of the runs that end at each token, given the facts on those of one word, of two and so on.

        First the known runs and each token's places among them, by length; then the keys
        of the runs one word longer, and which of these can be frequent. The first text
        of a chunk begins after an end, as every other text does; no context reaches
        beyond that end.
        """
        last = self.words[self.tokens]
        keys, found, at = last, self.words, self.tokens.astype(np.int64)
        held, places, size = [], [], 0
        for known in facts:
            often = np.append(known >> 1, 0)[at] >= LEAST_SEEN
            goes_on = often & (last != END) if places else often
            held.append(found)
            places.append(np.where(at >= 0, at + size, -1))
            size += len(found)
            keys, possible = _longer(np.roll(keys, 1), last), np.roll(goes_on, 1) & often
            if len(places) < len(facts):
                at = np.full(len(last), -1)
                found, at[possible] = np.unique(keys[possible], return_inverse=True)
        told = np.concatenate([*facts, [0]])
        return _Known(np.append(np.concatenate(held), np.uint64(2**64 - 1)), told >> 1, (told & 1).astype(bool), np.full(len(told), -1)), places, keys, possible


@dataclass
class _Known:
    """What all training texts hold of the words and runs of a chunk; the last entry stands for unknown ones."""

    keys: np.ndarray  # ascending among runs of the same length
    totals: np.ndarray
    first: np.ndarray  # whether the chunk is the one that answers for that run
    told: np.ndarray  # for retained states, how often a word followed that is told apart; -1 for others

    def contexts(self, places: list[np.ndarray]) -> np.ndarray:
        """Places of the chunk's frequent runs that a word can follow, by ascending key."""
        shorter = np.zeros(len(self.keys), bool)
        for at in places[:-1]:
            shorter[at] = True
        at = np.flatnonzero(shorter & (self.totals >= LEAST_SEEN))
        return at[np.argsort(self.keys[at])]

    def probabilities(self, places: list[np.ndarray], root: np.ndarray) -> np.ndarray:
        """Probability of each token in its longest retained state, given the root's."""
        found = root
        for context, run in zip(places, places[1:]):
            state = np.roll(context, 1)
            whole, told = self.totals[state], self.told[state]
            found = np.where(told >= 0, (self.totals[run] + (whole - told + SMOOTHING) * found) / (whole + SMOOTHING), found)
        return found

    def divergence(self, places: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """What the runs that this chunk answers for add to the divergence of their contexts from the suffixes.

        Ascending keys of the contexts, and a row for each: how often it occurs, how often
        with a next word that is told apart, the number of such words, and the divergence.
        """
        keys, rows = [], []
        for length in range(1, len(places)):
            run = places[length]
            mine = np.flatnonzero(self.first[run])
            run, at = np.unique(run[mine], return_index=True)
            at = mine[at]
            context, seen = places[length - 1][at - 1], self.totals[run]
            expected = self.totals[places[length - 1][at]] / (self.totals[places[length - 2][at - 1]] if length > 1 else n)
            gain = seen * np.log(seen / self.totals[context] / expected)
            context, of = np.unique(context, return_inverse=True)
            summed = lambda values: np.bincount(of, values, len(context))
            keys.append(self.keys[context])
            rows.append(np.column_stack([self.totals[context], summed(seen), np.bincount(of, minlength=len(context)), summed(gain)]).astype(float))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        return keys[order], np.concatenate(rows)[order]


def _longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a run followed by a word."""
    mixed = (run ^ run >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(29)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values as one binary for each stretch that ends at ``ends``."""
    width = values[:1].nbytes  # of a row; 0 if there is none
    offsets = np.concatenate([[0], ends]).astype(np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all binaries in a column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two bytes of ascending keys, which compress well, and the other six."""
    return (keys >> np.uint64(48)).astype(np.uint16), keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _keys(sent: pa.Table) -> np.ndarray:
    """All keys that were sent to a range."""
    high = _unpacked(sent["high"], np.uint16)
    keys = np.zeros((len(high), 8), np.uint8)
    keys[:, :6] = _unpacked(sent["low"], np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel() | high.astype(np.uint64) << np.uint64(48)


def _range_ends(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the ``2 ** bits`` key ranges ends among ascending keys."""
    return np.searchsorted(keys >> np.uint64(1) >> np.uint64(63 - bits), np.arange(1, 2**bits + 1, dtype=np.uint64))


def _sent(chunk: int, bits: int, keys: np.ndarray, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """A chunk's ascending keys, one row for each key range; ``columns`` are values with the ascending keys they belong to."""
    high, low = _split(keys)
    parts = {name: _packed(values, _range_ends(of, bits)) for name, (of, values) in {"high": (keys, high), "low": (keys, low), **columns}.items()}
    return pa.table({"chunk": np.full(2**bits, chunk), "part": np.arange(2**bits, dtype=np.int32), **parts})


SENT = "chunk long, part int, high binary, low binary"
ANSWERS = "chunk long, part int, small binary, rest binary"


def _answered(sent: pa.Table, facts: np.ndarray) -> pa.Table:
    """Facts on the keys that were sent, a row back to each chunk; most are small, so their last byte goes by itself."""
    ends = np.cumsum(pc.binary_length(sent["high"]).to_numpy()) // 2
    return pa.table([sent["chunk"], sent["part"], _packed(facts.astype(np.uint8), ends), _packed((facts >> 8).astype(np.uint32), ends)], names=["chunk", "part", "small", "rest"])


def _by_chunk(answers: DataFrame, name: str) -> DataFrame:
    """One row for each chunk: the facts on its keys, in their order, as column ``name``."""

    def run(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        facts = _unpacked(parts["rest"], np.uint32).astype(np.int64) << 8 | _unpacked(parts["small"], np.uint8)
        return pa.table([parts["chunk"][:1], pa.array([facts.tobytes()])], names=["chunk", name])

    return answers.groupBy("chunk").applyInArrow(run, f"chunk long, {name} binary")


def _totals(counted: DataFrame, length: int) -> DataFrame:
    """Twice the total of each chunk's keys in all chunks, and one more in the chunk that answers for the key.

    Of runs longer than a word, the infrequent ones count as unseen.
    """

    def run(sent: pa.Table) -> pa.Table:
        keys, seen = _keys(sent), _unpacked(sent["seen"], np.uint32)
        facts = np.zeros(len(keys), np.int64)
        if len(keys):
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            totals = np.add.reduceat(seen[order], starts, dtype=np.int64)
            if length > 1:
                totals[totals < LEAST_SEEN] = 0
            told = np.repeat(2 * totals, np.diff(starts, append=len(keys)))
            told[starts] += totals > 0
            facts[order] = told
        return _answered(sent, facts)

    return _by_chunk(counted.groupBy("part").applyInArrow(run, ANSWERS), f"facts_{length}")


def _word_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """Facts on each chunk's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk.of(row)
                seen = np.bincount(chunk.tokens[chunk.trains], minlength=len(chunk.words)).astype(np.uint32)
                yield from _sent(row["chunk"], bits, chunk.words, seen=(chunk.words, seen)).to_batches()

    return _totals(chunks.mapInArrow(run, f"{SENT}, seen binary"), 1)


def _vocabulary(words: DataFrame) -> tuple[int, int, int, int]:
    """Number of training tokens, of their distinct words, and of words seen once and twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                facts = np.frombuffer(row.as_buffer(), np.int64)
                totals = facts[facts & 1 == 1] >> 1
                yield pa.RecordBatch.from_pydict({"n": [int(totals.sum())], "v": [len(totals)], "ones": [int((totals == 1).sum())], "twos": [int((totals == 2).sum())]})

    counts = words.select("facts_1").mapInArrow(run, "n long, v long, ones long, twos long")
    return tuple(x or 0 for x in counts.agg(*(F.sum(c) for c in ("n", "v", "ones", "twos"))).first())


def _run_counts(chunks: DataFrame, length: int, bits: int) -> DataFrame:
    """Facts on each chunk's runs of ``length`` words that can be frequent, given those on all shorter ones."""

    def run(stored: pa.Table) -> pa.Table:
        row = stored.to_pylist()[0]
        chunk = _Chunk.of(row)
        _, _, keys, possible = chunk.runs(_facts(row, length - 1))
        found, of = np.unique(keys[possible], return_inverse=True)
        seen = np.bincount(of[chunk.trains[possible]], minlength=len(found)).astype(np.uint32)
        return _sent(row["chunk"], bits, found, seen=(found, seen))

    sent = chunks.groupBy("chunk").applyInArrow(run, f"{SENT}, seen binary")
    return _totals(sent, length)


def _states(chunks: DataFrame, n: int, bits: int) -> DataFrame:
    """Which of each chunk's contexts have next words that diverge enough from those of their suffix.

    The fact on a context is one more than ``told`` if its state is retained, and 0 if not.
    """

    def ask(stored: pa.Table) -> pa.Table:
        row = stored.to_pylist()[0]
        known, places, _, _ = _Chunk.of(row).runs(_facts(row, LONGEST))
        keys, rows = known.divergence(places, n)
        return _sent(row["chunk"], bits, known.keys[known.contexts(places)], led=(keys, keys), sums=(keys, rows))

    def decide(sent: pa.Table) -> pa.Table:
        asked, led = _keys(sent), _unpacked(sent["led"], np.uint64)
        rows = _unpacked(sent["sums"], np.float64).reshape(-1, 4)
        led, at, of = np.unique(led, return_index=True, return_inverse=True)
        told, words, gain = (np.bincount(of, rows[:, k], len(led)) for k in (1, 2, 3))
        retained = gain > 0.5 * (words + 1) * np.log(rows[at, 0])
        led, told = np.append(led[retained], np.uint64(2**64 - 1)), np.append(told[retained], -1).astype(np.int64)
        at = np.searchsorted(led, asked)
        return _answered(sent, np.where(led[at] == asked, told[at] + 1, 0))

    sent = chunks.groupBy("chunk").applyInArrow(ask, f"{SENT}, led binary, sums binary")
    return _by_chunk(sent.groupBy("part").applyInArrow(decide, ANSWERS), "states")


def _facts(row: dict, longest: int) -> list[np.ndarray]:
    """The facts on a chunk's runs of up to ``longest`` words."""
    return [np.frombuffer(row[f"facts_{length}"], np.int64) for length in range(1, longest + 1)]


def _bucketed(table: DataFrame, folder: str) -> DataFrame:
    """The table, stored in buckets by chunk, so that joins by chunk shuffle nothing."""
    spark = table.sparkSession
    name = f"suffix_tree_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.write.bucketBy(buckets, "chunk").option("compression", "zstd").option("path", folder).saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # looks the name up, which is not needed any more; the files stay
    spark.sql(f"DROP TABLE {name}")
    return stored


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    Tokens are the words of a text, with A-Z lower-cased, and one end. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (suffix tree), both
    log10 probabilities; one row for each input row. NULL and empty texts consist of an
    end only. Unseen words share one probability. Ids must be whole numbers.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "suffix-tree")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = _bucketed(_chunks(rows), f"{folder}/chunks")
    size = chunks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = (size // RANGE_TOKENS).bit_length()

    words = _bucketed(_word_counts(chunks, bits), f"{folder}/words")
    n, v, ones, twos = _vocabulary(words)
    discount = ones / (ones + 2 * twos) if ones and twos else 0.5
    chunks = chunks.join(words.hint("merge"), "chunk")
    for length in range(2, LONGEST + 1):
        chunks = chunks.join(_bucketed(_run_counts(chunks, length, bits), f"{folder}/runs-{length}").hint("merge"), "chunk")
    chunks = chunks.join(_bucketed(_states(chunks, n, bits), f"{folder}/states").hint("merge"), "chunk")
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(stored: pa.Table) -> pa.Table:
        row = stored.to_pylist()[0]
        chunk = _Chunk.of(row)
        found, places, _, _ = chunk.runs(_facts(row, LONGEST))
        found.told[found.contexts(places)] = np.frombuffer(row["states"], np.int64) - 1
        count = found.totals[: len(chunk.words)]
        # An unseen word has what the discounts have taken from the seen ones.
        root = np.where(count > 0, count - discount, max(discount * v, 1e-9)) / max(n, 1)
        base = np.log10((count + 1) / (n + v + 1))
        model = np.log10(found.probabilities(places, root[chunk.tokens]))
        starts = np.concatenate([[0], chunk.ends[:-1]])
        summed = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table([pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.held_out), pa.array(chunk.ends - starts), summed((count > 0).astype(np.int64)[chunk.tokens]), pa.array(np.full(len(starts), n)), summed(base[chunk.tokens]), summed(model)], names=names)

    return chunks.groupBy("chunk").applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
