"""Pack documents into fixed-length training sequences, in order and with few bad cuts.

The documents of a task form one stream of token ids. Where to cut it is a shortest-path
problem: a sequence costs its padding, and a cut costs nothing between documents, a
little after a sentence and more inside one. For a cut at i, the best previous cut j
minimises cost(j) + j over the last ``capacity`` tokens, which a monotone queue gives in
constant time. A sequence whose length is a power of two needs no padding, which the
end of a stream makes use of.

Memory is bounded by the longest document: a stretch of the stream is solved, all but
its last sequences are given out, and the rest joins the next stretch.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import ByteBpe, read_ranks

CAPACITY = 1024
#: What a cut costs, in tokens of padding.
AFTER_SENTENCE, INSIDE_SENTENCE = 1.0, 8.0
#: Inside sentences, cuts are considered at every so many tokens of the stream.
GRID = 64
#: Tokens of a stretch that is solved at once.
STRETCH = 1 << 18
END_OF_TEXT = "<|endoftext|>"
#: The same cuts as ``SPLIT_PATTERN``, in a form that the library's pattern matcher goes through without turning back.
QUICK_SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++|\p{White_Space}++$|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}"
#: The library's pattern matcher runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class StreamEncoder:
    """Ids of whole texts by a public vocabulary, and which ids end a sentence."""

    def __init__(self, ranks_file: str):
        ranks = read_ranks(ranks_file)
        self._encoding = tiktoken.Encoding("stream", pat_str=QUICK_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._plain, self._end = ByteBpe(ranks), array("I", [len(ranks)]).tobytes()
        self.ends_sentence = np.zeros(len(ranks) + 1, bool)
        self.ends_sentence[[i for token, i in ranks.items() if token.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in token]] = True

    def ids(self, text: str) -> np.ndarray:
        """Ids of a whole text; the end-of-text string counts as its own id."""
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return np.frombuffer(self._end.join(self._plain.encode(text.split(END_OF_TEXT))), np.uint32)
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def load_encoder(ranks_file: str) -> StreamEncoder:
    """The encoder for a rank file, built once in each worker process."""
    return StreamEncoder(ranks_file)


def choose_cuts(positions: list[int], penalties: list[float], capacity: int = CAPACITY) -> list[int]:
    """The cheapest cuts from ``positions[0]`` to ``positions[-1]``, both included.

    ``positions`` ascend by at most ``capacity``; ``penalties`` say what a cut at each
    costs. A sequence costs ``capacity`` less its length.
    """
    origin = {}
    queue = deque([(positions[0], float(positions[0]))])  # positions with rising cost + position
    for at, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][0] < at - capacity:
            queue.popleft()
        best_from, best = queue[0]
        total = best + capacity + penalty
        origin[at] = best_from
        while queue and queue[-1][1] >= total:
            queue.pop()
        queue.append((at, total))
    cuts = [positions[-1]]
    while cuts[-1] != positions[0]:
        cuts.append(origin[cuts[-1]])
    return cuts[::-1]


def last_cuts(start: int, stop: int, capacity: int = CAPACITY) -> list[int]:
    """Cut the end of a stream into powers of two where that is cheaper than padding it."""
    length = stop - start
    parts = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    if (len(parts) - 1) * INSIDE_SENTENCE >= capacity - length:
        return [stop]
    return [start := start + part for part in parts]


class _Stream:
    """Documents not given out yet, as one run of ids."""

    def __init__(self, encoder: StreamEncoder, first_sequence: int):
        self.encoder, self.sequence = encoder, first_sequence
        self.docs: list[tuple[object, int, np.ndarray]] = []  # id, tokens given out, all tokens
        self.size = 0

    def add(self, doc_id: object, text: str) -> None:
        ids = np.append(self.encoder.ids(text), np.uint32(0))
        self.docs.append((doc_id, 0, ids))
        self.size += len(ids)

    def pieces(self, final: bool) -> Iterator[tuple]:
        """Rows of finished sequences; all of them if the stream ends here."""
        if not self.docs:
            return
        ids = np.concatenate([tokens[done:] for _, done, tokens in self.docs])
        ends = np.cumsum([len(tokens) - done for _, done, tokens in self.docs])
        price = np.full(self.size + 1, np.inf)
        price[:: GRID] = INSIDE_SENTENCE
        price[1:][self.encoder.ends_sentence[ids]] = AFTER_SENTENCE
        price[ends] = price[0] = 0
        at = np.flatnonzero(price < np.inf)
        cuts = choose_cuts(at.tolist(), price[at].tolist())
        if final:
            cuts[-1:] = last_cuts(cuts[-2], cuts[-1])
        else:
            del cuts[max(2, bisect_left(cuts, self.size - 8 * CAPACITY)) :]
        ends = ends.tolist()
        doc, begun = 0, 0  # the document at hand, and where its rest begins in the stream
        for left, right in zip(cuts, cuts[1:]):
            here = left
            while here < right:
                doc_id, done, tokens = self.docs[doc]
                upto = min(right, ends[doc])
                yield doc_id, done + here - begun, upto - here, crc32(ids[here:upto]), len(tokens), self.sequence, here - left
                here = upto
                if here == ends[doc]:
                    doc, begun = doc + 1, here
            self.sequence += 1
        self.docs = self.docs[doc:]
        if self.docs and cuts[-1] > begun:
            doc_id, done, tokens = self.docs[0]
            self.docs[0] = (doc_id, done + cuts[-1] - begun, tokens)
        self.size -= cuts[-1]


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every whole document, followed by id 0, into sequences of at most 1024 ids.

    One row for each piece of a document: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Pieces of a document
    keep their order. NULL and empty texts give the single id 0; repeated rows are packed
    as often as they come. Sequences never span tasks; the last one of a task is cut into
    powers of two, which need no padding.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"doc_id {dict(source.dtypes)['doc_id']}, {PIECES}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(load_encoder(ranks_file), TaskContext.get().partitionId() << 40)
        names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]

        def given(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            first, *rest = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(first, kind), *(pa.array(c, pa.int64()) for c in rest)], names=names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, 64):
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)):
                    stream.add(*row)
                    if stream.size > STRETCH:
                        yield given(list(stream.pieces(final=False)), kind)
        if rows := list(stream.pieces(final=True)):
            yield given(rows, kind)

    return source.mapInArrow(run, schema)
