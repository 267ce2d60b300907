"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut by a split pattern; each cut is merged on its own, always taking the pair
of neighbours with the lowest merge rank and, among equals, the leftmost. The new cuts of
many texts share one queue. Their pairs wait in one bucket per rank, and a two-level bitmap
marks the ranks whose bucket is filled, so the next rank is found by two find-first-set
steps however long the cuts are. Pairs that a merge has changed meanwhile are skipped when
they come up. The work for a cut of n bytes is about n log n, where rescanning all pairs
after each merge takes n².

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column:
four bytes a token, without per-element overhead in rows, shuffles or files.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from funnelkit.llm.texts import map_texts

#: Cuts of the public 50k byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Cuts, and space-separated pieces, whose ids a worker remembers; later ones are forgotten after each call.
REMEMBERED = 300_000


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes = {i: token for token, i in ranks.items()}
        self._single = [ranks[bytes([b])] for b in range(256)]
        self._find = regex.compile(pattern).findall
        self._cuts: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}  # a piece stands for itself after a space

    def merge(self, cuts: list[bytes]) -> list[bytes]:
        """Packed ids of each cut; no cut may be empty."""
        get = self._ranks.get
        text = b"".join(cuts)
        n = len(text)
        ids = [self._single[b] for b in text]
        end = list(range(1, n + 1))  # end[i]: where the token that starts at i ends
        before = list(range(-1, n - 1))  # start of the token before the one at i
        pair = [get(text[i : i + 2]) for i in range(n)]  # rank at which the token at i merges with the next one
        bound = bytearray(n + 1)  # where cuts begin; nothing merges across
        bound[0] = 1
        at = 0
        for cut in cuts:
            at += len(cut)
            bound[at] = 1
            pair[at - 1] = None

        buckets: dict[int, list[int]] = {}
        for i in range(n - 1, -1, -1):
            if (rank := pair[i]) is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
        low: dict[int, int] = {}
        high = 0
        for rank in buckets:
            low[rank >> 8] = low.get(rank >> 8, 0) | 1 << (rank & 255)
            high |= 1 << (rank >> 8)
        mixed = set()  # ranks whose bucket is not in descending order

        while high:
            word = (high & -high).bit_length() - 1
            bits = low[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            low[word] = bits = bits & (bits - 1)
            if not bits:
                high &= high - 1
            bucket = buckets.pop(rank)
            if rank in mixed:
                mixed.discard(rank)
                bucket.sort(reverse=True)
            lowest = rank
            while bucket and lowest == rank:
                i = bucket.pop()
                if pair[i] != rank:
                    continue  # an earlier merge changed this pair
                gone = end[i]
                stop = end[i] = end[gone]
                ids[i] = rank
                pair[i] = pair[gone] = None
                changed = () if bound[i] else ((before[i], stop),)
                if not bound[stop]:
                    before[stop] = i
                    changed += ((i, end[stop]),)
                for start, upto in changed:
                    new = pair[start] = get(text[start:upto])
                    if new is None:
                        continue
                    if new in buckets:
                        buckets[new].append(start)
                        mixed.add(new)
                    else:
                        buckets[new] = [start]
                        low[new >> 8] = low.get(new >> 8, 0) | 1 << (new & 255)
                        high |= 1 << (new >> 8)
                        if new < lowest:
                            lowest = new
            if bucket:  # a lower rank has come up and goes first
                buckets[rank] = bucket
                low[word] = low.get(word, 0) | 1 << (rank & 255)
                high |= 1 << word

        packed, at = [], 0
        for cut in cuts:
            found, stop = array("I"), at + len(cut)
            while at < stop:
                found.append(ids[at])
                at = end[at]
            packed.append(found.tobytes())
        return packed

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new cuts."""
        rest = []
        for cut in new:
            if (whole := self._ranks.get(cut.encode())) is not None:
                self._cuts[cut] = array("I", [whole]).tobytes()
            else:
                rest.append(cut)
        self._cuts.update(zip(rest, self.merge([cut.encode() for cut in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts.

        Where every space stands alone, the cuts of a space-separated piece do not
        depend on its neighbours, so the ids of repeated pieces are reused.
        """
        parts, new = [], {}
        for text in texts:
            first, *pieces = text.split(" ")
            unknown = set(pieces).difference(self._pieces).difference(new)
            if all(piece and not piece[-1].isspace() for piece in unknown):
                new.update((piece, self._find(" " + piece)) for piece in unknown)
                parts.append((self._find(first), pieces))
            else:
                parts.append((self._find(text), []))
        new_cuts = set(chain.from_iterable(chain(new.values(), (cuts for cuts, _ in parts)))).difference(self._cuts)
        self._learn(new_cuts)
        of_cut, of_piece = self._cuts.__getitem__, self._pieces.__getitem__
        self._pieces.update((piece, b"".join(map(of_cut, cuts))) for piece, cuts in new.items())
        encoded = [b"".join([*map(of_cut, cuts), *map(of_piece, pieces)]) for cuts, pieces in parts]
        for known, added in ((self._cuts, new_cuts), (self._pieces, new)):
            if len(known) > REMEMBERED:
                for key in added:
                    del known[key]
        return encoded

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = array("I")
        ids.frombytes(packed)
        return b"".join(map(self._bytes.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The encoder for a rank file, built once in each worker process."""
    return ByteBpe(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id``, ``token_ids`` (packed), one row for each input row.

    NULL and empty texts give no ids. Special strings are ordinary text.
    """

    def make():
        encode = load_bpe(ranks_file).encode
        return lambda texts: {"token_ids": pa.array(encode(texts), pa.binary())}

    return map_texts(docs, make, "token_ids binary", id_col, text_col)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode packed ids: ``doc_id``, ``token_ids`` and ``decoded`` (bytes), one row for each input row.

    NULL ids decode to no bytes; an id outside the vocabulary is an error.
    """

    def run(batches):
        decode = load_bpe(ranks_file).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([decode(x or b"") for x in part.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "token_ids", "decoded"])

    source = encoded.select("doc_id", "token_ids")
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, token_ids binary, decoded binary")
