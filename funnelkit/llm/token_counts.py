"""Count tokens of a lower-casing word-end BPE vocabulary without encoding every word.

Which strings does the vocabulary encode as a single token? That is settled once, by
encoding each word-final vocabulary entry alone. A cut of a text that is among
them counts one without being merged. Only the other cuts run through the merges, and
the counts of those met before are remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from funnelkit.llm.texts import map_texts

#: Cuts of the 49k word vocabulary after lower-casing; white space between them is dropped.
CUT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
WORD_END = "</w>"
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64


class _Merged(dict):
    """Tokens of a cut that is no single token, merged on first sight."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokens = tokenizer.model.tokenize
        self._spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, cut: str) -> int:
        count = len(self._tokens(cut if cut.isascii() and cut.isprintable() else self._spell(cut)[0][0]))
        if len(self) < REMEMBERED and len(cut) <= LONGEST_REMEMBERED:
            self[cut] = count
        return count


class _Counts(dict):
    """Tokens of a space-separated piece, from the counts of its cuts."""

    def __init__(self, tokenizer: Tokenizer):
        self._merged = _Merged(tokenizer)
        self._normalize = tokenizer.normalizer.normalize_str
        self._find = regex.compile(CUT_PATTERN).findall
        self.whole = provably_whole(tokenizer)

    def __missing__(self, piece: str) -> int:
        plain = piece.lower() if piece.isascii() else self._normalize(piece)
        count = sum([1 if cut in self.whole else self._merged[cut] for cut in self._find(plain)])
        if len(self) < REMEMBERED and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = count
        return count


def provably_whole(tokenizer: Tokenizer) -> frozenset[str]:
    """ASCII words of the vocabulary that the merges turn into exactly one token."""
    words = (token[: -len(WORD_END)] for token in tokenizer.get_vocab() if token.endswith(WORD_END) and token.isascii())
    return frozenset(word for word in words if word and len(tokenizer.model.tokenize(word)) == 1)


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, special strings included."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._pieces = _Counts(tokenizer)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string counts one."""
        known = self._pieces
        parts = self._special.split(text) if "<|" in text else [text]
        return len(parts) - 1 + sum([known[piece] for part in parts for piece in part.split(" ")])


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file, built once in each worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every whole text: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each input row.

    NULL and empty texts count 0. No begin, end or padding tokens are added.
    """

    def make():
        count = load_counter(tokenizer_file).count
        return lambda texts: {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [count(t) for t in texts]}

    return map_texts(docs, make, "n_bytes long, n_tokens long", id_col, text_col)
