"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Permuting and multiplying the vectors of
three letters in a row binds them into one for the trigram; a text's vector is the sum
over its trigrams. Vectors of labelled texts are bundled into one prototype per
language, and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.texts import SLICE_ROWS, map_texts

DIMENSIONS = 1024
#: Trigrams whose vectors a worker builds at a time.
GATHERED = 4096
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    """The random vector of a code point, the same in every process."""
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _trigrams(text: str) -> np.ndarray:
    """Trigrams of letters, with each run of other characters as one gap, packed into integers."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector of length 1 for each text; zeros for a text without letters."""
    found = [_trigrams(text) for text in texts]
    distinct, places = np.unique(np.concatenate(found), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for low in range(0, len(distinct), GATHERED):
        part = distinct[low : low + GATHERED]
        letters = [part >> 42, part >> 21 & 0x1FFFFF, part & 0x1FFFFF]
        bound = np.ones((len(part), DIMENSIONS), np.int8)
        for shift, codes in enumerate(letters):
            known, at = np.unique(codes, return_inverse=True)
            bound *= np.stack([np.roll(_letter_vector(int(c)), shift) for c in known])[at]
        here = (places >= low) & (places < low + GATHERED)
        counts = np.bincount(rows[here] * len(part) + places[here] - low, minlength=len(texts) * len(part))
        total += counts.reshape(len(texts), len(part)).astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(length == 0, 1, length)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype of each language in ``lang_col``; rows with a NULL text or language teach nothing.

    Tasks add up their texts' vectors in whole numbers, so the prototypes do not depend
    on how rows are spread. Only one vector per language reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                langs, texts = (c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns)
                whole = np.rint(text_vectors(texts) * 10_000).astype(np.int64)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + whole[[x == lang for x in langs]].sum(axis=0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)], names=["lang", "i", "x"])

    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    added = usable.mapInArrow(run, "lang string, i int, x long").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    prototypes: dict[str, np.ndarray] = {}
    for row in added.collect():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.i] = row.x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Predict every whole text's language: ``doc_id``, ``lang_pred`` and ``score``, one row for each input row.

    ``score`` is the cosine with the winning prototype, 0 at least. NULL texts, texts
    without a letter, and all texts if nothing was learned give ``und`` with score 0.
    Equal cosines go to the alphabetically first language. Columns in ``keep`` stay.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)

    def make():
        def predict(texts: list[str]) -> dict[str, object]:
            if not names:
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
            known = [any(map(str.isalpha, text)) for text in texts]
            cosines = text_vectors(texts) @ matrix.T
            best = cosines.argmax(axis=1)
            scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)
            return {
                "lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known)],
                "score": [s if k else 0.0 for s, k in zip(scores.tolist(), known)],
            }

        return predict

    return map_texts(docs, make, "lang_pred string, score double", id_col, text_col, keep)
