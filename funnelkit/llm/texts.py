"""Run a per-text function over a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows handed to a text function at a time; bounds a worker's memory beside one long text.
SLICE_ROWS = 256


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], dict[str, object]]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a text function to every whole text, keeping the id.

    ``make`` is called once in each task and returns a function from a list of texts to
    the result columns. NULL texts count as empty. The result holds the id as
    ``doc_id``, the columns of ``keep`` under their own names, and those of ``schema``.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), *(F.col(c) for c in keep), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kept = ["doc_id", *keep]
    kinds = dict(source.dtypes)
    out_schema = ", ".join(f"`{c}` {kinds[c]}" for c in kept) + ", " + schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = apply(part.column(len(kept)).to_pylist())
                columns = [part.column(i) for i in range(len(kept))] + [pa.array(v) if not isinstance(v, pa.Array) else v for v in made.values()]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *made])

    return source.mapInArrow(run, out_schema)
