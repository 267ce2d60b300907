"""Token ids of whole documents in ORC files, in the order of the document ids.

ORC keeps runs of integers packed, cuts a file into stripes that tasks read on their own,
and stores the least and greatest document id of each stripe and of every few thousand
rows, with a Bloom filter beside them. A reader that asks for some documents therefore skips the
stripes and rows that cannot hold them.

Each row also says where its document begins in its file. The totals of the files, one
small row each, turn that into a position among all ids, so no pass over the corpus is
needed to number it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.packing import load_encoder

#: Bytes of a stripe and rows between index entries.
STRIPE_BYTES, INDEX_STRIDE = 64 << 20, 1000
#: Documents encoded at a time; bounds a worker's memory beside one long text.
SLICE_ROWS = 64


def write_token_files(docs: DataFrame, folder: str, ranks_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, as ORC under ``folder``.

    Rows ascend by id within and across files: ``doc_id``, ``file`` (its number), ``begins``
    (ids before the document in its file), ``n_tokens`` and ``ids``. NULL ids come first; rows
    that share an id are ordered by a hash of their text. NULL and empty texts give the end id alone.
    ``files`` sets how many files are cut at most; by default it is the number of shuffle partitions.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    order = ["doc_id", F.xxhash64("text")]
    ordered = (source.repartitionByRange(files, *order) if files else source.repartitionByRange(*order)).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number, begins = load_encoder(ranks_file).ids, TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = [encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(found) + 1 for found in ids)])
                flat = np.concatenate([some for found in ids for some in (found, end)]).view(np.int32)
                columns = [part.column(0), pa.array(np.full(len(ids), number, np.int32)), pa.array(begins + ends[:-1]), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "begins", "n_tokens", "ids"])
                begins += int(ends[-1])

    encoded = ordered.mapInArrow(run, f"doc_id {kind}, file int, begins long, n_tokens long, ids array<int>")
    settings = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "orc.row.index.stride": str(INDEX_STRIDE), "orc.stripe.size": str(STRIPE_BYTES), "compression": "zstd"}
    encoded.write.options(**settings).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    A condition on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(folder)
    # One small row for each file, so at most as many as a shuffle has partitions: safe to broadcast.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    return rows.join(F.broadcast(totals.select("file", before.alias("before"))), "file").select("doc_id", (F.col("before") + F.col("begins")).alias("start"), "n_tokens", "ids")


def checksum_ids(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    source = documents.select("doc_id", "start", "n_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            flat, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, start long, n_tokens long, ids_crc32 long")
