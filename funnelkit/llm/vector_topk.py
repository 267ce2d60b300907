"""Exact largest inner products, with candidates grouped by vector length.

Vectors are sorted by length and stored in blocks, each with its greatest length. A query
first meets the block of the longest vectors, which gives it a score that its last
result must reach. A later block then needs a certain cosine to matter. Blocks that would need
more than 1 are skipped. Where a high cosine is needed, only vectors whose value in
the query's largest coordinate allows it are multiplied; elsewhere only vectors that are
long enough. What remains is computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.whole_vectors import exact_products, is_finite_vector, scaled_vector
from funnelkit.session import new_work_dir

BLOCK = 4096
QUERY_BLOCK = 256
#: From this local cosine on, coordinates prune; below it, lengths do.
HIGH_COSINE = 0.5
BLOCK_SCHEMA = "dim int, longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors of one dimension and similar length: ids and values as packed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dim, ids, rows = None, [], []

        def given() -> pa.RecordBatch:
            values = np.array(rows, np.int64).reshape(len(ids), dim)
            longest = float(np.sqrt((values.astype(float) ** 2).sum(axis=1).max(initial=0)))
            return pa.RecordBatch.from_pylist([{"dim": dim, "longest": longest, "ids": np.array(ids, np.int64).tobytes(), "vectors": values.tobytes()}], schema)

        schema = pa.schema([("dim", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (len(vector) != dim or len(ids) == size):
                    yield given()
                    ids, rows = [], []
                dim = len(vector)
                ids.append(vec_id)
                rows.append(vector)
        if ids:
            yield given()

    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    ordered = vectors.select("vec_id", "vector", F.size("vector").alias("dim"), length.alias("length"))
    ordered = ordered.repartitionByRange("dim", F.desc("length"), "vec_id").sortWithinPartitions("dim", F.desc("length"), "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(run, BLOCK_SCHEMA)


def best_in_block(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The up to ``k`` best (query, id, score) of a block that reach each query's ``least`` score."""
    fits = vectors.shape[1] * float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0)) < 2**53
    values = vectors.astype(float) if fits else vectors
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    units = vectors / np.where(lengths == 0, 1, lengths)[:, None]
    for query, floor, query_id in zip(queries, least, query_ids):
        norm = float(np.sqrt((query.astype(float) ** 2).sum()))
        reach = norm * lengths.max(initial=0)
        chosen = None
        if floor > 0:
            if floor > reach * (1 + 1e-9):
                continue
            cosine = floor / reach
            chosen = lengths * norm >= floor * (1 - 1e-9)
            if cosine >= HIGH_COSINE:
                at = int(np.abs(query).argmax())
                along = float(query[at]) / norm
                # The rest of both unit vectors adds at most the product of its lengths.
                chosen &= along * units[:, at] + np.sqrt(max(0.0, 1 - along * along) * np.clip(1 - units[:, at] ** 2, 0, 1)) >= cosine - 1e-9
            chosen = np.flatnonzero(chosen)
        near = values if chosen is None else values[chosen]
        scores = near @ query.astype(float) if fits else exact_products(near, query)
        own = ids if chosen is None else ids[chosen]
        allowed = (own != query_id) & (scores >= floor)
        scores, own = scores[allowed].astype(np.int64), own[allowed]
        for j in np.lexsort((own, -scores))[:k]:
            yield int(query_id), int(own[j]), int(scores[j])


def top_products(
    vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", stripes: int = 32
) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Components x become floor(scale * x). ``is_query`` is an SQL condition on the input.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to
    the smaller id. Vectors that are NULL or hold a NULL or non-finite component, and rows
    with a NULL id, take no part; vectors of different dimension are not compared.
    A scaled component or a score that does not fit 64 bits fails the job. A repeated id is compared once
    per row, but never with itself.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-topk")
    usable = vectors.where(F.col(id_col).isNotNull() & is_finite_vector(vector_col))
    numbered = lambda rows: rows.select(F.col(id_col).cast("long").alias("vec_id"), scaled_vector(vector_col, scale).alias("vector"))
    _blocks(numbered(usable), BLOCK).write.parquet(f"{folder}/candidates")
    _blocks(numbered(usable.where(is_query)), QUERY_BLOCK).write.parquet(f"{folder}/queries")
    candidates, queries = (spark.read.parquet(f"{folder}/{name}") for name in ("candidates", "queries"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, list[tuple[int, int, int]]]]:
        """Each joined row with its query ids and the best products of its two blocks."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                floors = np.frombuffer(row["least"], np.float64) if row["least"] else np.full(len(asked), -np.inf)
                vectors, queries = (np.frombuffer(row[c], np.int64).reshape(len(n), row["dim"]) for c, n in (("vectors", ids), ("q_vectors", asked)))
                yield row, asked, list(best_in_block(queries, floors, vectors, ids, asked, k))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, asked, found in compared(batches):
            scores: dict[int, list[int]] = {}
            for query_id, _, score in found:
                scores.setdefault(query_id, []).append(score)
            # Rounded down, so that a score beyond 53 bits still reaches its own limit.
            least = [float(np.nextafter(float(min(scores[q])), -np.inf)) if len(scores.get(q, ())) == k else -np.inf for q in asked.tolist()]
            yield pa.RecordBatch.from_pylist([{"dim": row["dim"], "q_ids": row["q_ids"], "q_vectors": row["q_vectors"], "least": np.array(least).tobytes()}], pa.schema([("dim", pa.int32()), ("q_ids", pa.binary()), ("q_vectors", pa.binary()), ("least", pa.binary())]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in compared(batches):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    # The longest vectors of each dimension give every query a score to beat.
    asked = queries.select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    longest = candidates.groupBy("dim").agg(F.max_by(F.struct("ids", "vectors"), F.struct("longest", "ids")).alias("c")).select("dim", "c.*")
    asked = asked.join(longest, "dim").withColumn("least", F.lit(None).cast("binary")).mapInArrow(floors, "dim int, q_ids binary, q_vectors binary, least binary")
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked").withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    striped = candidates.withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))
    found = asked.join(striped, ["dim", "stripe"]).mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
