"""Hard negatives for contrastive training, mined exactly and for all windows at once.

Each positive of an anchor opens a window of scores, from half of the positive's score up to
95 hundredths of it, in which rows of other labels are hard negatives. The windows overlap. Their
upper limits cut the scores into disjoint slots, and every block of rows gives the best few of each slot.
A window's answer is then the best few of its own slot and all lower ones, so one pass over the
rows serves every positive.

Anchors and rows meet in cells: blocks of anchors by blocks of rows, each cell small enough
for a task's memory. No anchor's candidates are ever gathered in one place; a cell gives at
most the best few of each slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelkit.llm.whole_vectors import exact_products, is_finite_vector, scaled_vector
from funnelkit.session import new_work_dir

#: Vectors in a block of rows and in one of anchors.
ROWS, ANCHORS = 4096, 512
#: Blocks of either kind that may meet in one cell.
ROW_BLOCKS, ANCHOR_BLOCKS = 32, 128
#: A negative's score lies between these hundredths of its positive's.
LOWEST, HIGHEST = 50, 95
BLOCK = pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("positives", pa.binary())])
NONE = np.iinfo(np.int64).min


def _blocks(rows: DataFrame, size: int, positives: int) -> DataFrame:
    """Packed blocks of (id, label, vector, positives): up to ``size`` vectors of one dimension.

    The ``positives`` scores of a row are filled up with -1, which opens no window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            dims = vectors.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(dims, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(dims)]):
                for at in range(start, stop, size):
                    part = batch.slice(at, min(size, stop - at))
                    columns = [part.column(i).to_numpy(zero_copy_only=False).astype(np.int64).tobytes() for i in (0, 1)]
                    flat = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
                    scores = np.full((part.num_rows, positives), -1, np.int64)
                    for row, found in zip(scores, part.column(3).to_pylist()):
                        row[: len(found)] = found
                    yield pa.RecordBatch.from_pylist([{"dim": int(dims[start]), "ids": columns[0], "labels": columns[1], "vectors": flat, "positives": scores.tobytes()}], BLOCK)

    ordered = rows.select("id", "label", "vector", "positives", F.size("vector").alias("dim")).sortWithinPartitions("dim", "label", "id")
    return ordered.drop("dim").mapInArrow(run, "dim int, ids binary, labels binary, vectors binary, positives binary")


def _unpacked(block: dict) -> tuple[np.ndarray, ...]:
    ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
    return ids, labels, *(np.frombuffer(block[c], np.int64).reshape(len(ids), -1) for c in ("vectors", "positives"))


def same_label_slots(anchor_labels: np.ndarray, positives: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[np.ndarray]:
    """One slot, of all rows that share the anchor's label."""
    yield anchor_labels[:, None] == labels


def window_slots(anchor_labels: np.ndarray, positives: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[np.ndarray]:
    """For each positive, rows of other labels from its upper limit down to the next one's.

    ``positives`` descend. The last slot goes down to the lowest limit of all windows.
    """
    upper = positives // 100 * HIGHEST + positives % 100 * HIGHEST // 100
    lowest = -(-np.where(positives < 0, np.iinfo(np.int64).max, positives).min(axis=1) // (100 // LOWEST))
    other = (anchor_labels[:, None] != labels) & (scores >= lowest[:, None])
    for slot in range(positives.shape[1]):
        below = upper[:, slot + 1, None] if slot + 1 < positives.shape[1] else -1
        yield other & (scores <= upper[:, slot, None]) & (scores > below)


def best_of_slots(anchors: tuple, rows: tuple, slots: Callable, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` of every anchor's slots in a block: anchor ids, slots, row ids and scores.

    Rows that tie with the last of them come along.
    """
    (anchor_ids, anchor_labels, asked, positives), (ids, labels, vectors, _) = anchors, rows
    scores = exact_products(asked, vectors.T)
    found = []
    for slot, inside in enumerate(slots(anchor_labels, positives, labels, scores)):
        inside = np.where(inside & (anchor_ids[:, None] != ids), scores, NONE)
        least = np.partition(inside, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        at, which = np.nonzero((inside >= least[:, None]) & (inside > NONE))
        found.append((anchor_ids[at], np.full(len(at), slot), ids[which], scores[at, which]))
    return tuple(np.concatenate(c) for c in zip(*found))


def first_of_each(anchor_ids: np.ndarray, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` by falling score, then rising id, of every anchor's slots."""
    order = np.lexsort((ids, ~scores, slots, anchor_ids))
    anchor_ids, slots, ids, scores = (c[order] for c in (anchor_ids, slots, ids, scores))
    begins = np.ones(len(order), bool)
    begins[1:] = (anchor_ids[1:] != anchor_ids[:-1]) | (slots[1:] != slots[:-1])
    starts = np.flatnonzero(begins)
    kept = np.arange(len(order)) - starts[np.cumsum(begins) - 1] < k
    return anchor_ids[kept], slots[kept], ids[kept], scores[kept]


def _best(anchors: DataFrame, rows: DataFrame, slots: Callable, k: int) -> DataFrame:
    """The best ``k`` rows of every anchor's slots: ``anchor_id``, ``slot``, ``id``, ``score``."""
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    row_blocks = rows.count()
    groups, stripes = ceil(anchors.count() / ANCHOR_BLOCKS), max(ceil(row_blocks / ROW_BLOCKS), min(row_blocks, cores))
    side = lambda blocks, own, n, other, m: blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "slot", "id", "score")])

    def cell(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        for i in range(asked.num_rows):
            anchors = _unpacked(asked.slice(i, 1).to_pylist()[0])
            best = [best_of_slots(anchors, _unpacked(given.slice(j, 1).to_pylist()[0]), slots, k) for j in range(given.num_rows)]
            if best:
                found.append(pa.table([pa.array(c) for c in first_of_each(*(np.concatenate(c) for c in zip(*best)), k)], schema=schema))
        return pa.concat_tables(found)

    if not groups or not row_blocks:
        return anchors.sparkSession.createDataFrame([], "anchor_id long, slot long, id long, score long")
    keys = ["dim", "anchor_group", "stripe"]
    left = side(anchors, "anchor_group", groups, "stripe", stripes).groupBy(*keys)
    right = side(rows, "stripe", stripes, "anchor_group", groups).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(cell, "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str | Column, positives: int = 5, negatives: int = 3, scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    Components x become floor(scale * x), and a row's score is its inner product with the
    anchor. An anchor's positives are the ``positives`` best other rows of its label. For each,
    the ``negatives`` best rows of other labels that score 50 to 95 hundredths of it come back:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Equal scores go to the smaller id. Labels are whole numbers. Rows with a NULL id or label,
    and vectors that are NULL or hold a NULL or non-finite component, take no part; of rows
    that share an id, one does (smallest label, then smallest vector). Vectors of different
    dimension are not compared. A positive with a score below 0 has no negatives.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    is_anchor = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite_vector(vector_col))
    named = usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), scaled_vector(vector_col, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    named.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    no_positives = F.array().cast("array<long>").alias("positives")
    anchors = rows.where("is_anchor")
    _blocks(rows.select("id", "label", "vector", no_positives), ROWS, 0).write.parquet(f"{folder}/blocks")
    _blocks(anchors.select("id", "label", "vector", no_positives), ANCHORS, 0).write.parquet(f"{folder}/anchors")
    blocks = spark.read.parquet(f"{folder}/blocks")
    best = _best(spark.read.parquet(f"{folder}/anchors"), blocks, same_label_slots, positives)
    # At most ``positives`` rows an anchor, so each anchor's list is short.
    listed = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "score"))).alias("found")
    best.groupBy(F.col("anchor_id").alias("id")).agg(listed).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")
    asked = anchors.join(found, "id").select("id", "label", "vector", F.col("found.score").alias("positives"))
    _blocks(asked, ANCHORS, positives).write.parquet(f"{folder}/asked")

    slotted = _best(spark.read.parquet(f"{folder}/asked"), blocks, window_slots, negatives)
    # Slots descend, so sorted by score a window's own slot and all lower ones are a suffix.
    ranked = slotted.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "score", "slot"))).alias("ranked"))
    windows = found.select(F.col("id").alias("anchor_id"), F.posexplode("found").alias("window", "positive")).join(ranked, "anchor_id")
    wide = lambda c: c.cast("decimal(38,0)")
    suffix = F.slice(F.filter("ranked", lambda x: x.slot >= F.col("window")), 1, negatives)
    inside = F.filter(suffix, lambda x: wide(x.score) * 100 >= wide(F.col("positive.score")) * LOWEST)
    return windows.where("positive.score >= 0").select("anchor_id", "positive", F.posexplode(inside).alias("place", "negative")).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
