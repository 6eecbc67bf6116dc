"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors are spread over cells with slices of all other rows. A task holds the
anchors of a cell, up to ``ANCHORS`` of them, while the slice's rows stream past,
and keeps for each anchor only the best few. One pass finds each anchor's positives; a
second one finds, below each positive, the best rows within the margins.

What both passes keep is sorted by (anchor, descending score, id) in one shuffle.
A reader then walks down each anchor: a positive opens a window of scores, and the first
negatives that fall into it are returned. It remembers open windows only, never the rows of
an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import embeddings, finite, matrix_of, runs
from tillroll.workspace import cut_lineage, self_contained

#: Anchors that a task holds at a time.
ANCHORS = 65_536
#: Scores that a task computes at a time.
SCORES = 1 << 21
#: Components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256
NO_LIMIT = np.iinfo(np.int64).max


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two whole-number matrices.

    No partial sum exceeds the product of the lengths of two rows, so floating
    point is exact while that fits its digits.
    """
    bound = np.prod([np.sqrt((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for side in (left, right)]) * 1.01
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


class Best:
    """The first ``k`` rows within each window of each anchor, by descending score, then id.

    Repeated rows count once. Rows come in order of their id, so a later row must score more than the
    last one kept.
    """

    def __init__(self, anchors: pa.Table, k: int, margins: tuple[int, int] | None):
        self.k = k
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = matrix_of(anchors["vector"].combine_chunks())
        self.same_label = margins is None
        if margins is None:
            self.high = np.full((len(self.ids), 1), NO_LIMIT)
            self.bar = -self.high
        else:
            scores = matrix_of(anchors["positives"].combine_chunks())
            low, high = margins
            # margins turn around below zero, which leaves no score between them
            self.high, self.bar = high * scores // 100, -(-low * scores // 100) - 1
            absent = np.arange(scores.shape[1]) >= anchors["positives"].combine_chunks().value_lengths().to_numpy()[:, None]
            self.high[absent] = -NO_LIMIT
        self.kept = [np.empty(0, dtype=np.int64)] * 3

    def see(self, rows: pa.RecordBatch) -> None:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = matrix_of(rows["vector"], self.vectors.shape[1])
        if vectors.shape[1] > self.vectors.shape[1]:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
        start, step = 0, 64  # few rows at first, as nothing bars them yet
        while start < len(ids):
            part = slice(start, start + step)
            scores = inner_products(self.vectors, vectors[part])
            fits = (self.labels[:, None] == labels[part]) == self.same_label
            if self.same_label:
                fits &= self.ids[:, None] != ids[part]
            for window in range(self.high.shape[1]):
                inside = fits & (scores <= self.high[:, window, None].astype(scores.dtype)) & (scores > self.bar[:, window, None].astype(scores.dtype))
                anchor, row = np.nonzero(inside)
                if len(anchor):
                    self._keep(anchor * self.high.shape[1] + window, scores[anchor, row].astype(np.int64), ids[part][row])
            start, step = start + step, min(2 * step, max(64, SCORES // len(self.ids)))

    def _keep(self, *found: np.ndarray) -> None:
        windows, scores, ids = (np.concatenate(pair) for pair in zip(self.kept, found))
        order = np.lexsort((ids, -scores, windows))
        order = order[np.diff(np.stack([windows, scores, ids])[:, order], prepend=-1).any(axis=0)]  # repeated rows once
        windows, scores, ids = windows[order], scores[order], ids[order]
        first = np.searchsorted(windows, windows)
        place = np.arange(len(windows)) - first
        last = place == self.k - 1
        self.bar.reshape(-1)[windows[last]] = scores[last]
        self.kept = [column[place < self.k] for column in (windows, scores, ids)]

    def rows(self) -> pa.RecordBatch:
        """The rows kept, once per anchor."""
        windows, scores, ids = self.kept
        found = np.unique(np.stack([windows // self.high.shape[1], scores, ids]), axis=1) if len(ids) else np.empty((3, 0), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[found[0]]), pa.array(found[1]), pa.array(found[2])], names=["anchor_id", "score", "id"])


def best_rows(rows: DataFrame, anchors: DataFrame, k: int, margins: tuple[int, int] | None = None) -> DataFrame:
    """``anchor_id``, ``score``, ``id``: a few rows per anchor and slice of rows that hold each anchor's best.

    Without ``margins`` these are the ``k`` best other rows of the anchor's label. With
    them (low and high percent), they are the ``k`` best rows of another label between
    the margins of each score in the anchor's ``positives``.
    """
    spark = rows.sparkSession
    blocks = -(-anchors.count() // ANCHORS) or 1
    slices = -(-spark.sparkContext.defaultParallelism // blocks)
    cell = F.col("block") * slices + F.col("slice")
    block, part = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)).cast("int")
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for n, name in ((slices, "slice"), (blocks, "block"))]
    held = anchors.select("*", block.alias("block"), every[0]).select(cell.alias("cell"), F.lit(0).alias("passing"), "id", "label", "vector", "positives")
    passing = rows.select("*", part.alias("slice"), every[1]).select(
        cell.alias("cell"), F.lit(1).alias("passing"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("positives"))
    dealt = held.unionByName(passing).repartitionById(blocks * slices, "cell").sortWithinPartitions("cell", "passing", "id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, at = None, [], None
        for (cell, is_passing), piece in runs(batches, "cell", "passing"):
            if cell != at:
                if best:
                    yield best.rows()
                best, waiting, at = None, [], cell
            if not is_passing:
                waiting.append(piece)
            elif waiting:
                best, waiting = Best(pa.Table.from_batches(waiting), k, margins), []
            if best and is_passing:
                best.see(piece)
        if best:
            yield best.rows()

    return dealt.mapInArrow(keep, "anchor_id long, score long, id long")


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Per anchor and positive, the first ``negatives`` rows of another label within the margins.

    ``table`` has ``id``, ``label`` and ``vector``. Rows with a null in these, or with a
    component that is null or not finite, take no part. Of anchors that share an
    id the one with the smallest label and vector counts; other rows count once if id and
    score are equal. A shorter vector counts as if followed by zeros. Scores are exact while they
    fit 64 bits. Positives without a negative in reach give no row.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    rows = table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector")).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    none = F.lit(None).cast("array<long>")
    found = best_rows(rows, anchors.withColumn("positives", none), positives)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = cut_lineage(found.withColumn("place", place).where(F.col("place") <= positives).drop("place"))
    scores = chosen.groupBy("anchor_id").agg(F.collect_list("score").alias("positives"))  # a handful for each anchor
    bounded = anchors.join(scores, anchors["id"] == scores["anchor_id"]).drop("anchor_id")
    both = chosen.withColumn("negative", F.lit(0)).unionByName(best_rows(rows, bounded, negatives, (low, high)).withColumn("negative", F.lit(1)))
    # at equal scores the positive comes first, so its window is open
    down = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, row, negative in zip(*(batch[name].to_pylist() for name in ("anchor_id", "score", "id", "negative"))):
                if anchor != at:
                    at, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [window for window in windows if window[2] < negatives and low * window[1] <= 100 * score]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, PAIRS)], schema=PAIRS)

    return down.mapInArrow(walk, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


PAIRS = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                   ("positive_score", pa.int64()), ("negative_score", pa.int64())])


@self_contained
def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth stored embedding; every seventh row counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = embeddings(spark, root).select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(table, F.col("id") % 50 == 0)
