"""Near duplicates among embeddings of equal label, by Euclidean p-stable hashing.

A hash is the position of a unit vector along a random direction, cut into cells
of ``CELL_WIDTH``. ``HASHES`` of them form the key of a bucket, and each of ``TABLES``
tables has its own. Two unit vectors with a cosine of 0.98 are 0.2 apart; they share a
key in a given table with a chance of 0.26, and in at least one with 0.99.
Closer vectors meet more surely.

Only ids are shuffled to find the buckets that hold several vectors. Vectors join
those alone, and their cosines are computed in full. A crowded bucket is cut into blocks, and each pair of
blocks is one cell of work. A pair that meets in several tables counts in the first.
Cells return the number of links of each vector and a tree over linked ones, never all pairs. Equal
vectors are compared once and share the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import embeddings, finite, matrix_of, runs
from tillroll.llm.simhash import components
from tillroll.workspace import cut_lineage, self_contained

TABLES, HASHES, CELL_WIDTH = 16, 16, 2.0
SEED = 13
#: Parts of one that vectors and directions are rounded to before they are hashed.
FINE = 2 ** 20
#: Vectors of one bucket in a block; a cell compares two blocks.
BLOCK = 2_048


def bucket_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One key per vector and table; different tables and labels have different keys."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], TABLES * HASHES))
    shifts = random.uniform(0, CELL_WIDTH, TABLES * HASHES)
    mix = random.integers(1, 2 ** 63, HASHES + 2) | 1
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # products of whole numbers are exact, so a vector has the same keys in whatever batch it comes
    along = np.rint(units * FINE) @ np.rint(directions * FINE) / FINE ** 2
    cells = np.floor((along + shifts) / CELL_WIDTH).astype(np.int64).reshape(-1, TABLES, HASHES)
    mixed = (cells * mix[:HASHES]).sum(axis=2) + labels[:, None] * mix[HASHES] + np.arange(TABLES) * mix[HASHES + 1]
    return mixed ^ (mixed >> 29)


def with_keys(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and the ``keys`` of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):  # vectors of different lengths never meet
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(matrix_of(part["embedding"]).astype(np.float64), part["label"].to_numpy() * 100_003 + size)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["embedding"], lists], names=["vec_id", "embedding", "keys"])

    fields = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.select("vec_id", "embedding", "label").mapInArrow(
        run, f"vec_id {fields['vec_id']}, embedding {fields['embedding']}, keys array<long>")


def _tree(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the linked row it was reached from; itself where a group starts."""
    parents, waiting = np.arange(len(near)), np.ones(len(near), dtype=bool)
    for start in range(len(near)):
        queue = [start] if waiting[start] else []
        waiting[start] = False
        while queue:
            node = queue.pop()
            found = np.flatnonzero(near[node] & waiting)
            parents[found], waiting[found] = node, False
            queue += found.tolist()
    return parents


def compare(cell: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links found in one cell: per vector how many, copies counted, and one vector it is linked with."""
    ids, first = np.unique(cell["vec_id"].to_numpy(), return_index=True)
    cell = cell.take(first)
    part, copies = cell["part"].to_numpy(), cell["copies"].to_numpy()
    vectors, keys = (matrix_of(cell[name].combine_chunks()) for name in ("embedding", "keys"))
    vectors = vectors.astype(np.float64)
    lengths, earlier = np.linalg.norm(vectors, axis=1), range(cell["table"][0].as_py())
    near = np.empty((len(ids), len(ids)), dtype=bool)
    for start in range(0, len(ids), 256):
        rows = slice(start, start + 256)
        found = vectors[rows] @ vectors.T / (lengths[rows, None] * lengths) >= threshold
        if part.min() < part.max():
            found &= part[rows, None] != part  # each block is compared with itself in a cell of its own
        for table in earlier:
            found &= keys[rows, table, None] != keys[:, table]
        near[rows] = found
    np.fill_diagonal(near, False)
    links, parents = near @ copies, _tree(near)
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(column[some]) for column in (ids, links, ids[parents])], names=["vec_id", "links", "other"])


def direct_links(vectors: DataFrame, copies: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``links`` and ``other``: links found per cell, which add up, and trees that join all linked vectors.

    ``copies`` tells how many vectors an id stands for; others stand for one.
    """
    keyed = with_keys(vectors)
    members = keyed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key", blocks.alias("blocks"))
    crowded = members.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    held = keyed.join(copies, "vec_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))
    paired = crowded.join(held, "vec_id").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = paired.select("key", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "table", "vec_id", "part", "copies",
                          "embedding", "keys")
    dealt = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "vec_id", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, pieces = None, []
        for cell, piece in runs(batches, "key", "low", "high"):
            if cell != at and pieces:
                yield compare(pa.Table.from_batches(pieces), threshold)
                pieces = []
            at = cell
            pieces.append(piece)
        if pieces:
            yield compare(pa.Table.from_batches(pieces), threshold)

    return dealt.mapInArrow(run, "vec_id long, links long, other long")


def near_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Near duplicates of each vector among those of its label.

    ``table`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, the number of other vectors linked directly (``n_links``), the smallest id that links
    reach (``component_id``) and whether that is its own (``kept``). Rows with a null label or id, a
    null or zero vector or a component that is null or not finite link with nothing.
    Vectors of different lengths never link. Rows that share an id are taken for the same vector.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    # equal vectors are told by two hashes, 128 bits in all
    codes = usable.select("vec_id", F.xxhash64("label", "embedding").alias("h1"), F.xxhash64("embedding", "label").alias("h2")).distinct()
    classes = codes.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("copies > 1")
    copied = cut_lineage(codes.join(classes, ["h1", "h2"]).groupBy("vec_id").agg(F.min(F.struct("node", "copies")).alias("own")).select("vec_id", "own.*"))
    single = usable.join(copied.where("vec_id <> node").select("vec_id"), "vec_id", "left_anti")
    links = cut_lineage(direct_links(single, copied.where("vec_id = node").select("vec_id", "copies"), threshold))
    roots = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    named = rows.select("vec_id").join(copied, "vec_id", "left").withColumn("node", F.coalesce("node", "vec_id"))
    component = F.coalesce("root", "node")
    return named.join(counts, "node", "left").join(roots, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


@self_contained
def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of every stored embedding."""
    return near_vectors(embeddings(spark, root))
