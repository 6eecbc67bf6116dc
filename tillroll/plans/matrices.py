"""Matrix jobs over ``matrix_lines``: parse, shape, multiply, powers, text output.

Each stored matrix is the set of text lines ``i,v0,v1,...`` with one name.
Reading one matrix filters on its name, which Parquet applies at the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import matrix as mx
from tillroll.sources import sinks
from tillroll.sources.tables import read_lines, read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_lines")


def matrix_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """One cell (matrix, i, j, value) per value field of every line, zeros included."""
    return mx.cells_from_lines(lines(spark, root), keep=["matrix"])


MATRIX_TEXT_SCAN_SQL = """
WITH l AS (SELECT matrix, string_split(value, ',') AS parts FROM matrix_lines),
c AS (SELECT matrix, CAST(parts[1] AS BIGINT) AS i, unnest(range(0, len(parts) - 1)) AS j, parts FROM l)
SELECT matrix, i, CAST(j AS BIGINT) AS j, CAST(parts[j + 2] AS DOUBLE) AS value FROM c
"""


def shapes(named_lines: DataFrame) -> DataFrame:
    """Per matrix name: inferred shape, number of lines, row indexes on several lines.

    The width is read from the field count of each line, so no line is
    exploded into cells.
    """
    parts = F.split(F.col("value"), ",")
    parsed = named_lines.select(
        "matrix", F.get(parts, 0).cast("bigint").alias("i"), (F.size(parts) - 1).alias("width"))
    per_row = parsed.groupBy("matrix", "i").agg(
        F.count(F.lit(1)).alias("n"), F.max("width").alias("width"))
    return per_row.groupBy("matrix").agg(
        (F.max("i") + 1).alias("n_rows"),
        F.max("width").cast("bigint").alias("n_cols"),
        F.sum("n").alias("lines"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_rows"),
    )


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    return shapes(lines(spark, root))


MATRIX_SHAPE_SQL = """
WITH p AS (SELECT matrix, CAST(string_split(value, ',')[1] AS BIGINT) AS i,
                  len(string_split(value, ',')) - 1 AS width FROM matrix_lines),
r AS (SELECT matrix, i, COUNT(*) AS n, MAX(width) AS width FROM p GROUP BY 1, 2)
SELECT matrix, MAX(i) + 1 AS n_rows, CAST(MAX(width) AS BIGINT) AS n_cols, CAST(SUM(n) AS BIGINT) AS lines,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_rows
FROM r GROUP BY matrix
"""


def stored_shapes(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, tuple[int, int, int]]:
    """(rows, columns, non-zero values) of the stored matrices ``names``, in one small job.

    The shape is the largest row index plus one and the widest line; lines are
    split but not exploded into cells. A name without lines gives (0, 0, 0).
    """
    parts = F.split(F.col("value"), ",")
    values = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    non_zero = F.size(F.filter(values, lambda v: F.coalesce(v.try_cast("double") != 0, F.lit(True))))
    rows = (
        lines(spark, root).where(F.col("matrix").isin(*names)).groupBy("matrix")
        .agg(F.max(F.get(parts, 0).try_cast("bigint")).alias("r"), F.max(F.size(parts) - 1).alias("c"),
             F.sum(non_zero).alias("nz"))
        .collect()
    )
    found = {r.matrix: ((r.r + 1) if r.r is not None else 0, r.c or 0, r.nz or 0) for r in rows}
    return {n: found.get(n, (0, 0, 0)) for n in names}


def stored(spark: SparkSession, root: str, name: str, shape: tuple[int, int, int] | None = None) -> mx.Matrix:
    """The stored matrix ``name``; its shape and non-zero count are read from its lines unless given."""
    named = lines(spark, root).where(F.col("matrix") == name)
    if shape is None:
        shape = stored_shapes(spark, root, [name])[name]
    return mx.from_cells(mx.cells_from_lines(named), shape[:2], nnz=shape[2])


def stored_all(spark: SparkSession, root: str, names: Sequence[str]) -> list[mx.Matrix]:
    """Several stored matrices, their shapes found in one job."""
    shapes = stored_shapes(spark, root, list(dict.fromkeys(names)))
    return [stored(spark, root, n, shapes[n]) for n in names]


def matrix_from_text(spark: SparkSession, path: str) -> mx.Matrix:
    """A matrix stored as plain text lines ``i,v0,v1,...`` at ``path``."""
    return mx.from_cells(mx.cells_from_lines(read_lines(spark, path)))


def matrix_multiply(spark: SparkSession, root: str, left: str = "a", right: str = "b") -> DataFrame:
    return mx.multiply(*stored_all(spark, root, [left, right])).cells


def _product_sql(left: str, right: str) -> str:
    return f"""
WITH c AS ({MATRIX_TEXT_SCAN_SQL}),
a AS (SELECT i, j, SUM(value) AS v FROM c WHERE matrix = '{left}' GROUP BY 1, 2),
b AS (SELECT i, j, SUM(value) AS v FROM c WHERE matrix = '{right}' GROUP BY 1, 2)
SELECT a.i, b.j, SUM(a.v * b.v) AS value FROM a JOIN b ON a.j = b.i GROUP BY 1, 2 HAVING SUM(a.v * b.v) <> 0
"""


MATRIX_MULTIPLY_SQL = _product_sql("a", "b")


@workspace.self_contained
def matrix_text_product(spark: SparkSession, root: str, left: str = "a", right: str = "b",
                        out: str | None = None) -> DataFrame:
    """The whole matrix job: multiply two stored matrices and write the product as text.

    Writes one ``MatrixEntry(i,j,value)`` line per non-zero cell, failing if
    ``out`` exists (by default a new folder per run). The product is
    stored once, then written and returned.
    """
    out = out or workspace.output_dir(spark, "matrix_text_product")
    product = workspace.cut_lineage(mx.multiply(*stored_all(spark, root, [left, right])).cells)
    sinks.write_text(mx.entry_lines(product), out, mode="errorifexists")
    return product


MATRIX_TEXT_PRODUCT_SQL = MATRIX_MULTIPLY_SQL


def matrix_text_sink(spark: SparkSession, root: str, name: str = "c", out: str | None = None) -> DataFrame:
    """Write a stored matrix's non-zero cells as ``MatrixEntry`` lines; fail if ``out`` exists."""
    out = out or workspace.output_dir(spark, "matrix_text_sink")
    entries = mx.entry_lines(mx.non_zero(stored(spark, root, name)))
    sinks.write_text(entries, out, mode="errorifexists")
    return read_lines(spark, out).select(F.col("value").alias("line"))


@workspace.self_contained
def matrix_chain(spark: SparkSession, root: str, names: Sequence[str] = ("c", "d", "e", "f")) -> DataFrame:
    return mx.multiply_chain(*stored_all(spark, root, list(names))).cells


@workspace.self_contained
def matrix_power(spark: SparkSession, root: str, name: str = "c", n: int = 3) -> DataFrame:
    return mx.power(stored(spark, root, name), n).cells


@workspace.self_contained
def matrix_repeated_square(spark: SparkSession, root: str, name: str = "c", times: int = 2) -> DataFrame:
    return mx.repeated_square(stored(spark, root, name), times).cells


@workspace.self_contained
def matrix_product_of_powers(spark: SparkSession, root: str,
                             terms: Sequence[tuple[str, int]] = (("c", 2), ("d", 2), ("e", 2), ("f", 2))) -> DataFrame:
    operands = stored_all(spark, root, [name for name, _ in terms])
    return mx.product_of_powers([(m, n) for m, (_, n) in zip(operands, terms)]).cells


# A tall matrix has few columns: their pairwise products must fit in one task.
MOST_COLUMNS = 2048


def stored_rows(named_lines: DataFrame) -> tuple[DataFrame, int]:
    """One row per row index with its non-zero cells, stored for several passes, and the number of columns."""
    # One more zero per line keeps rows that hold no value.
    cells = mx.summed(mx.cells_from_lines(named_lines.select(F.concat("value", F.lit(",0")).alias("value"))))
    held = F.when(F.col("value") != 0, F.struct("j", "value"))
    rows = workspace.cut_lineage(cells.groupBy("i").agg(F.collect_list(held).alias("row")))
    width = (rows.agg(F.max(F.array_max("row.j"))).first()[0] or 0) + 1
    if width > MOST_COLUMNS:
        raise ValueError(f"{width} columns; at most {MOST_COLUMNS} are supported")
    return rows, width


def dense(batch: pd.DataFrame, width: int) -> np.ndarray:
    found = np.zeros((len(batch), width))
    for at, row in enumerate(batch["row"]):
        for cell in row:
            found[at, cell["j"]] = cell["value"]
    return found


def components(named_lines: DataFrame, k: int = 5, negligible: float = 1e-6) -> DataFrame:
    """Coordinates of every row along the matrix's k strongest directions.

    Directions are right singular vectors, not centred, with their largest
    entry positive. Tasks add up the products of columns, whose size does
    not depend on the number of rows; only their sum reaches the driver.
    Directions whose singular value is at most ``negligible`` times the largest
    are left out.
    """
    rows, width = stored_rows(named_lines)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            block = dense(batch, width)
            total += block.T @ block
        a, b = np.nonzero(total)
        yield pd.DataFrame({"a": a, "b": b, "value": total[a, b]})

    gram = np.zeros((width, width))
    sums = rows.select("row").mapInPandas(products, "a int, b int, value double").groupBy("a", "b").agg(F.sum("value").alias("value")).toPandas()
    gram[sums["a"], sums["b"]] = sums["value"]
    squares, vectors = np.linalg.eigh((gram + gram.T) / 2)
    strengths = np.sqrt(np.maximum(squares[::-1], 0))[:k]
    vectors = vectors[:, ::-1][:, :k][:, strengths > negligible * strengths[0]]
    sizes = np.abs(vectors)
    largest = np.argmax(sizes >= sizes.max(axis=0) * (1 - 1e-9), axis=0)
    vectors = vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])
    count = vectors.shape[1]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"i": np.repeat(batch["i"].to_numpy(), count), "component": np.tile(np.arange(1, count + 1), len(batch)),
                                "value": (dense(batch, width) @ vectors).ravel(), "singular_value": np.tile(strengths[:count], len(batch))})

    return rows.mapInPandas(project, "i bigint, component int, value double, singular_value double")


@workspace.self_contained
def matrix_components(spark: SparkSession, root: str, name: str = "a", k: int = 5) -> DataFrame:
    return components(lines(spark, root).where(F.col("matrix") == name), k)


# ---------------------------------------------------------------- least squares

#: Triangular factors that one task merges; each step leaves this many times fewer.
MERGED = 64


def fit(named_lines: DataFrame, target: int | None = None, negligible: float = 1e-9) -> DataFrame:
    """Weights of the other columns whose sum comes closest to column ``target`` (default: the last).

    Among equally good weights those with the smallest sum of squares count. Singular values up to
    ``negligible`` times the largest are taken for zero. ``explained`` is the share of
    the column's sum of squares that the weights reach, null if that is zero.

    Every task reduces its rows to a triangular factor as wide as the matrix, and factors are merged in a
    tree until one is left. Unlike sums of products, this keeps the full precision of the rows.
    """
    spark = named_lines.sparkSession
    columns = shapes(named_lines.withColumn("matrix", F.lit(""))).select("n_cols").first()
    if columns is None:
        return spark.createDataFrame([], "j bigint, weight double, explained double")
    columns = columns[0]
    target = columns - 1 if target is None else target
    if not 0 <= target < columns:
        raise ValueError(f"column {target} of a matrix with {columns} columns")
    rows, _ = stored_rows(named_lines)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, columns))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        yield pd.DataFrame({"factor": [factor.ravel()]})

    factors = rows.select("row").mapInPandas(lambda batches: reduce(dense(batch, columns) for batch in batches), "factor array<double>")
    parts = rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // MERGED)
        factors = factors.repartition(parts).mapInPandas(
            lambda batches: reduce(np.reshape(factor, (-1, columns)) for batch in batches for factor in batch["factor"]), "factor array<double>")
    factor = np.vstack([np.reshape(row["factor"], (-1, columns)) for row in factors.collect()])  # as wide as the matrix
    sought, others = factor[:, target], np.delete(factor, target, axis=1)
    weights = np.linalg.pinv(others, rcond=negligible) @ sought
    size = float(sought @ sought)
    explained = 1 - float(((others @ weights - sought) ** 2).sum()) / size if size else None
    names = [j for j in range(columns) if j != target]
    return spark.createDataFrame([(j, float(weight), explained) for j, weight in zip(names, weights)], "j bigint, weight double, explained double")


@workspace.self_contained
def matrix_fit(spark: SparkSession, root: str, name: str = "a", target: int | None = None) -> DataFrame:
    return fit(lines(spark, root).where(F.col("matrix") == name), target)
