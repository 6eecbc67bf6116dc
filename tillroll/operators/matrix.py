"""Distributed matrices as coordinate cells.

A matrix is a DataFrame of cells ``(i, j, value)`` plus its shape. Absent
cells are zero; cells repeated at one (i, j) add up. The shape is the largest
index plus one unless given, and is carried along because dropping zero cells
can hide trailing rows or columns.

A product joins the left cells with the right cells on the inner
index and sums the products per (i, j); only non-zero operand cells take
part, so sparse inputs cost in proportion to their non-zeros. When the right
operand is small it is broadcast and the whole product runs map-side up to
one shuffle of partial sums. Otherwise the join key is (row block, column block,
inner index): each left cell is copied to every column block and each right
cell to every row block (at most ``MAX_BLOCKS`` copies each), so the work
spreads over blocks x blocks x inner-index tasks instead of being capped by
the inner dimension.

Powers and chains store large products as Parquet tables in the shared
folder, and small ones every few steps, so plans stay bounded however many
rounds run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import workspace

# Right operands with at most this many cells (about 24 bytes each) are broadcast.
BROADCAST_CELLS = 2_000_000
# Rows (columns) per block of the blocked join, and the most blocks per side.
BLOCK = 1024
MAX_BLOCKS = 32


@dataclass(frozen=True)
class Matrix:
    cells: DataFrame
    n_rows: int
    n_cols: int
    # True when no (i, j) repeats and no cell is zero, as for every product.
    settled: bool = False
    # Number of non-zero stored values when known (read with the shape).
    nnz: int | None = None

    @property
    def shape(self) -> tuple[int, int]:
        return (self.n_rows, self.n_cols)


# Casts also accept type suffixes and names such as NaN, which are no decimal numbers.
NUMBER_TEXT = {"bigint": r"^\s*[+-]?[0-9]+\s*\z", "double": r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"}


def _number(text: Column, kind: str, what: str) -> Column:
    value = F.when(text.rlike(NUMBER_TEXT[kind]), text.try_cast(kind))
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"not a {what}: "), F.coalesce(text, F.lit("<missing>"))))) \
        .otherwise(value)


def cells_from_lines(lines: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Text lines ``i,v0,v1,...`` to one cell (i, j, value) per value field, zeros included.

    The row index is used as written and columns count from 0. A field that is
    not a number fails the job. ``keep`` names columns copied to every cell.
    """
    keep = keep or []
    parts = F.split(F.col(text), ",")
    split = lines.select(*keep, parts.alias("_p"))
    exploded = split.select(
        *keep,
        _number(F.get(F.col("_p"), 0), "bigint", "row index").alias("i"),
        F.posexplode(F.slice(F.col("_p"), 2, F.greatest(F.size("_p") - 1, F.lit(0)))).alias("j", "_v"),
    )
    return exploded.select(*keep, "i", F.col("j").cast("bigint").alias("j"),
                           _number(F.col("_v"), "double", "number").alias("value"))


def summed(cells: DataFrame) -> DataFrame:
    """Cells of one matrix with repeated (i, j) added together."""
    return cells.groupBy("i", "j").agg(F.sum("value").alias("value"))


def from_cells(cells: DataFrame, shape: tuple[int, int] | None = None, nnz: int | None = None) -> Matrix:
    """A matrix of the given cells; its shape is inferred when not given (one small job)."""
    if shape is None:
        row = cells.agg(F.max("i"), F.max("j")).first()
        shape = ((row[0] + 1) if row[0] is not None else 0, (row[1] + 1) if row[1] is not None else 0)
    return Matrix(cells.select("i", "j", "value"), int(shape[0]), int(shape[1]), nnz=nnz)


def from_entries(spark, entries, shape: tuple[int, int] | None = None) -> Matrix:
    """A matrix from literal (i, j, value) entries or from a list of rows of values."""
    rows = list(entries)
    if rows and not (isinstance(rows[0], tuple) and len(rows[0]) == 3):
        rows = [(i, j, float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
        shape = shape or (len(entries), len(entries[0]) if entries else 0)
    cells = spark.createDataFrame([(int(i), int(j), float(v)) for i, j, v in rows],
                                  "i bigint, j bigint, value double")
    return from_cells(cells, shape)


def non_zero(m: Matrix) -> DataFrame:
    """The matrix's non-zero cells, repeated cells added."""
    if m.settled:
        return m.cells
    return summed(m.cells).where(F.col("value") != 0)


def _operand(m: Matrix) -> DataFrame:
    return m.cells if m.settled else m.cells.where(F.col("value") != 0)


def _blocks(n: int) -> int:
    return max(1, min(MAX_BLOCKS, -(-n // BLOCK)))


def multiply(left: Matrix, right: Matrix, broadcast_cells: int = BROADCAST_CELLS) -> Matrix:
    """The product ``left * right``; fails when the inner dimensions differ.

    Cells meet on the inner index. A right operand whose shape proves it small
    is sent to every task; larger ones are joined in blocks of rows and columns.
    """
    if left.n_cols != right.n_rows:
        raise ValueError(f"cannot multiply {left.shape} by {right.shape}: inner dimensions differ")
    # The right operand has one cell per position before it is copied. The left
    # one need not: the final sum per (i, j) adds repeated cells.
    a = _operand(left).select("i", F.col("j").alias("k"), F.col("value").alias("a"))
    b = non_zero(right).select(F.col("i").alias("k"), "j", F.col("value").alias("b"))
    if right.n_rows * right.n_cols <= broadcast_cells:
        joined = a.join(F.broadcast(b), "k")
    else:
        row_blocks, col_blocks = _blocks(left.n_rows), _blocks(right.n_cols)
        a = a.select("*", F.pmod(F.col("i"), F.lit(row_blocks).cast("long")).alias("rb"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(col_blocks - 1).cast("long"))).alias("cb"))
        b = b.select("*", F.pmod(F.col("j"), F.lit(col_blocks).cast("long")).alias("cb"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("rb"))
        joined = a.join(b, ["rb", "cb", "k"])
    product = (
        joined.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("value"))
        .where(F.col("value") != 0)
    )
    return Matrix(product, left.n_rows, right.n_cols, settled=True)


# Products are stored every few steps, which keeps plans small without a write per product.
STORE_EVERY_SQUARING = 3
STORE_EVERY_PRODUCT = 4


def _settled(m: Matrix, step: int = 0, every: int = 1) -> Matrix:
    """``m`` with lineage cut at every ``every``-th step.

    Squaring refers to its operand twice, so an unstored chain of squarings
    doubles the plan each time; storing every few steps keeps it bounded.
    """
    if (step + 1) % every == 0:
        return Matrix(workspace.cut_lineage(non_zero(m)), m.n_rows, m.n_cols, settled=True)
    return m


def multiply_chain(*ms: Matrix) -> Matrix:
    """``ms[0] * ms[1] * ...`` from left to right; all shapes are checked first."""
    if not ms:
        raise ValueError("an empty chain has no product")
    for x, y in zip(ms, ms[1:]):
        if x.n_cols != y.n_rows:
            raise ValueError(f"cannot multiply {x.shape} by {y.shape}: inner dimensions differ")
    result = ms[0]
    for step, nxt in enumerate(ms[1:]):
        result = _settled(multiply(result, nxt), step, STORE_EVERY_PRODUCT)
    if result.settled:
        return result
    return Matrix(non_zero(result), result.n_rows, result.n_cols, settled=True)


def _square_check(m: Matrix) -> None:
    if m.n_rows != m.n_cols:
        raise ValueError(f"a power needs a square matrix, not {m.shape}")


def power(m: Matrix, n: int) -> Matrix:
    """The true n-th power, n >= 1, by binary exponentiation (about 2 log2 n products)."""
    _square_check(m)
    if n < 1:
        raise ValueError("the exponent must be at least 1")
    result: Matrix | None = None
    base = m
    step = 0
    while True:
        if n & 1:
            result = base if result is None else _settled(multiply(result, base), step, STORE_EVERY_SQUARING)
        n >>= 1
        if not n:
            break
        base = _settled(multiply(base, base), step, STORE_EVERY_SQUARING)
        step += 1
    return Matrix(non_zero(result), result.n_rows, result.n_cols, settled=True)


def repeated_square(m: Matrix, times: int) -> Matrix:
    """Square ``times`` times in a row: the power 2**times; times = 0 returns m."""
    _square_check(m)
    if times < 0:
        raise ValueError("times must be at least 0")
    result = m
    for step in range(times):
        result = _settled(multiply(result, result), step, STORE_EVERY_SQUARING)
    return Matrix(non_zero(result), result.n_rows, result.n_cols, settled=True)


def product_of_powers(terms: list[tuple[Matrix, int]]) -> Matrix:
    """Product, left to right, of each matrix raised to its own power."""
    return multiply_chain(*[power(m, n) for m, n in terms])


def shortest_text(value: Column) -> Column:
    """The shortest decimal text that reads back to the same double.

    The plain cast can give 17 digits where 16 suffice, in scientific notation.
    """
    text, rounded = value.cast("string"), F.format_string("%.15E", value)
    digits = F.regexp_replace(F.regexp_extract(rounded, r"^(-?[0-9]\.[0-9]+?)0*E", 1), r"\.\z", ".0")
    exponent = F.regexp_extract(rounded, r"E([+-][0-9]+)$", 1).cast("int").cast("string")
    shorter = F.concat(digits, F.lit("E"), exponent)
    return F.when(text.contains("E") & (F.length(shorter) < F.length(text)) & (shorter.try_cast("double") == value), shorter).otherwise(text)


def entry_lines(cells: DataFrame) -> DataFrame:
    """One ``MatrixEntry(i,j,value)`` line per cell; value in shortest round-trip form."""
    return cells.select(F.concat(
        F.lit("MatrixEntry("), F.col("i").cast("string"), F.lit(","), F.col("j").cast("string"),
        F.lit(","), shortest_text(F.col("value").cast("double")), F.lit(")"),
    ).alias("line"))
