"""Mixing sources to target weights along a curriculum that changes over training.

Every source has a target, the words it contributes in total, and a weight
schedule over training time from 0 to 1. The integral of a schedule tells which
share of the source's target is due by each moment. A document's place in its
source's stream of words is therefore a moment of training: the demand curve
inverted. Sources that need more words than they have take documents again, up
to ``MAX_REPEATS`` times. Sorting by moment gives the training order.

Documents are taken whole. How often is settled size by size from the longest down,
so that shorter ones make up for what longer ones overshoot or miss. A source's sizes
and their counts are all that this needs; its documents never meet in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, documents
from tillroll.workspace import cut_lineage

MAX_REPEATS = 3
#: Each source's documents are cut into this many groups, so no task sums a whole source.
GROUPS = 4096
#: Relative weight at the start and at the end of training, by a source's own weight.
SCHEDULES = {1: (1.5, 0.5), 2: (1.0, 1.0), 3: (0.5, 1.5)}


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, int], most: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words each source contributes: all words shared by weight, none above ``most`` times the source's size.

    What a full source cannot take is shared again among the others.
    """
    targets: dict[str | None, float] = {}
    remaining, free = float(sum(sizes.values())), dict(sizes)
    while free:
        total = sum(weights[source] for source in free)
        full = {source for source, size in free.items() if remaining * weights[source] / total > most * size}
        if not full:
            return targets | {source: remaining * weights[source] / total for source in free}
        for source in full:
            targets[source] = float(most * free.pop(source))
            remaining -= targets[source]
    return targets


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Weights 1, 2, 3, repeating over the sources by code point, null last."""
    ordered = sorted((source for source in sources if source is not None)) + [None] * (None in sources)
    return {source: i % 3 + 1 for i, source in enumerate(ordered)}


def moment(share: Column, start: Column, end: Column) -> Column:
    """When a linear schedule from ``start`` to ``end`` has delivered ``share`` of its total.

    Demand by time t is (start * t + (end - start) * t^2 / 2) / mean; this is its inverse.
    """
    slope, mean = end - start, (start + end) / 2
    return F.when(F.abs(slope) < 1e-9, share).otherwise((F.sqrt(start * start + 2 * slope * mean * share) - start) / slope)


def takes_by_size(kinds: list[tuple[int, int]], share: float, most: int = MAX_REPEATS) -> list[int]:
    """How often documents of each ``(size, number)``, largest first, are taken in all, for ``share`` times their words.

    What one size overshoots or misses is made up for by the next ones, so the
    mixture ends within half of the smallest document of its target, unless all are taken ``most`` times.
    """
    owed, takes = 0.0, []
    for size, number in kinds:
        owed += share * size * number
        takes.append(min(max(round(owed / size), 0), most * number))
        owed -= takes[-1] * size
    return takes


def _settle(kinds: pa.Table) -> pa.Table:
    """Add ``takes`` to the sizes of one source's documents."""
    kinds = kinds.sort_by([("size", "descending")])
    share = kinds["target"][0].as_py() / kinds["source_size"][0].as_py()
    takes = takes_by_size(list(zip(kinds["size"].to_pylist(), kinds["number"].to_pylist())), share)
    return kinds.select(["source", "size", "number"]).append_column("takes", pa.array(takes, pa.int64()))


def plan_mixture(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the ``moments`` it is read at.

    ``moments`` has one entry for each time the whole document is taken, none
    if it is left out. Null sources form a source of their own; texts without words are
    never taken. Documents stand in their source's stream by a hash of their id.
    """
    # inside a struct, a null source equals itself, so joins keep it
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    counted = cut_lineage(docs.select("doc_id", F.struct("source").alias("origin"), size.alias("size"))
                          .withColumn("draw", F.xxhash64("doc_id")).withColumn("part", F.pmod("draw", F.lit(GROUPS)).cast("int")))
    # one row per source comes to the driver
    sizes = {row["source"]: row["size"] for row in counted.groupBy("origin.source").agg(F.sum("size").alias("size")).collect()}
    weights = source_weights(list(sizes))
    targets = share_targets(sizes, weights)
    rows = [((source,), size, float(targets[source]), *map(float, SCHEDULES[weights[source]])) for source, size in sizes.items()]
    sources = docs.sparkSession.createDataFrame(rows, "origin struct<source: string>, source_size long, target double, start double, end double")

    # documents are counted by size and part, so neither a large source nor a common size meets in one task
    parts = cut_lineage(counted.groupBy("origin", "size", "part").agg(F.count("*").alias("number")))
    kinds = parts.where("size > 0").groupBy("origin", "size").agg(F.sum("number").alias("number")).join(sources, "origin")
    takes = cut_lineage(kinds.select("origin.source", "size", "number", "source_size", "target").groupBy("source").applyInArrow(
        _settle, "source string, size long, number long, takes long")).select(F.struct("source").alias("origin"), "size", "number", "takes")

    def earlier(*keys: str):
        return Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    words = parts.groupBy("origin", "part").agg(F.sum(F.col("size") * F.col("number")).alias("words"))
    words = words.select("origin", "part", F.coalesce(F.sum("words").over(earlier("origin")), F.lit(0)).alias("words_before"))
    ranks = parts.select("origin", "size", "part", F.coalesce(F.sum("number").over(earlier("origin", "size")), F.lit(0)).alias("rank_before"))

    def within(*keys: str):
        return Window.partitionBy(*keys).orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    placed = (counted.withColumn("upto", F.sum("size").over(within("origin", "part"))).withColumn("rank", F.count("*").over(within("origin", "part", "size")))
              .join(words, ["origin", "part"]).join(ranks, ["origin", "size", "part"]).join(takes, ["origin", "size"], "left").join(sources, "origin"))
    placed = placed.withColumn("rank", F.col("rank") + F.col("rank_before")).withColumn("phase", F.pmod(F.xxhash64("origin", "size"), "number"))
    # all documents of a size are taken equally often or once more; the latter are spread evenly over the stream
    repeats = F.coalesce(F.expr("takes div number + (takes % number * rank + phase) div number - (takes % number * (rank - 1) + phase) div number"), F.lit(0))
    place = (F.col("words_before") + F.col("upto") - F.col("size") / 2) / F.greatest("source_size", F.lit(1))
    turns = F.when(F.col("repeats") > 0, F.sequence(F.lit(0), F.col("repeats").cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return placed.withColumn("repeats", repeats).withColumn("place", place).select(
        "doc_id", "origin.source", "size", "source_size", "target",
        F.transform(turns, lambda turn: moment((turn + F.col("place")) / F.col("repeats"), F.col("start"), F.col("end"))).alias("moments"))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, the words taken and the first moment it is read at."""
    plan = plan_mixture(docs)
    return plan.select("doc_id", "size", "source_size", "target", (F.size("moments") * F.col("size")).cast("long").alias("taken"),
                       F.try_element_at("moments", F.lit(1)).alias("first_moment"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents in training order, repeated as often as the mixture takes them; columns unchanged.

    Rows that share an id are repeated alike.
    """
    plan = (plan_mixture(docs).where(F.size("moments") > 0).groupBy("doc_id").agg(F.min("moments").alias("moments"))
            .select(F.col("doc_id").alias("id"), F.explode("moments").alias("at")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"))
    ordered = rows.join(plan, F.col("own").eqNullSafe(F.col("id"))).select("row", "at", "id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered.repartitionByRange(parts, "at", "id").sortWithinPartitions("at", "id").select("row.*")


def in_stored_order(table: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a table that was written in order, sorted and numbered from 0 in ``position``.

    A scan may return the files of a table in any order. Their names count the
    writer's tasks, and a row's index is its place in the file.
    """
    file = F.col("_metadata.file_name")
    task = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    earlier = Window.orderBy(task, F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file
    files = table.groupBy(file.alias("file")).agg(F.count("*").alias("rows")).select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    placed = table.select(*columns, file.alias("file"), F.col("_metadata.row_index").alias("row")).join(F.broadcast(files), "file")
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select(*columns, (F.col("before") + F.col("row")).alias("position"))
            .repartitionByRange(parts, "position").sortWithinPartitions("position"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all stored documents."""
    return mixed_sizes(documents(spark, root))
