"""SimHash near-duplicate detection with a pigeonring filter.

A fingerprint has one bit per position that is set in more than half of the
hashes of the text's shingles. Two fingerprints are linked when they differ in
at most ``MAX_BITS`` bits, and linked documents form groups.

The 64 bits are cut into a ring of ``SEGMENTS`` segments. If two fingerprints
differ in at most ``MAX_BITS`` bits, some segment starts a chain whose first l
segments differ in at most l * MAX_BITS / SEGMENTS bits in total, for every l.
With 7 segments and 4 bits that means: the first segment is equal, the first
three differ in one bit, the first five in two and the first six in three. So
the first segment and two of the next four are equal, in one of five patterns.
Those three segments are the join key; the chain budgets are checked before
the full distance, all inside the join. What leaves it are links between groups, not
between all their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, words_of
from tillroll.workspace import cut_lineage, release, self_contained

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 7
HASH_SEED = 42
#: Segments equal to each other besides the chain's first, as steps along the ring.
PATTERNS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4))
BOUNDS = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
#: Hashes turned into bits at a time, which bounds memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no word."""
    joined = b" ".join(words_of(text)).lower()
    if not joined:
        return 0
    ends = [*np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == ord(" ")).tolist(), len(joined)]
    starts = [0, *(end + 1 for end in ends[:-width])]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:] or ends[-1:])]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = np.frombuffer(b"".join(hashes[i:i + BLOCK]), dtype=np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit number ``bits``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, bits long")


def _mask(start: int, length: int) -> int:
    """The bits of ``length`` segments from ``start`` on along the ring, as a signed number."""
    mask = 0
    for i in range(start, start + length):
        low, high = BOUNDS[i % SEGMENTS], BOUNDS[i % SEGMENTS + 1]
        mask |= (1 << high) - (1 << low)
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(codes: DataFrame) -> DataFrame:
    """Each row of ``codes`` once per join key, with the segment that starts its chain.

    Spark takes the result to be as small as ``codes``, so joins on it ask for a sort-merge join:
    a broadcast would gather all its rows in the driver.
    """
    tables = [(start, _mask(start, 1) | _mask(start + x, 1) | _mask(start + y, 1))
              for start in range(SEGMENTS) for x, y in PATTERNS]
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(start).alias("start"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key"))
                     for i, (start, mask) in enumerate(tables)))
    return codes.select("*", F.inline(keys)).hint("merge")


def _near(start: Column, one: Column, other: Column) -> Column:
    """Whether two fingerprints are linked: the chain's budgets first, then the full distance."""
    differing = one.bitwiseXOR(other)

    def within(length: int) -> Column:
        masks = F.array(*(F.lit(_mask(first, length)) for first in range(SEGMENTS)))
        return F.bit_count(differing.bitwiseAND(masks[start])) <= length * MAX_BITS // SEGMENTS

    return within(3) & within(5) & within(6) & (F.bit_count(differing) <= MAX_BITS)


def near_links(codes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``codes.group`` between which some distinct fingerprints ``codes.bits`` are linked."""
    rows = _keyed(codes.select("bits", "group"))
    left, right = rows.alias("l"), rows.alias("r")
    near = (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.group") < F.col("r.group"))
    near &= _near(F.col("l.start"), F.col("l.bits"), F.col("r.bits"))
    return left.join(right, near).select(F.col("l.group").alias("a"), F.col("r.group").alias("b")).distinct()


def star_links(codes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of each fingerprint's ``group`` with the smallest one that shares a key, where those two are near."""
    rows = _keyed(codes.select("bits", "group"))
    first = rows.groupBy("part", "key").agg(F.min(F.struct("group", "bits")).alias("first"), F.count("*").alias("size")).where("size > 1")
    near = _near(F.col("start"), F.col("bits"), F.col("first.bits")) & (F.col("group") > F.col("first.group"))
    return rows.join(first, ["part", "key"]).where(near).select(F.col("first.group").alias("a"), F.col("group").alias("b")).distinct()


def linked_groups(codes: DataFrame) -> DataFrame:
    """``codes`` with ``group``, a different number for each of the distinct ``bits``, replaced by the smallest that links reach.

    Most links of a dense group repeat what a few of them tell. So fingerprints first join the
    smallest ones near them, and only links between the resulting groups are sought in full.
    """
    for links in (star_links, near_links):
        roots = components(links(codes)).withColumnRenamed("node", "group")
        codes = cut_lineage(codes.join(roots, "group", "left").select("bits", F.coalesce("root", "group").alias("group")))
    return codes


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: each node with the smallest node it can reach.

    Each pass connects a node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until every component is a star around its smallest node.
    """

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                  .where("node <> root").distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        passed, edges = edges, cut_lineage(smaller.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct())
        release(passed)
    return edges


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest id of the document's group.

    Null and empty texts share fingerprint zero and are linked like any other. A
    fingerprint that only rows without an id have is linked with nothing.
    """
    marked = cut_lineage(fingerprints(docs))
    codes = linked_groups(cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("group"))))
    return marked.join(codes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id; columns unchanged.

    A row repeated under one id stays once. Rows without an id cannot be
    grouped and stay, once per text.
    """
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*(docs[name] for name in docs.columns))
    named = kept.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.when(F.col("doc_id").isNull(), F.col("text")).alias("own"))
    return named.dropDuplicates(["id", "own"]).select("row.*")


@self_contained
def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return near_duplicate_groups(documents(spark, root))
