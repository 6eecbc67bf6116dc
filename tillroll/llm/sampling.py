"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of
``SAMPLES`` independent draws, every word gets gamma-distributed numbers that
depend only on the word and the draw, and the word with the smallest draw value
is the sample, together with the step its weight falls on. Two texts share a
sample with probability equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.common import documents, words_of

SAMPLES = 64
#: Words whose random numbers are kept per process.
ROWS = 1 << 16
#: Words drawn at a time, which bounds memory on very long texts.
BLOCK = 1 << 12
#: Rows for repeated words kept per process.
REMEMBERED = 20_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number turned into one that looks random (the finaliser of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def uniforms(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Endless tables of numbers between 0 and 1, a row per hash and a column per draw."""
    for i in count():
        bits = scramble(hashes[:, None] + np.arange(i * SAMPLES + 1, (i + 1) * SAMPLES + 1, dtype=np.uint64) * STEP)
        for shift in (43, 22, 1):
            # 21 bits and a half are exact in single precision and never round to 0 or 1
            part = ((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.int32).astype(np.float32)
            yield (part + np.float32(0.5)) * np.float32(2 ** -21)


class Sampler:
    """Random numbers derived from the hash of each word, and signatures drawn with them.

    The numbers of words met lately are kept; any others are derived again.
    """

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.steps, self.offsets, self.costs, self.once = (np.empty((ROWS, SAMPLES), dtype=np.float32) for _ in range(4))
        self.repeated: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def rows_of(self, words: list[int]) -> np.ndarray:
        """Where the numbers of at most ``BLOCK`` hashed words stand until the next call."""
        new = [word for word in words if word not in self.rows]
        if len(self.rows) + len(new) > ROWS:
            self.rows.clear()
            self.repeated.clear()
            new = words
        if new:
            start = len(self.rows)
            at = slice(start, start + len(new))
            self.rows.update(zip(new, range(start, at.stop)))
            a, b, c, d, offsets = islice(uniforms(np.array(new, dtype=np.uint64)), 5)
            # the negative logarithm of a product of two uniform numbers is gamma-distributed with shape 2
            self.steps[at], self.offsets[at], self.costs[at] = -np.log(a * b), offsets, np.log(-np.log(c * d))
            # a word that occurs once falls on step 0
            self.once[at] = self.costs[at] + self.steps[at] * (self.offsets[at] - 1)
        return np.array([self.rows[word] for word in words], dtype=np.int64)

    def draw(self, row: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw values of a word that occurs ``weight`` times, and the steps it falls on."""
        if (row, weight) not in self.repeated:
            if len(self.repeated) >= REMEMBERED:
                self.repeated.clear()
            steps = np.floor(np.log(np.float32(weight)) / self.steps[row] + self.offsets[row])
            values = self.costs[row] - self.steps[row] * (steps - self.offsets[row] + 1)
            self.repeated[row, weight] = values, steps.astype(np.int64)
        return self.repeated[row, weight]

    def signature(self, text: str) -> np.ndarray:
        """One 16-bit sample per draw; a text without words has the signature of zeros."""
        counts = Counter(words_of(text))
        if not counts:
            return np.zeros(SAMPLES, dtype=np.uint16)
        single = [xxh64_intdigest(word) for word, weight in counts.items() if weight == 1]
        several = [(xxh64_intdigest(word), weight) for word, weight in counts.items() if weight > 1]
        draws = np.arange(SAMPLES)
        best, words, steps = np.full(SAMPLES, np.inf, dtype=np.float32), np.zeros(SAMPLES, dtype=np.uint64), np.zeros(SAMPLES, dtype=np.int64)
        for i in range(0, len(single), BLOCK):
            block = single[i:i + BLOCK]
            values = self.once[self.rows_of(block)]
            at = values.argmin(axis=0)
            wins = values[at, draws] < best
            best, words = np.where(wins, values[at, draws], best), np.where(wins, np.array(block, dtype=np.uint64)[at], words)
        for i in range(0, len(several), BLOCK):
            block = [word for word, _ in several[i:i + BLOCK]]
            drawn = [self.draw(row, weight) for row, (_, weight) in zip(self.rows_of(block).tolist(), several[i:i + BLOCK])]
            values = np.array([value for value, _ in drawn])
            at = values.argmin(axis=0)
            wins = values[at, draws] < best
            best, words = np.where(wins, values[at, draws], best), np.where(wins, np.array(block, dtype=np.uint64)[at], words)
            steps = np.where(wins, np.array([step for _, step in drawn])[at, draws], steps)
        return (scramble(words + steps.astype(np.uint64) * STEP) >> np.uint64(48)).astype(np.uint16)


_samplers: list[Sampler] = []


def sampler() -> Sampler:
    """The sampler of this process; every process draws the same numbers."""
    if not _samplers:
        _samplers.append(Sampler())
    return _samplers[0]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def written(signature: np.ndarray) -> str:
    """A signature in hexadecimal, four digits per sample."""
    return signature.astype(">u2").tobytes().hex()


def replace_tail(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


def with_following(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` dealt to tasks by ranges of id, in order, each text moving once.

    ``part`` numbers the ranges. Rows marked ``ahead`` close a range: they are
    the first documents of the next one, or of the first range after the last.
    Null ids come first, and rows that share an id are ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = np.unique(docs.select(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []).astype(np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).astype("int64"), side="left"))

    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part_of("doc_id").alias("part"))
    # at most one row per range comes to the driver
    ranges = placed.groupBy("part").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.count("doc_id").alias("with_id"))
    found = sorted((row["part"], None if row["with_id"] < row["n"] else row["first"]) for row in ranges.collect())
    before = {first: found[i - 1][0] for i, (_, first) in enumerate(found)}

    @F.pandas_udf("int")
    def closes(ids: pd.Series) -> pd.Series:
        return pd.Series([before.get(None if pd.isna(x) else int(x), -1) for x in ids], dtype="int32")

    own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    rows = placed.withColumn("closes", closes("doc_id"))
    places = F.when(F.col("closes") >= 0, F.array(own, F.struct(F.col("closes").alias("part"), F.lit(True).alias("ahead")))).otherwise(F.array(own))
    return (rows.select("doc_id", "text", F.inline(places)).repartition(parts, "part")
            .sortWithinPartitions("part", "ahead", F.asc_nulls_first("doc_id"), "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document and of its edited text, and their likeness.

    The edited text ends in the beginning of the next document by id.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    columns = [field.split()[0] for field in schema.split(", ")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, pending = sampler(), None
        for batch in batches:
            rows = []
            for doc_id, text, part, ahead in zip(batch["doc_id"], batch["text"], batch["part"], batch["ahead"]):
                if pending is None and ahead:
                    continue
                signature = own.signature(text)
                if pending is not None:
                    before_id, before_text, before = pending
                    edited = replace_tail(before_text, text)
                    other = own.signature(edited)
                    rows.append((before_id, len(before_text), sha256(edited.encode()).hexdigest(), written(before), written(other),
                                 likeness(before, other), likeness(before, signature)))
                pending = None if ahead else (None if pd.isna(doc_id) else int(doc_id), text, signature)
            frame = pd.DataFrame(rows, columns=columns)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return with_following(docs).mapInPandas(compare, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with an edited copy and the next document."""
    return compare_with_edits(documents(spark, root))
