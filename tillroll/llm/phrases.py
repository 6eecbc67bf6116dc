"""Fixed phrases of each language, mined from a word index per shard of text.

A shard is about a million words of one language. Its index keeps the shard's
positions in the order of the words that follow them, so all occurrences of a
phrase form one interval. The words after an interval's phrase part it into the
phrases one word longer on the right; the words before it (the Burrows-Wheeler
transform) lead to the intervals of the phrases one word longer on the left.
Phrases grow from single words in both directions up to ``MAX_WORDS``. Counts
of shards add up to those of the corpus.

Two passes come first. They count words and pairs, then triples, under hashed numbers of
``SLOT_BITS`` bits. A slot that stays below ``min_count`` cannot hold a frequent phrase, so the
last pass returns only phrases whose parts may all be frequent. The filter's size is fixed
whatever the corpus; a full one prunes less and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, in_slices, runs
from tillroll.workspace import cut_lineage, self_contained

MAX_WORDS = 4
#: Words of all open shards of a task together; the largest is indexed when they reach it.
SHARD_WORDS = 1_000_000
SLOT_BITS = 26
#: Slots are counted in ranges of this many, each in one place.
RANGE = 1 << 16
#: Lower case for A-Z, and one sign for everything that parts a text into pieces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")

Intervals = tuple[np.ndarray, np.ndarray]


class Shard:
    """Numbered words of one language; 0 stands before, between and after pieces."""

    def __init__(self, lang: str):
        self.lang, self.size = lang, 0
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.parts = [np.array([self.numbers[b"."]])]

    def add(self, text: str) -> int:
        found = text.encode().translate(PLAIN).replace(b".", b" . ").split()
        self.parts += np.fromiter(map(self.numbers.__getitem__, found), dtype=np.int64, count=len(found)), np.array([0])
        self.size += len(found)
        return len(found)


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Shard]:
    """The texts of a task as shards of about ``limit`` words at most; a text stays whole."""
    opened: dict[str, Shard] = {}
    words = 0
    for batch in in_slices(batches):
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            if lang not in opened:
                opened[lang] = Shard(lang)
            words += opened[lang].add(text.as_py())
            if words >= limit:
                largest = opened.pop(max(opened, key=lambda name: opened[name].size))
                words -= largest.size
                yield largest
    yield from opened.values()


class PhraseIndex:
    """Positions of a shard in the order of the next ``MAX_WORDS`` words, with the word before each."""

    def __init__(self, shard: Shard):
        self.words = np.concatenate([*shard.parts, np.zeros(MAX_WORDS, dtype=np.int64)])
        size = len(self.words) - MAX_WORDS
        pairs = self.words[:-1] * len(shard.numbers) + self.words[1:]
        self.order = np.lexsort((pairs[2:size + 2], pairs[:size])).astype(np.int32)
        self.words = self.words.astype(np.int32)
        self.first, self.before = self.words[self.order], self.words[self.order - 1]
        row = np.empty(size, dtype=np.int32)
        row[self.order] = np.arange(size)
        self.back = row[self.order - 1]
        hashes = np.array([xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(shard.lang)) for word in shard.numbers], dtype=np.uint64)[self.words]
        top = np.uint64(64 - SLOT_BITS)
        #: Slots of the one, two and three words that start at each position.
        self.slots = []
        mixed = hashes
        for size in range(1, MAX_WORDS):
            self.slots.append((mixed >> top).astype(np.uint32))
            mixed = (mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]) * np.uint64(0xD6E8FEB86659FD93)

    def frequent(self, bits: np.ndarray) -> list[np.ndarray]:
        """Whether the one, two and three words at each position may be frequent."""
        return [(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool) for slots in self.slots]

    def single(self, wanted: np.ndarray | None = None) -> Intervals:
        """Intervals of single words, of those alone whose position is ``wanted`` if given."""
        rows = np.flatnonzero(self.first if wanted is None else (self.first > 0) & wanted[self.order])
        return self._intervals(rows, self.first[rows])

    def grow_right(self, phrases: Intervals, size: int, wanted: np.ndarray | None = None, tail: int = 2) -> Intervals:
        """Intervals of the phrases of ``size`` words with each word that follows them; their last ``tail`` words must be ``wanted``."""
        rows, owner = self._rows(phrases)
        last = self.order[rows] + size
        following = self.words[last]
        keep = following > 0 if wanted is None else (following > 0) & wanted[last - tail + 1]
        return self._intervals(rows[keep], owner[keep], following[keep])

    def grow_left(self, phrases: Intervals, wanted: np.ndarray) -> Intervals:
        """Intervals of each word that precedes the phrases with them; where they start must be ``wanted``."""
        rows, owner = self._rows(phrases)
        keep = (self.before[rows] > 0) & wanted[self.order[rows] - 1]
        owners = np.full(len(self.order), -1)
        owners[self.back[rows[keep]]] = owner[keep]
        found = np.flatnonzero(owners >= 0)
        return self._intervals(found, owners[found], self.first[found])

    @staticmethod
    def _rows(phrases: Intervals) -> Intervals:
        starts, sizes = phrases
        owner = np.repeat(np.arange(len(starts)), sizes)
        return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner

    @staticmethod
    def _intervals(rows: np.ndarray, *keys: np.ndarray) -> Intervals:
        """First row and size of each run of rows with equal keys."""
        new = np.ones(len(rows), dtype=bool)
        if len(rows):
            new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        starts = np.flatnonzero(new)
        return rows[starts], np.diff(starts, append=len(rows))


def frequent_slots(docs: DataFrame, min_count: int, shard_words: int, pairs: Broadcast | None = None) -> np.ndarray:
    """One bit per slot: whether its phrases occur ``min_count`` times or more.

    Counts words and pairs, or triples if the frequent ``pairs`` are known.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            index = PhraseIndex(shard)
            if pairs is None:
                words = index.single()
                found = (1, words), (2, index.grow_right(words, 1))
            else:
                one, two, _ = index.frequent(pairs.value)
                found = (3, index.grow_left(index.grow_right(index.single(one), 1, two), two)),
            slots, at = np.unique(np.concatenate([index.slots[size - 1][index.order[starts]] for size, (starts, _) in found]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([sizes for _, (_, sizes) in found]), len(slots)).astype(np.int32)
            ranges, starts = np.unique(slots // RANGE, return_index=True)
            parts = [[part.tobytes() for part in np.split(column, starts[1:])] for column in ((slots % RANGE).astype(np.uint16), sums)]
            yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *(pa.array(part[:len(ranges)], pa.binary()) for part in parts)],
                                             names=["range", "slots", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sums = None, np.zeros(RANGE, dtype=np.int64)

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(sums >= min_count, bitorder="little").tobytes()])],
                                              names=["range", "bits"])

        for (number,), piece in runs(batches, "range"):
            if number != at:
                if at is not None:
                    yield result()
                at = number
                sums[:] = 0
            for slots, counts in zip(piece["slots"], piece["counts"]):
                sums[np.frombuffer(slots.as_buffer(), dtype=np.uint16)] += np.frombuffer(counts.as_buffer(), dtype=np.int32)
        if at is not None:
            yield result()

    counted = docs.mapInArrow(tally, "range int, slots binary, counts binary").repartition("range").sortWithinPartitions("range")
    frequent = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for number, bits in counted.mapInArrow(add_up, "range int, bits binary").collect():  # one bit per slot
        frequent[number * RANGE // 8:(number + 1) * RANGE // 8] = np.frombuffer(bits, dtype=np.uint8)
    return frequent


def phrase_counts(docs: DataFrame, min_count: int = 30, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and its count ``n`` for phrases of up to four words found ``min_count`` times or more.

    The empty phrase of size 0 counts all words of its language. A null text is
    empty; a null language is ``und``.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    context = docs.sparkSession.sparkContext
    pairs = context.broadcast(frequent_slots(docs, min_count, shard_words))
    bits = context.broadcast(pairs.value | frequent_slots(docs, min_count, shard_words, pairs))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            index = PhraseIndex(shard)
            one, two, three = index.frequent(bits.value)
            found = {1: index.single(one)}
            found[2] = index.grow_right(found[1], 1, two)
            found[3] = index.grow_left(found[2], three)
            found[4] = index.grow_right(found[3], 3, three, tail=3)
            names = np.array([word.decode() for word in shard.numbers], dtype=object)
            yield _phrases(shard.lang, 0, [""], [np.count_nonzero(index.words)])
            for size, (starts, counts) in found.items():
                at = index.order[starts]
                texts = names[index.words[at]]
                for i in range(1, size):
                    texts = texts + " " + names[index.words[at + i]]
                yield _phrases(shard.lang, size, texts, counts)

    found = docs.mapInArrow(mine, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def _phrases(lang: str, size: int, texts: list[str] | np.ndarray, counts: list[int] | np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(texts), pa.string()), pa.array(np.full(len(texts), size, dtype=np.int32)), pa.array(texts, pa.string()),
               pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2_000, cover_percent: int = 80, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose parts keep together most.

    A phrase found ``a`` times is cut where its parts, found ``l`` and ``r``
    times, hold together least; its score is 2,000,000 * a / (l + r), rounded down.
    Phrases that mostly occur inside one longer phrase (``cover_percent`` of the
    time) are left out. ``n`` is the number of words of the language. Ties rank by
    count, then by phrase. No words give no rows.
    """
    counts = cut_lineage(phrase_counts(docs, min_count, shard_words))
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # a phrase inside a much longer one is also inside one that is a single word longer and at least as frequent
    inner = phrases.where("size >= 3").select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(longest, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {cover_percent} * a"))
    cuts = alone.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    heads, tails = (counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count_)) for name, count_ in (("head", "l"), ("tail", "r")))
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div CAST(l + r AS DECIMAL(20, 0))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


@self_contained
def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Fixed phrases of every language of the stored documents."""
    return collocations(documents(spark, root))
