"""Quality rules: a document must look like the language it claims to be.

Each document is reduced to two histograms, one of character classes and one
of common function words. All documents long enough are averaged into a reference per
language, however small the language. A document is rejected when
the Jensen-Shannon distance between its character classes and those of its
language, or the sum of both distances, is too large. Histograms of short texts are noise, so each
distance is judged only above a minimum length. A document without a language
is compared with every language and judged by the one it fits best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, documents, in_slices, words_of

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was on are as with be by this from or an at not have a "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les des du en un une que est pour qui dans par sur au pas plus avec "
    "el y los se del las por con no para su al lo como más o pero sus"
).split()
COMMON = {word.encode(): i for i, word in enumerate(dict.fromkeys(COMMON_WORDS))}
CLASSES = ("lower", "upper", "accented", "digit", "space", "mark", "symbol", "other")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
#: Place of the verdict in what judge() returns.
VERDICT = 6


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; distances lie between 0 and 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_total_distance: float = 0.44
    class_min_chars: int = 400
    word_min_words: int = 60


def _class_table() -> np.ndarray:
    """Character class of each code point below 0x250; the last entry stands for all others."""
    table = np.full(0x251, CLASSES.index("other"), dtype=np.uint8)
    for code in range(0x250):
        char = chr(code)
        if char in SYMBOLS:
            name = "symbol"
        elif char.isspace():
            name = "space"
        elif char.isdigit():
            name = "digit"
        elif code >= 0x80 and char.isalpha():
            name = "accented"
        elif char.isalpha():
            name = "lower" if char.islower() else "upper"
        elif 0x20 < code < 0x7F:
            name = "mark"
        else:
            continue
        table[code] = CLASSES.index(name)
    return table


_TABLE = _class_table()


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    if len(set(zip(*(words[i:] for i in range(width))))) == max(len(words) - width + 1, 0):
        return 0
    windows = list(zip(*(words[i:] for i in range(width))))
    seen, covered, upto = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(start, upto)
            upto = start + width
    return covered


def histograms(text: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts per character class, and per common word with all other words last."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    classes = np.bincount(_TABLE[np.minimum(codes, 0x250)], minlength=len(CLASSES))
    found = Counter(words)
    common = np.zeros(len(COMMON) + 1)
    for word in COMMON.keys() & found.keys():
        common[COMMON[word]] = found[word]
    common[-1] = len(words) - common.sum()
    return classes, common


def plain_counts(text: str, words: list[bytes], limits: Limits) -> tuple[int, int, int, int, int, bool]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and whether these fail."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n_words, repeats = len(words), repeated_words(words)
    failed = n_words < limits.min_words or 100 * repeats > limits.max_repeat_percent * n_words
    return (
        n_words,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of ``p`` to each histogram in ``q``, in base 2: 0 for equal shares, 1 without overlap."""
    p, q = p / max(p.sum(), 1e-12), q / np.maximum(q.sum(axis=-1, keepdims=True), 1e-12)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1) / 2, 0))


def language_references(docs: DataFrame, limits: Limits = Limits()) -> dict[str | None, np.ndarray]:
    """Summed histogram shares per language over its documents of at least ``min_words`` words, one row each.

    The entry under None has a row for every language. Empty if no document
    that names its language is long enough.
    """
    bins = len(CLASSES) + len(COMMON) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                words = words_of(text)
                if len(words) >= limits.min_words:
                    classes, common = histograms(text, words)
                    shares = np.concatenate([classes / classes.sum(), common / common.sum()])
                    sums[lang] = sums.get(lang, 0) + shares
            yield pd.DataFrame({"lang": pd.Series(list(sums), dtype=object), "sums": pd.Series([list(s) for s in sums.values()], dtype=object)})

    rows = docs.where(F.col("lang").isNotNull()).select("lang", "text").mapInPandas(partial, "lang string, sums array<double>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(bins)))
    # one row per language comes to the driver: documents without a language are compared with all of them
    found = {row["lang"]: np.array([row["sums"]]) for row in rows.groupBy("lang").agg(total.alias("sums")).orderBy("lang").collect()}
    return found | {None: np.concatenate(list(found.values()))} if found else {}


def judge(lang: str | None, text: str | None, references: dict[str | None, np.ndarray], limits: Limits) -> tuple:
    """Plain counts, verdict, and both distances to the language's reference (None for texts too short to judge).

    Without a language, the reference that accepts the text counts, and among equals the nearest.
    """
    text = text or ""
    words = words_of(text)
    counts = plain_counts(text, words, limits)
    reference = references.get(lang)
    if reference is None:
        return *counts, not counts[-1], None, None
    classes, common = histograms(text, words)
    has_class, has_word = classes.sum() >= limits.class_min_chars, len(words) >= limits.word_min_words
    by_class = js_distance(classes, reference[:, :len(CLASSES)]) if has_class else np.zeros(len(reference))
    by_word = js_distance(common, reference[:, len(CLASSES):]) if has_word else np.zeros(len(reference))
    foreign = (by_class > limits.max_class_distance) | (by_class + by_word > limits.max_total_distance)
    best = np.lexsort((by_class + by_word, foreign))[0]
    return (*counts, not (counts[-1] or foreign[best]), float(by_class[best]) if has_class else None,
            float(by_word[best]) if has_word else None)


def score_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row of counts, distances and verdict per document; a null text counts as empty and fails."""
    references = language_references(docs, limits)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *judge(lang, text, references, limits))
                    for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"])]
            frame = pd.DataFrame(rows, columns=columns)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, class_distance double, word_distance double")
    columns = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "lang", "text").mapInPandas(score, schema)


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass all rules, with every column unchanged."""
    references = language_references(docs, limits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            kept = [judge(lang, text, references, limits)[VERDICT]
                    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, repetition and language-likeness verdict of every stored document."""
    return score_quality(documents(spark, root))
