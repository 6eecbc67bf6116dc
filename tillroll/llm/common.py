"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; splitting bytes breaks at ASCII white space only."""
    return (text or "").encode().split()


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet")


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix_of(vectors: pa.Array, length: int | None = None) -> np.ndarray:
    """Vectors without nulls as the rows of a matrix; zeros follow those shorter than ``length``, by default the longest."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    length = max(sizes.max(initial=0), length or 0)
    if (sizes == length).all():
        return values.reshape(len(sizes), length)
    rows = np.zeros((len(sizes), length), dtype=values.dtype)
    rows[np.arange(length) < sizes[:, None]] = values
    return rows


def runs(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted rows cut where a key changes; a long run comes in several pieces."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        changes = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1 if batch.num_rows else []
        for start, end in zip([0, *changes], [*changes, batch.num_rows]):
            if end > start:
                yield tuple(column[start].item() for column in columns), batch.slice(start, end - start)
