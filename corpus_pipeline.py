"""From raw documents to training tokens, one stored table after another.

Documents that break the quality rules go, one of each group of near
duplicates stays, secrets are masked, sources are mixed to their target weights in
training order, and the texts are encoded. The tokens keep that order in the
column ``position``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, mixing, quality, secrets, simhash
from tillroll.llm.common import documents, tokenizer_file
from tillroll.workspace import output_dir, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.tokenize(mixing.in_stored_order(docs, "doc_id", "source", "text"), tokenizer_file(bpe.VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixture", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's table is kept in the run's output folder."""
    docs, folder = documents(spark, sf_dir), output_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        with temporary_tables():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
