"""Nested customer profiles: image header metadata, format counts, validation.

All profile jobs are single projections or one small aggregate: no shuffle
for the metadata job, so it scales with the number of files read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import image
from tillroll.sources import schemas, sinks
from tillroll.sources.tables import read_jsonl, read_table


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles")


def with_image_metadata(df: DataFrame) -> DataFrame:
    """Replace ``image`` by struct(data, metadata(magic, width, height, max_value)).

    Every other field is kept unchanged and in place.
    """
    data = F.col("image.data")
    rebuilt = F.struct(data.alias("data"), image.header_fields(data).alias("metadata"))
    return df.withColumn("image", rebuilt)


def profile_image_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole profile job: add header fields to every profile, write nested JSON lines.

    Returns the written profiles read back with the nested schema.
    """
    out = out or workspace.output_dir(spark, "profile_image_metadata")
    result = with_image_metadata(profiles(spark, root))
    sinks.write_jsonl(result, out)
    return read_jsonl(spark, out, result.schema)


def format_counts(df: DataFrame) -> DataFrame:
    """Profiles and living profiles per image magic code; unreadable images under null."""
    magic = image.header_token(image.decoded_text(F.col("image.data")), 1)
    return df.groupBy(magic.alias("magic")).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.when(F.col("isAlive"), 1)).alias("alive"),
    )


def image_format_counts(spark: SparkSession, root: str) -> DataFrame:
    return format_counts(profiles(spark, root))


@workspace.self_contained
def profile_image_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted profiles as a Parquet table and rejected ones to a quarantine folder.

    The check is evaluated once: profiles with their reason are stored once,
    then split into ``out/accepted`` (Parquet) and ``out/quarantine`` (JSON
    lines). Returns the rejected profiles with their reason.
    """
    out = out or workspace.output_dir(spark, "profile_image_validation")
    checked = workspace.cut_lineage(
        profiles(spark, root).withColumn("reason", image.header_problem(F.col("image.data"))))
    accepted = with_image_metadata(checked.where(F.col("reason").isNull()).drop("reason"))
    rejected = checked.where(F.col("reason").isNotNull())
    sinks.write_parquet(accepted, f"{out}/accepted")
    sinks.write_jsonl(rejected, f"{out}/quarantine")
    return rejected


def read_profiles_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read landed profile documents with the declared nested schema."""
    return read_jsonl(spark, path, schemas.PROFILES)
