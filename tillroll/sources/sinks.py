"""Writers for reports and landed tables.

All writers run on the executors. ``single_file`` produces one part file by
moving the finished rows into one partition at the very end, so everything
before it stays parallel; it is meant for small reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Times keep microseconds and their offset, so text outputs read back exactly.
TEXT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _prepare(df: DataFrame, single_file: bool, sort_by=None) -> DataFrame:
    if single_file:
        df = df.repartition(1)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
    return df


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              single_file: bool = False, compression: str | None = None,
              partition_by: list[str] | None = None, sort_by=None) -> None:
    """Write comma-separated text.

    ``sort_by`` keeps a report's row order in a single file; for several files
    use ``partition_by`` or accept Spark's per-part order.
    """
    writer = (
        _prepare(df, single_file, sort_by).write.mode(mode).option("header", header)
        # Spark trims text fields on write by default; values are kept exactly.
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # A quote inside a value is doubled, so backslashes stay ordinary characters.
        .option("escape", '"').option("timestampFormat", TEXT_TIME_FORMAT)
    )
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write JSON lines, nested columns kept as nested objects, times to the microsecond."""
    writer = df.write.mode(mode).option("timestampFormat", TEXT_TIME_FORMAT)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row; by default fail if the path exists."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
