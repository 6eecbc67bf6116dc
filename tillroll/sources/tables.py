"""Readers for the shop's tables.

Parquet tables live as ``<root>/<name>.parquet``. The landing formats of the
shop are JSON lines (often gzipped) and text; those readers take a path, a glob
or a directory, exactly as Spark does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillroll.sources import schemas
from tillroll.sources.sinks import TEXT_TIME_FORMAT


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    A column whose stored type differs is cast with ``try_cast`` so that a
    mistyped value becomes null instead of failing the job. Casts to the stored
    type are removed by the optimizer, so a conforming table costs nothing.
    """
    schema = schemas.struct(schema)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` with its declared schema."""
    schema = schema if schema is not None else schemas.BY_NAME.get(name)
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema) if schema is not None else df


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None,
               path_glob: str | None = None) -> DataFrame:
    """Read JSON lines, gzipped or not, from a file, glob or directory.

    With a schema, fields of the wrong type become null and an unparsable line
    becomes an all-null row. Without one, Spark infers the types (one extra
    pass over the input). ``path_glob`` keeps only files whose names match.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.json(path)


# Date and time with an offset or Z, with or without a fraction.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the landed JSON lines of the table ``name`` with its declared types.

    Every ISO-8601 form of an instant is read as that instant; other
    texts and mistyped fields become null.
    """
    declared = schemas.struct(schemas.BY_NAME[name])
    times = {f.name for f in declared if isinstance(f.dataType, TimestampType)}
    as_text = StructType([StructField(f.name, StringType()) if f.name in times else f for f in declared])
    return read_jsonl(spark, path, as_text).select(*(
        F.when(F.col(f.name).rlike(INSTANT_TEXT), F.try_to_timestamp(F.col(f.name))).alias(f.name) if f.name in times else F.col(f.name)
        for f in declared))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text, one row per line, in a single ``value`` column."""
    return spark.read.text(path)


# A null marker no text field holds: unquoted empty fields still read as null,
# while a quoted empty field ("") stays an empty string.
_NO_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read comma-separated text written by ``sinks.write_csv`` with a declared schema.

    Values may hold line breaks, so each file is read by one task.
    """
    return (
        spark.read.schema(schema).option("header", header)
        .option("multiLine", True).option("lineSep", "\n").option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER).option("timestampFormat", TEXT_TIME_FORMAT)
        .csv(path)
    )
