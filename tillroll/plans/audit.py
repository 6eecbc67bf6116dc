"""What tables and landed files hold: missing, repeated and untrimmed values, and the types of JSON fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

from tillroll import workspace
from tillroll.sources import schemas, sinks
from tillroll.sources.tables import read_lines, table_path

FLAT_TABLES = ("purchases", "restocks", "shoppers", "order_items", "products")
UNTRIMMED = r"^[ \t\n\r]|[ \t\n\r]\z"


def _as_text(name: str, kind: DataType) -> Column:
    """A text that is equal exactly when two values of the column are."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # turns -0.0 into 0.0
    elif isinstance(kind, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def profile(table: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact number of distinct values, and texts with white space at an end.

    Equal values are counted together before and after one shuffle, so
    neither a hot value nor a wide table gathers rows in one task. An empty
    table gives zeros.
    """
    cells = F.array(*(F.struct(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"),
                               F.lit(isinstance(f.dataType, StringType)).alias("is_text")) for f in table.schema))
    names = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.lit(None).cast("string").alias("value"),
                               F.lit(False).alias("is_text")) for f in table.schema))
    stored = table.select(F.inline(cells)).withColumn("n", F.lit(1))
    listed = table.sparkSession.range(1).select(F.inline(names)).withColumn("n", F.lit(0))
    values = stored.unionByName(listed).groupBy("column_name", "value").agg(F.sum("n").alias("n"), F.max("is_text").alias("is_text"))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), rows_where(F.col("value").isNull()).alias("nulls"), F.count("value").alias("distinct_values"),
        rows_where(F.col("is_text") & F.col("value").rlike(UNTRIMMED)).alias("untrimmed"))


def table_profile(spark: SparkSession, root: str, names: tuple[str, ...] = FLAT_TABLES) -> DataFrame:
    """Profiles of all columns of the shop's flat tables."""
    found = None
    for name in names:
        one = profile(spark.read.parquet(table_path(root, name))).select(F.lit(name).alias("table_name"), "*")
        found = one if found is None else found.unionByName(one)
    return found


def _profile_sql(table: str, column: str, kind: str) -> str:
    untrimmed = f"""COUNT(*) FILTER (WHERE regexp_matches("{column}", '^[ \\t\\n\\r]|[ \\t\\n\\r]\\z'))""" if kind == "string" else "0"
    return (f"""SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("{column}") AS nulls, """
            f"""COUNT(DISTINCT "{column}") AS distinct_values, {untrimmed} AS untrimmed FROM {table}""")


TABLE_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(table, *field.split()) for table in FLAT_TABLES for field in schemas.BY_NAME[table].split(", "))


# ---------------------------------------------------------------- fields of landed JSON

#: What a JSON value is called, by Spark's name of its type.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "text", "BIGINT": "whole number", "DECIMAL": "number", "DOUBLE": "number",
              "BOOLEAN": "boolean", "VOID": "null"}
FIELDS = "array<struct<path string, value variant>>"


def field_types(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every field ``path`` of JSON texts, each ``type`` it has, and the number of ``rows`` with that type.

    ``$`` is the whole text, ``$.a`` a field, and ``$.a[]`` any element of an array; a row counts once for all
    its elements of one type. A text that is no JSON counts as ``invalid``, a missing one not at all. Each
    round looks one level deeper, at what is left of the rows that go so deep.
    """
    types = F.create_map(*(F.lit(text) for pair in JSON_TYPES.items() for text in pair))

    def typed(field: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(field["value"]), "^[A-Z]+", 0)
        return F.struct(field["path"].alias("path"), F.coalesce(F.try_element_at(types, name), F.lit("invalid")).alias("type"))

    whole = F.array(F.struct(F.lit("$").alias("path"), F.try_parse_json(column).alias("value")))
    level, counts = workspace.cut_lineage(lines.where(F.col(column).isNotNull()).select(whole.cast(FIELDS).alias("fields"))), None
    inner = F.expr("""flatten(transform(fields, f -> concat(
        coalesce(transform(map_entries(try_cast(f.value AS map<string, variant>)), e -> struct(concat(f.path, '.', e.key) AS path, e.value AS value)), array()),
        coalesce(transform(try_cast(f.value AS array<variant>), e -> struct(concat(f.path, '[]') AS path, e AS value)), array()))))""")
    while counts is None or not level.isEmpty():
        found = level.select(F.inline(F.array_distinct(F.transform("fields", typed)))).groupBy("path", "type").agg(F.count("*").alias("rows"))
        counts = found if counts is None else counts.unionByName(found)
        level = workspace.cut_lineage(level.select(inner.alias("fields")).where(F.size("fields") > 0))
    return counts


@workspace.self_contained
def landed_field_types(spark: SparkSession, root: str, names: tuple[str, ...] = ("purchases", "profiles"), out: str | None = None) -> DataFrame:
    """Land tables as JSON lines and list the fields and types that the files really hold, to compare with what readers declare."""
    out, found = out or workspace.output_dir(spark, "landed_field_types"), None
    for name in names:
        sinks.write_jsonl(spark.read.parquet(table_path(root, name)), f"{out}/{name}", compression="gzip")
        one = field_types(read_lines(spark, f"{out}/{name}")).select(F.lit(name).alias("table_name"), "*")
        found = one if found is None else found.unionByName(one)
    return found
