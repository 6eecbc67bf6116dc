"""Fields and types of JSON texts against a plain walk through each text."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path

from tillroll.plans import audit

TYPES = {dict: "object", list: "array", str: "text", int: "whole number", float: "number", bool: "boolean", type(None): "null"}


def fields(value, path="$"):
    yield path, TYPES[type(value)]
    for key, inner in value.items() if isinstance(value, dict) else ():
        yield from fields(inner, f"{path}.{key}")
    for inner in value if isinstance(value, list) else ():
        yield from fields(inner, f"{path}[]")


def counted(texts):
    return Counter(field for text in texts for field in set(fields(json.loads(text))))


def test_types_of_made_up_texts(spark):
    texts = ['{"a": 1, "b": {"c": [1, "x", {"d": null}, 2]}}', '{"a": "q"}', '{"a": 1.5, "b": {}}', "[[1], [true]]", "7", '{"a": 2, "a.b": []}']
    rows = spark.createDataFrame([(text,) for text in [*texts, "no { json", "", None]], "value string")
    found = {(row["path"], row["type"]): row["rows"] for row in audit.field_types(rows).collect()}
    assert found == counted(texts) | {("$", "invalid"): 2}


def test_no_text_has_no_field(spark):
    assert audit.field_types(spark.createDataFrame([], "value string")).count() == 0


def test_types_of_landed_files(spark, sf0001, scratch):
    found = audit.landed_field_types(spark, sf0001, out=scratch).collect()
    for name in ("purchases", "profiles"):
        texts = [line for file in Path(scratch, name).glob("*.gz") for line in gzip.open(file, "rt", encoding="utf-8", newline="\n")]
        assert {(row["path"], row["type"]): row["rows"] for row in found if row["table_name"] == name} == counted(texts)
