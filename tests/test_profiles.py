"""Image header fields against a plain-Python reading of the same rule."""

from __future__ import annotations

import base64
import binascii
import os
import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions import image
from tillroll.plans import profiles

WS = " \t\r\f\x0b"


def header_by_hand(data):
    if data is None:
        return (None,) * 4
    if len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return (None,) * 4
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return (None,) * 4
    tokens = []
    for line in raw.decode("latin-1").split("\n"):
        line = line.split("#", 1)[0]
        tokens += [t for t in re.split(f"[{WS}]+", line) if t]
    tokens = tokens[:4] + [None] * (4 - min(4, len(tokens)))
    return tuple(tokens)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_header_fields_match_plain_python(spark, data_root, table):
    root = os.path.join(data_root, table)
    if not os.path.isdir(root):
        pytest.skip("absent")
    df = profiles.profiles(spark, root).select(F.col("image.data").alias("d"))
    got = df.select("d", image.header_fields(F.col("d")).alias("h")).collect()
    for r in got:
        assert tuple(r.h) == header_by_hand(r.d), r.d[:80] if r.d else r.d


def test_header_rule_examples(spark):
    # Made-up image payloads covering comments, CRLF, doubled spaces, binary pixels and truncation.
    cases = {
        b"P2\n# c\n3 2\n255\n1 2 3": ("P2", "3", "2", "255"),
        b"P2\r\n3  2\r\n255\r\n": ("P2", "3", "2", "255"),
        b"P6 3 2 255\n\xff\xfe\x00": ("P6", "3", "2", "255"),
        b"P2\n3": ("P2", "3", None, None),
    }
    rows = [(base64.b64encode(k).decode(),) for k in cases] + [("!!!",), (None,)]
    got = spark.createDataFrame(rows, "d string").select(image.header_fields(F.col("d")).alias("h")).collect()
    assert [tuple(r.h) for r in got] == list(cases.values()) + [(None,) * 4, (None,) * 4]


def test_metadata_keeps_other_fields(spark, sf001, tmp_path):
    out = profiles.profile_image_metadata(spark, sf001, out=str(tmp_path / "p"))
    src = profiles.profiles(spark, sf001)
    assert out.count() == src.count()
    assert out.schema["image"].dataType.simpleString() == (
        "struct<data:string,metadata:struct<magic:string,width:string,height:string,max_value:string>>")
    keep = [c for c in src.columns if c != "image"]
    assert out.select(*keep, "image.data").exceptAll(src.select(*keep, "image.data")).count() == 0


def test_validation_reasons(spark, sf001, tmp_path):
    rejected = profiles.profile_image_validation(spark, sf001, out=str(tmp_path / "v"))
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no_image", "not_base64", "bad_magic", "short_header", "bad_number"}
    accepted = spark.read.parquet(str(tmp_path / "v" / "accepted"))
    assert accepted.count() + rejected.count() == profiles.profiles(spark, sf001).count()
    # Every accepted header has a known magic and numeric sizes.
    bad = accepted.where(~F.col("image.metadata.magic").isin(*image.MAGIC_CODES)
                         | ~F.col("image.metadata.width").rlike("^[0-9]+$"))
    assert bad.count() == 0


def reason_by_hand(data):
    if data is None:
        return "no_image"
    if len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return "not_base64"
    magic, width, height, max_value = header_by_hand(data)
    if magic not in ("P1", "P2", "P3", "P4", "P5", "P6"):
        return "bad_magic"
    needs_max = magic in ("P2", "P3", "P5", "P6")
    if height is None or (needs_max and max_value is None):
        return "short_header"

    def ok(token):
        return token is not None and token.isascii() and token.isdigit() and 1 <= int(token) <= 65535

    if not ok(width) or not ok(height) or (needs_max and not ok(max_value)):
        return "bad_number"
    return None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_format_counts_and_reasons_match_plain_python(spark, data_root, table, tmp_path):
    from collections import Counter

    root = os.path.join(data_root, table)
    if not os.path.isdir(root):
        pytest.skip("absent")
    rows = profiles.profiles(spark, root).select(F.col("image.data").alias("d"), "isAlive").collect()
    want_counts = Counter()
    want_alive = Counter()
    for r in rows:
        magic = header_by_hand(r.d)[0]
        want_counts[magic] += 1
        want_alive[magic] += 1 if r.isAlive else 0
    got = {r.magic: (r.profiles, r.alive) for r in profiles.image_format_counts(spark, root).collect()}
    assert got == {m: (want_counts[m], want_alive[m]) for m in want_counts}
    want_reasons = Counter(reason_by_hand(r.d) for r in rows)
    want_reasons.pop(None, None)
    rejected = profiles.profile_image_validation(spark, root, out=str(tmp_path / "v"))
    got_reasons = Counter(r.reason for r in rejected.select("reason").collect())
    assert got_reasons == want_reasons


def test_text_after_the_padding_and_zero_padded_sizes(spark):
    import base64

    from tillroll.functions import image

    good = base64.b64encode(b"P1 0000000012 007 1").decode()
    texts = [good, good[:-1] + "\n", base64.b64encode(b"P1 000000065536 7 1").decode()]
    df = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, data string")
    got = {r.n: (r.problem, r.fields.magic) for r in df.select("n", image.header_problem(df.data).alias("problem"), image.header_fields(df.data).alias("fields")).collect()}
    assert got == {0: (None, "P1"), 1: ("not_base64", None), 2: ("bad_number", "P1")}
