"""Property tests on generated inputs (all made up by the generators below)."""

from __future__ import annotations

import base64
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_profiles import header_by_hand
from tillroll.functions import image, money

TOKEN = st.sampled_from(["P1", "P2", "P3", "P4", "P5", "P6", "P7", "12", "0", "65535", "65536", "x9", "255"])
SPACE = st.sampled_from([" ", "  ", "\t", "\r", "\x0b", "\x0c", "\n", "\r\n", " \n "])
COMMENT = st.sampled_from(["#", "# made by a scanner", "#x y z", "#\t#"])


@st.composite
def headers(draw):
    parts = []
    for _ in range(draw(st.integers(0, 6))):
        if draw(st.booleans()):
            parts.append(draw(COMMENT) + "\n")
        parts.append(draw(TOKEN))
        parts.append(draw(SPACE))
    text = "".join(parts).encode("latin-1")
    tail = draw(st.binary(max_size=12))
    raw = text + tail
    encoded = base64.b64encode(raw).decode()
    mode = draw(st.sampled_from(["ok", "ok", "ok", "strip_pad", "junk"]))
    if mode == "strip_pad":
        encoded = encoded.rstrip("=")
    elif mode == "junk":
        encoded = encoded[: len(encoded) // 2] + "!" + encoded[len(encoded) // 2:]
    return encoded


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(headers(), min_size=20, max_size=60))
def test_header_fields_match_the_rule(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "d string")
    got = [tuple(r.h) for r in df.select(image.header_fields(F.col("d")).alias("h")).collect()]
    assert got == [header_by_hand(p) for p in payloads]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=300), st.integers(1, 7))
def test_money_sums_do_not_depend_on_partitioning(spark, cents, parts):
    amounts = [c / 100 for c in cents]
    df = spark.createDataFrame([(a,) for a in amounts], "total double")
    one = df.coalesce(1).agg(money.money_sum("total")).first()[0]
    many = df.repartition(parts).agg(money.money_sum("total")).first()[0]
    exact = float(sum(Decimal(c) for c in cents) / 100)
    assert one == many == exact
