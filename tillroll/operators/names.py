"""Names that are equal or one letter apart, without comparing all of them.

A name is cut into ``SEGMENTS`` parts. One changed, missing or added letter touches a single
part, so two such names agree in all the others. They meet on those, one key for each
part left out. Most of a name is in every key, so people who only share a
common first name or surname do not meet.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = 4
#: Shorter names are alike only if equal.
MIN_LETTERS = 8
#: Accented Latin letters in lower case, with the letter below the accent.
_ACCENTS = {chr(code): plain[0] for code in range(0xE0, 0x180)
            if len(plain := unicodedata.normalize("NFD", chr(code))) > 1 and chr(code).islower()}


def plain_name(name: str) -> Column:
    """A name in lower case without accents and with single spaces; null if nothing is left."""
    letters = F.translate(F.lower(name), "".join(_ACCENTS), "".join(_ACCENTS.values()))
    return F.nullif(F.trim(F.regexp_replace(letters, r"(?U)\s+", " ")), F.lit(""))


def _keys(name: str, length: Column) -> Column:
    """``name`` without each part in turn, for partners of ``length`` letters; a letter more is taken to be in the missing part."""
    longer = F.length(name) - length

    def without(i: int) -> Column:
        start, end = (F.floor(length * n / SEGMENTS).cast("int") for n in (i, i + 1))
        rest = F.concat(F.substring(name, F.lit(1), start), F.lit("\n"), F.substring(name, end + longer + 1, F.length(name)))
        return F.struct(length.alias("length"), F.lit(i).alias("part"), F.xxhash64(rest).alias("rest"))

    return F.array(*map(without, range(SEGMENTS)))


def one_letter_apart(names: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``names.node`` whose ``name`` is one letter apart; each pair comes once.

    Takes one row per name, none of them null.
    """
    long = names.where(F.length("name") >= MIN_LETTERS).select("node", "name")
    size = F.length("name")
    held = long.select(F.col("node").alias("a"), F.col("name").alias("one"), F.explode(_keys("name", size)).alias("key"))
    asked = long.select(F.col("node").alias("b"), F.col("name").alias("other"),
                        F.explode(F.concat(_keys("name", size), _keys("name", size - 1))).alias("key"))
    # names of equal length would meet both ways
    once = (F.length("one") < F.length("other")) | (F.col("one") < F.col("other"))
    return held.join(asked, "key").where(once & (F.levenshtein("one", "other", 1) == 1)).select("a", "b").distinct()
