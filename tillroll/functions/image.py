"""Netpbm image header fields of base64 text, as native column expressions.

The header rule: decode standard padded base64 (anything else gives nulls),
read the bytes as ISO-8859-1, and in every line drop what follows the first
``#``. Tokens are runs of characters other than white space (space, tab, LF,
CR, FF, VT) and ``#``. The first four tokens are magic, width, height and
maximum value; missing ones are null. P1 and P4 bitmaps have no maximum
value, so their fourth token is pixel data.

Everything runs inside the JVM: one anchored regular expression reads the
four tokens and stops after the header, so pixel data is not scanned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard alphabet with at most two '=' of padding; length is checked apart.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"

_SEP = r"(?:\s++|#[^\n]*+)*+"
_TOKEN = r"([^\s#]++)?"
HEADER_TOKENS = "^" + (_SEP + _TOKEN) * 4

FIELDS = ("magic", "width", "height", "max_value")
MAGIC_CODES = ("P1", "P2", "P3", "P4", "P5", "P6")
# Magic codes whose header carries a maximum value.
GREY_AND_COLOUR = ("P2", "P3", "P5", "P6")


def is_base64(data: Column) -> Column:
    """True for standard padded base64 text, false for other text, null for null."""
    return (F.length(data) % 4 == 0) & data.rlike(BASE64_TEXT)


def decoded_text(data: Column) -> Column:
    """The decoded bytes as ISO-8859-1 text; null for null or invalid base64."""
    return F.when(is_base64(data), F.decode(F.unbase64(data), "ISO-8859-1"))


def header_token(text: Column, position: int) -> Column:
    """Header token 1..4 of decoded text, or null when the header is shorter."""
    return F.nullif(F.regexp_extract(text, HEADER_TOKENS, position), F.lit(""))


def header_fields(data: Column) -> Column:
    """struct<magic, width, height, max_value> of the image's base64 text."""
    text = decoded_text(data)
    return F.struct(*[header_token(text, i + 1).alias(name) for i, name in enumerate(FIELDS)])


def _plain_int_in_range(token: Column, low: int = 1, high: int = 65535) -> Column:
    digits = token.rlike(r"^0*[0-9]{1,5}\z")
    value = F.when(digits, F.right(token, F.lit(5)).cast("int"))
    return F.coalesce(digits & value.between(low, high), F.lit(False))


def header_problem(data: Column) -> Column:
    """First reason the image header is unusable, or null for a well-formed header.

    Reasons in order: no_image, not_base64, bad_magic, short_header, bad_number.
    """
    text = decoded_text(data)
    magic, width, height, max_value = (header_token(text, i) for i in range(1, 5))
    needs_max = magic.isin(*GREY_AND_COLOUR)
    return (
        F.when(data.isNull(), F.lit("no_image"))
        .when(~is_base64(data), F.lit("not_base64"))
        .when(magic.isNull() | ~magic.isin(*MAGIC_CODES), F.lit("bad_magic"))
        .when(height.isNull() | (needs_max & max_value.isNull()), F.lit("short_header"))
        .when(~_plain_int_in_range(width) | ~_plain_int_in_range(height)
              | (needs_max & ~_plain_int_in_range(max_value)), F.lit("bad_number"))
    )
