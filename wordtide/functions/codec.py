"""Wire format of the count topic: UTF-8 word keys and 8-byte count values.

A count travels as an 8-byte big-endian two's-complement integer (the usual
encoding of a 64-bit long on a topic).  Both directions are built-in
expressions: hex digits are padded to 16 and unhexed, and decoding converts
the hex digits back with a signed base conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_count(cnt: Column) -> Column:
    """BIGINT -> 8-byte big-endian value (negative counts in two's complement)."""
    return F.unhex(F.lpad(F.hex(cnt.cast("bigint")), 16, "0"))


def decode_count(value: Column) -> Column:
    """8-byte big-endian value -> BIGINT; null for any other length."""
    return F.when(
        F.octet_length(value) == 8,
        F.conv(F.hex(value), 16, -10).cast("bigint"),
    )


def encode_word(word: Column) -> Column:
    """Word -> UTF-8 key bytes."""
    return F.encode(word, "UTF-8")
