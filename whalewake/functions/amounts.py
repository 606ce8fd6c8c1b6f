"""Exact token amounts: hex-to-decimal conversion and USD aggregation.

Spark's ``conv`` is limited to 64 bits and accepts malformed input, whereas an event's amount is a
big-endian 256-bit word from an untrusted node. The hex string is therefore decoded to bytes first,
which validates it and makes comparing and slicing cheap. Only limbs that fit a long are converted.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewake.functions.identifiers import hex_prefix_length
from whalewake.schemas import RAW_AMOUNT, USD
from whalewake.settings import WHALE_THRESHOLD_USD

RAW_AMOUNT_LIMIT = 10**RAW_AMOUNT.precision
WORD_LIMIT = 2**256

_LIMB_BYTES = 7
# Split a word's 78 decimal digits into three groups, so that a group times 2**32 fits a decimal.
_GROUP_DIGITS = 26
_DIGIT_GROUPS_SCHEMA = (
    "struct<high: decimal(26,0), middle: decimal(26,0), low: decimal(26,0)>"
)


def hex_to_bytes(data: Column | str) -> Column:
    """Decode a hex string of any length, with or without ``0x``; return null if it is invalid."""
    return F.unhex(F.substr(data, hex_prefix_length(data) + 1))


def is_below(amount: Column | str, limit: int) -> Column:
    """Check whether big-endian bytes encode a value below ``limit``, without converting them."""
    limit_bytes = limit.to_bytes((limit.bit_length() + 7) // 8)
    width = F.greatest(F.length(amount), F.lit(len(limit_bytes)))
    zero_byte = F.lit(bytes(1))
    return F.lpad(amount, width, zero_byte) < F.lpad(
        F.lit(limit_bytes), width, zero_byte
    )


def raw_amount(amount: Column | str) -> Column:
    """Convert big-endian bytes with a value below ``RAW_AMOUNT_LIMIT`` to ``decimal(30,0)``."""

    def to_decimal(limb: Column) -> Column:
        return F.conv(F.hex(limb), 16, 10).cast("long").cast("decimal(17,0)")

    tail = _last_bytes(amount, 2 * _LIMB_BYTES)
    high, low = (
        F.substring(tail, start, _LIMB_BYTES) for start in (1, _LIMB_BYTES + 1)
    )
    value = to_decimal(high) * Decimal(256**_LIMB_BYTES) + to_decimal(low)
    return (
        F.when(high == bytes(_LIMB_BYTES), to_decimal(low))
        .otherwise(value)
        .try_cast(RAW_AMOUNT)
    )


def scaled_amount(raw: Column, decimals: int) -> Column:
    """Scale a raw amount to token units exactly; return null on ``decimal(20,6)`` overflow."""
    return (raw * Decimal(1).scaleb(-decimals)).try_cast(USD)


def bytes_to_decimal_string(amount: Column | str) -> Column:
    """Convert big-endian bytes with a value below ``WORD_LIMIT`` to a decimal string.

    No Spark numeric type is wide enough, so this uses Horner's rule with carries on 32-bit limbs.
    """
    base = F.lit(Decimal(10**_GROUP_DIGITS))

    def add_limb(acc: Column, limb: Column) -> Column:
        low = acc["low"] * Decimal(2**32) + F.conv(limb, 16, 10).cast("long")
        middle = acc["middle"] * Decimal(2**32) + F.call_function("div", low, base)
        high = acc["high"] * Decimal(2**32) + F.call_function("div", middle, base)
        return F.struct(high, middle % base, low % base).cast(_DIGIT_GROUPS_SCHEMA)

    def to_str(acc: Column) -> Column:
        groups = [acc[name].cast("string") for name in ("high", "middle", "low")]
        return F.concat(*[F.lpad(group, _GROUP_DIGITS, "0") for group in groups])

    limbs = F.regexp_extract_all(F.hex(_last_bytes(amount, 32)), F.lit(".{8}"), 0)
    padded = F.aggregate(
        limbs, F.expr("struct(0, 0, 0)").cast(_DIGIT_GROUPS_SCHEMA), add_limb, to_str
    )
    return F.regexp_replace(padded, r"\A0+(?=\d)", "")


def usd_sum(amount: Column | str) -> Column:
    """Sum USD amounts exactly as ``decimal(38,6)``; return 0 if there are none."""
    widened = (F.col(amount) if isinstance(amount, str) else amount).cast(
        "decimal(38,6)"
    )
    return F.coalesce(F.sum(widened), F.lit(0))


def is_whale(threshold: int | Decimal = WHALE_THRESHOLD_USD) -> Column:
    """Check whether ``adjusted_amount`` is at least the threshold, compared as decimals."""
    return F.col("adjusted_amount") >= F.lit(Decimal(str(threshold)))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding; return null where ``divisor`` is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def _last_bytes(amount: Column | str, count: int) -> Column:
    return F.substring(F.concat(F.lit(bytes(count)), amount), -count, count)
