"""Normalisation and validation of transaction hashes and wallet addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_text(binary: Column | str) -> Column:
    """Encode bytes as ``0x`` followed by two lower-case hex digits per byte."""
    return F.concat(F.lit("0x"), F.lower(F.hex(binary)))


def hex_prefix_length(text: Column | str) -> Column:
    """Return 2 if the string starts with ``0x`` or ``0X``, otherwise 0."""
    return F.when(F.substring(text, 1, 2).isin("0x", "0X"), 2).otherwise(0)


def normalized_hash(transaction_hash: Column | str) -> Column:
    """Return the canonical hash used as the transaction key: lower case with a ``0x`` prefix."""
    missing_prefix = F.substr(F.lit("0x"), hex_prefix_length(transaction_hash) + 1)
    return F.lower(F.concat(missing_prefix, transaction_hash))


def topic_address(topic: Column) -> Column:
    """Extract an event topic's address: its last 40 characters after removing all hex prefixes.

    Short topics are not padded. Nearly all topics end in plain hex digits and take a fast path
    that skips prefix removal, the most expensive part of decoding a log.
    """
    tail = F.substring(topic.cast("binary"), -40, 40).cast("string")
    unprefixed = F.replace(F.replace(topic, F.lit("0x")), F.lit("0X"))
    digits = F.when(F.isnotnull(F.unhex(tail)), tail).otherwise(
        F.substring(unprefixed, -40, 40)
    )
    return F.concat(F.lit("0x"), F.lower(digits))


def is_wallet_address(text: Column | str) -> Column:
    """Check whether the string is ``0x`` plus exactly 40 hex digits of either case. Never null."""
    return _is_prefixed_hex(text, 40)


def lookup_address(text: Column | str) -> Column:
    """Normalise a wallet address to the store's lower-case format; return null if it is invalid."""
    return F.when(is_wallet_address(text), F.lower(text))


def is_canonical_hex(text: Column | str, num_digits: int) -> Column:
    """Check whether the string is ``0x`` plus exactly ``num_digits`` lower-case hex digits."""
    return _is_prefixed_hex(text, num_digits) & F.equal_null(text, F.lower(text))


def _is_prefixed_hex(text: Column | str, num_digits: int) -> Column:
    """Validate ``0x``-prefixed hex by decoding it, which is faster than a regular expression."""
    has_valid_shape = (F.octet_length(text) == 2 + num_digits) & F.startswith(
        text, F.lit("0x")
    )
    return has_valid_shape & F.isnotnull(F.unhex(F.substring(text, 3, num_digits)))
