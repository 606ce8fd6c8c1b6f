"""Tests for log decoding and deduplication to one log per transaction.

The malformed logs are synthetic.
"""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same
from tests.rows import (
    BLOCK,
    log,
    logs_frame,
    topic,
    transfer,
    transfers_frame,
    tx_hash,
    values,
    wallet,
)
from whalewake.operators import logs, transactions
from whalewake.runtime import local_frame
from whalewake.schemas import BINARY_LOGS
from whalewake.settings import USDC, Token


def test_addresses_are_truncated_and_lowercased_without_padding_or_validation(spark):
    expected = {
        topic(0xABC): wallet(0xABC),
        topic(0xABC).upper(): wallet(0xABC),
        topic(0xABC)[2:]: wallet(0xABC),
        "0xABC": "0xabc",
        "": "0x",
        "0x0X0xab0Xcd": "0xabcd",
        "00xX1": "0x1",
        " 0xÄ ": "0x ä ",
        None: None,
    }
    rows = [log(index=n, topics=["0x", text]) for n, text in enumerate(expected)]
    decoded = logs.decode_addresses(logs_frame(spark, rows))
    assert values(decoded, "log_index", "sender_address") == list(
        enumerate(expected.values())
    )
    assert set(values(decoded, "receiver_address")) == {None}


def test_hashes_are_normalized(spark):
    expected = {
        "0xAB": "0xab",
        "0XAB": "0xab",
        "AB": "0xab",
        "": "0x",
        "0": "0x0",
        None: None,
    }
    rows = [log(index=n, transaction_hash=text) for n, text in enumerate(expected)]
    normalized = logs.normalize_hashes(logs_frame(spark, rows))
    assert values(normalized, "log_index", "transaction_hash") == list(
        enumerate(expected.values())
    )


def assert_amounts_decoded(spark, hex_values):
    rows = [log(index=n, data=text) for n, text in enumerate(hex_values)]
    for row in logs.decode_amounts(logs_frame(spark, rows).repartition(2)).collect():
        expected = int("0" + hex_values[row.log_index].lower().removeprefix("0x"), 16)
        assert row.is_hex
        assert row.amount_digits == (str(expected) if expected < 2**256 else None)
        assert row.raw_amount == (expected if expected < 10**30 else None)
        assert row.adjusted_amount == (
            Decimal(expected) / 10**6 if expected < 10**20 else None
        )


def test_amounts_are_exact_at_boundary_values(spark):
    limits = [1, 2**56, 2**63, 2**64, 10**20, 10**26, 10**30, 2**112, 10**52, 2**256]
    hex_values = [f"0x{limit + offset:x}" for limit in limits for offset in (-1, 0, 1)]
    assert_amounts_decoded(
        spark,
        [*hex_values, "", "0x", "0X", "0XFf", "0x" + "0" * 5000 + "7", "f" * 3000],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"(0[xX])?0{0,9}[0-9a-fA-F]{0,70}", fullmatch=True), min_size=30
    )
)
def test_amounts_match_python_int_parsing(spark, hex_values):
    assert_amounts_decoded(spark, hex_values)


def test_hex_validation_is_stricter_than_python_int_parsing(spark):
    inputs = [
        None,
        "0x12zz",
        "-0x1",
        "+1",
        " 1",
        "1\n",
        "1_0",
        "0x0x1",
        "x1",
        "１",
        "٣٣",
        "0x-1",
    ]
    decoded = logs.decode_amounts(
        logs_frame(spark, [log(data=text) for text in inputs])
    )
    results = values(
        decoded, "is_hex", "amount_digits", "raw_amount", "adjusted_amount"
    )
    assert results == [(False, None, None, None)] * len(inputs)


def test_transfer_logs_are_decoded_or_rejected_with_first_validation_error(spark):
    signature = USDC.transfer_topic
    cases = [
        (None, {"units": 10**20 - 1}),
        (None, {"data": "0x", "address": USDC.contract.upper()}),
        (None, {"topics": [signature.upper(), topic(1), topic(1), None]}),
        (None, {"transaction_hash": "A" * 64}),
        ("missing_topic", {"topics": [signature, topic(1)], "data": "zz"}),
        ("missing_topic", {"topics": [signature, None, topic(2)]}),
        ("bad_data", {"data": None, "transaction_hash": None}),
        ("bad_data", {"data": "0x01 "}),
        ("bad_hash", {"transaction_hash": None, "units": 10**20}),
        ("bad_hash", {"transaction_hash": "a" * 65}),
        ("amount_too_large", {"units": 10**20}),
        ("amount_too_large", {"units": 2**256 - 1}),
    ]
    unrelated_logs = [
        log(address=wallet(7)),
        log(address=None),
        log(topics=[]),
        log(topics=None),
    ]
    rows = [log(index=n, **overrides) for n, (_, overrides) in enumerate(cases)]
    decoded, rejected = logs.split_logs(logs_frame(spark, rows + unrelated_logs))
    assert values(rejected, "log_index", "reason") == [
        (n, reason) for n, (reason, _) in enumerate(cases) if reason
    ]
    assert values(decoded, "log_index", "adjusted_amount") == [
        (0, Decimal("99999999999999.999999")),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_hash_length_is_validated_after_lowercasing(spark):
    dotted_i = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    rows = [
        log(index=length, transaction_hash=dotted_i + "a" * length)
        for length in (62, 63)
    ]
    decoded, rejected = logs.split_logs(logs_frame(spark, rows))
    assert values(decoded, "log_index") == [62]
    assert values(rejected, "log_index", "reason") == [(63, "bad_hash")]


def test_binary_and_hex_logs_decode_identically(spark):
    hex_log = log(units=500_000_000_000)
    binary_log = {
        **hex_log,
        "transaction_hash": bytes.fromhex(hex_log["transaction_hash"][2:]),
        "topics": [bytes.fromhex(hex_topic[2:]) for hex_topic in hex_log["topics"]],
        "data": bytes.fromhex("746a528800"),
    }
    binary_logs = local_frame(
        spark, [binary_log, {**binary_log, "data": b""}], BINARY_LOGS
    )
    converted = logs.hex_encode_logs(binary_logs)
    expected = logs_frame(spark, [hex_log, log(units=0)])
    assert_same(logs.decode_transfers(converted), logs.decode_transfers(expected))


def test_custom_token_uses_its_own_contract_and_decimals(spark):
    custom_token = Token(contract=wallet(9), decimals=2)
    rows = [
        log(),
        log(address=wallet(9), units=150),
        log(address=wallet(9), units=10**16),
    ]
    decoded, rejected = logs.split_logs(logs_frame(spark, rows), custom_token)
    assert values(decoded, "adjusted_amount") == [Decimal("1.5")]
    assert values(rejected, "reason") == ["amount_too_large"]
    with pytest.raises(ValueError, match="decimals"):
        Token(decimals=18)


def test_dedup_keeps_first_valid_log_per_transaction(spark):
    rows = [
        log(index=0, data="zz"),
        log(index=1, sender=5, units=3),
        log(index=1, sender=4, units=10),
        log(index=1, sender=4, units=9),
        log(index=2, units=2_000_000, transaction_hash=tx_hash(1)[2:]),
        log(index=2, units=2_000_000),
        log(block=BLOCK + 1, index=7, units=1),
    ]
    deduplicated = transactions.dedup_transfers(
        logs.decode_transfers(logs_frame(spark, rows))
    )
    columns = (
        "log_index",
        "sender_address",
        "raw_amount",
        "dropped_events",
        "dropped_usd",
    )
    assert values(deduplicated, *columns) == [
        (1, wallet(4), 9, 1, 2),
        (7, wallet(1), 1, 0, 0),
    ]


def test_stored_transfers_are_matched_on_block_and_normalized_hash(spark):
    stored = transfers_frame(
        spark, [transfer(1, transaction_hash=tx_hash(0xAB)[2:].upper())]
    )
    batch = logs.decode_transfers(
        logs_frame(spark, [log(tx=0xAB), log(BLOCK + 1, tx=0xAB)])
    )
    assert values(transactions.new_transfers(batch, stored), "block_number") == [
        BLOCK + 1
    ]


def test_ids_follow_log_order_with_large_block_numbers_and_log_indexes(spark):
    positions = [(3, 2**31 - 1, 9), (4, 0, 2), (4, 0, 5), (4, 1, 1), (2**62, 0, 3)]
    batch = logs.decode_transfers(
        logs_frame(spark, [log(*pos) for pos in reversed(positions)])
    )
    conformed = transactions.conform_transfers(batch, first_id=11)
    assert conformed.size == 5
    assert values(conformed.frame, "transfer_id", "transaction_hash") == [
        (transfer_id, tx_hash(tx))
        for transfer_id, (_, _, tx) in enumerate(positions, 11)
    ]
