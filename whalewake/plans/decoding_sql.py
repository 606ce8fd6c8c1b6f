"""DuckDB reference queries for :mod:`whalewake.plans.decoding`."""

from whalewake.plans.shared_sql import (
    BLOCK_ERA,
    AS_OF_TIMESTAMP,
    IS_TRANSFER_LOG,
    NORMALIZED_HASH,
    ON_CHAIN_COLUMNS,
    REPLY_LOGS,
    STORED_KEYS,
    decoding_ctes,
)

SCAN_LOGS = "from raw_logs where block_number between 49999991 and 51999994"

PARSE_NODE_REPLIES = f"with {REPLY_LOGS} from reply_logs"

FILTER_TRANSFER_LOGS = f"from raw_logs where {IS_TRANSFER_LOG}"

NORMALIZE_TX_HASHES = f"""
select block_number, log_index, {NORMALIZED_HASH} as transaction_hash from raw_logs
union all
select block_number, log_index, '0x' || lower(hex(transaction_hash)) from binary_logs
"""

DECODE_ADDRESSES = f"""
with {decoding_ctes()}
select
    block_number, log_index, normalized_hash as transaction_hash, sender_address, receiver_address
from decoded
"""

# Convert hex to decimal with Horner's rule, storing the value as three limbs of 30 decimal digits.
DECODE_AMOUNTS = f"""
with {decoding_ctes()},
words as (
    select
        *,
        ('1' || repeat('0', 30))::hugeint as base,
        case when length(digits) <= 65 then list_reduce(
            [[0, 0, (strpos('0123456789abcdef', d) - 1)::hugeint] for d in split(digits, '')],
            lambda total, digit: [
                16 * total[1] + (16 * total[2] + (16 * total[3] + digit[3]) // base) // base,
                (16 * total[2] + (16 * total[3] + digit[3]) // base) % base,
                (16 * total[3] + digit[3]) % base
            ]
        ) end as word
    from decoded
)
select
    block_number, log_index, is_hex,
    regexp_replace(
        word[1] || lpad(word[2]::varchar, 30, '0') || lpad(word[3]::varchar, 30, '0'),
        '^0*([0-9])', '\\1'
    ) as amount_digits,
    raw_amount, adjusted_amount
from words
"""

SCALE_AMOUNTS = f"""
with {decoding_ctes()} select block_number, log_index, raw_amount, adjusted_amount from checked
"""

DECODE_TRANSFERS = f"with {decoding_ctes()} from usable"

REJECTED_LOGS = f"""
with {decoding_ctes()}
select block_number, log_index, address, transaction_hash, topics, data, reason
from checked
where reason is not null
"""

DEDUP_TRANSFERS = f"""
with {decoding_ctes()},
totals as (
    select block_number, transaction_hash, count(*) as event_count, sum(adjusted_amount) as usd
    from events
    group by all
)
select
    {ON_CHAIN_COLUMNS}, log_index,
    event_count - 1 as dropped_events, usd - adjusted_amount as dropped_usd
from first_logs join totals using (block_number, transaction_hash)
"""

NEW_TRANSFERS = f"""
with {decoding_ctes()}, {STORED_KEYS}
select
    block_number, transaction_hash, log_index,
    sender_address, receiver_address, raw_amount, adjusted_amount
from first_logs anti join stored_keys using (block_number, transaction_hash)
"""

CONFORM_TRANSFERS = f"""
with {decoding_ctes()}
select
    row_number() over (order by block_number, log_index, transaction_hash) as transfer_id,
    {ON_CHAIN_COLUMNS},
    adjusted_amount as amount_usd, {AS_OF_TIMESTAMP} as ingested_at, {BLOCK_ERA} as block_era
from first_logs
"""
