"""DuckDB reference queries for :mod:`whalewake.plans.ingest`."""

from whalewake.plans.decoding_sql import NEW_TRANSFERS
from whalewake.plans.shared_sql import (
    BLOCK_ERA,
    AS_OF_TIMESTAMP,
    FAILED_BLOCKS,
    NORMALIZED_HASH,
    ON_CHAIN_COLUMNS,
    REPLY_LOGS,
    decoding_ctes,
)

CHECKPOINT = """
select coalesce(nullif(max(block_number), 0), 47025285) as checkpoint_block from transfers
"""

WRITE_TRANSFERS = f"select *, {BLOCK_ERA} as block_era from transfers"

SCAN_TRANSFERS = f"{WRITE_TRANSFERS} where block_number between 47500000 and 48999999"

APPEND_TRANSFERS = f"""
select
    (select greatest(max(transfer_id), 0) from transfers)
        + row_number() over (order by block_number, log_index, transaction_hash) as transfer_id,
    {ON_CHAIN_COLUMNS},
    adjusted_amount as amount_usd, {AS_OF_TIMESTAMP} as ingested_at, {BLOCK_ERA} as block_era
from ({NEW_TRANSFERS})
"""

INCREMENTAL_INGEST = f"""
with {decoding_ctes()}, {FAILED_BLOCKS}
select {ON_CHAIN_COLUMNS}, {BLOCK_ERA} as block_era from transfers
union all
select {ON_CHAIN_COLUMNS}, {BLOCK_ERA}
from first_logs anti join failed_blocks using (block_number)
where block_number > (select coalesce(nullif(max(block_number), 0), 47025285) from transfers)
    and block_number <= (select max(chain_tip) from block_fetches)
"""

LIVE_NODE_INGEST = f"""
with {REPLY_LOGS}, {decoding_ctes("first_reply_logs")}
select {ON_CHAIN_COLUMNS}, {BLOCK_ERA} as block_era from transfers
union all
select {ON_CHAIN_COLUMNS}, {BLOCK_ERA}
from first_logs
where block_number between ({CHECKPOINT}) + 1 and (select max(chain_tip) from tip_polls)
"""

BACKFILL_INGEST = f"""
with {FAILED_BLOCKS}
select {ON_CHAIN_COLUMNS}, false as is_new from transfers
union all
select {ON_CHAIN_COLUMNS}, true from ({NEW_TRANSFERS}) anti join failed_blocks using (block_number)
"""

NODE_REPLY_INGEST = f"""
with {REPLY_LOGS}, {decoding_ctes("first_reply_logs")}
select {ON_CHAIN_COLUMNS}, {BLOCK_ERA} as block_era from first_logs
"""

MIXED_FORM_INGEST = f"""
with pooled as (
    select *, 'text' as form from raw_logs
    union all
    select
        block_number, log_index, address, '0x' || hex(transaction_hash),
        ['0x' || hex(topic) for topic in topics], '0x' || hex(data), 'bytes'
    from binary_logs
),
{decoding_ctes("pooled")},
forms as (
    select
        block_number, normalized_hash as transaction_hash,
        if(count(distinct form) = 2, 'both', any_value(form)) as seen_in
    from checked
    where reason is null
    group by block_number, normalized_hash
)
select {ON_CHAIN_COLUMNS}, seen_in from first_logs join forms using (block_number, transaction_hash)
"""

INGEST_ALL_EVENTS = f"""
with {decoding_ctes()} select {ON_CHAIN_COLUMNS}, log_index, {BLOCK_ERA} as block_era from events
"""

REPLAY_FAILED_BLOCKS = f"""
with skipped as (
    select
        block_number,
        count(distinct fetch_id) as attempts,
        min(fetched_at) filter (error_text is null) as recovered_at
    from block_fetches
    group by block_number
    having first(error_text is not null order by fetched_at, fetch_id)
)
select
    skipped.block_number,
    if(recovered_at is null, 'failed', 'recovered') as status,
    attempts, recovered_at,
    count(added.block_number) as transfers_added,
    coalesce(sum(adjusted_amount), 0) as volume_usd
from skipped
left join ({NEW_TRANSFERS}) as added
    on added.block_number = skipped.block_number and recovered_at is not null
group by all
"""

REPAIR_TRANSFER_KEYS = f"""
select *, count(*) over spellings as copies
from (select * replace ({NORMALIZED_HASH} as transaction_hash) from transfers)
window spellings as (partition by block_number, transaction_hash)
qualify transfer_id = min(transfer_id) over spellings
"""
