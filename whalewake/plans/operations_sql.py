"""DuckDB reference queries for :mod:`whalewake.plans.operations`."""

from whalewake.plans.decoding_sql import NEW_TRANSFERS
from whalewake.plans.ingest_sql import CHECKPOINT, REPAIR_TRANSFER_KEYS
from whalewake.plans.shared_sql import (
    BLOCK_ERA,
    IS_TRANSFER_LOG,
    NORMALIZED_HASH,
    decoding_ctes,
)

INGEST_CHECKPOINT = CHECKPOINT

NEXT_BLOCK_BATCH = f"""
with planned as (
    select unnest(range(checkpoint_block + 1, checkpoint_block + 6)) as block_number, *
    from ({INGEST_CHECKPOINT}), (select max(chain_tip) as chain_tip from block_fetches)
)
select
    block_number, checkpoint_block, chain_tip, chain_tip - checkpoint_block as blocks_behind,
    count(log_index) as landed_rows, count(*) filter ({IS_TRANSFER_LOG}) as transfer_rows
from planned left join raw_logs using (block_number)
where block_number <= chain_tip
group by all
"""

BLOCK_LEDGER = f"""
with fetched as (
    select
        block_number, count(*) as tries, count(error_text) as failures,
        last(error_text order by fetched_at, fetch_id) filter (error_text is not null) as last_error
    from (select distinct * from block_fetches)
    group by block_number
),
landed as (
    select block_number, count(distinct log_index) filter ({IS_TRANSFER_LOG}) as positions
    from raw_logs
    group by block_number
)
select
    block_number,
    case when tries = failures then 'failed' when positions > 0 then 'ok' else 'empty' end
        as status,
    coalesce(tries, 0) as attempts,
    coalesce(failures, 0) as failed_attempts,
    if(status = 'ok', positions, 0) as events,
    last_error
from fetched full join landed using (block_number)
"""

BLOCK_GAPS = """
with covered as (
    select block_number from transfers
    union select block_number from block_fetches where error_text is null
    union select 47025285
    union select max(chain_tip) + 1 from block_fetches
),
gaps as (
    select
        block_number + 1 as first_block,
        lead(block_number) over (order by block_number) - 1 as last_block
    from covered
    where block_number between 47025285 and (select max(chain_tip) + 1 from block_fetches)
)
select
    first_block, last_block, last_block - first_block + 1 as block_count,
    count(distinct block_number) as failed_blocks
from gaps left join block_fetches on block_number between first_block and last_block
where first_block <= last_block
group by all
"""

INGEST_LAG = """
select
    to_timestamp(epoch_us(fetched_at) // 120000000 * 120) as window_start,
    count(*) as attempts,
    count(error_text) as failed_attempts,
    count(distinct block_number) filter (error_text is null) as blocks_fetched,
    max(chain_tip - block_number) as max_lag_blocks,
    median(chain_tip - block_number) as median_lag_blocks
from (select distinct * from block_fetches)
group by all
"""

INGEST_REPORT = f"""
with {decoding_ctes()},
seen as (select block_number, count(*) as logs, count(reason) as faults from checked group by all),
added as (select block_number, count(*) as new_rows from ({NEW_TRANSFERS}) group by all)
select
    block_number,
    coalesce(logs, 0) as events,
    coalesce(faults, 0) as rejected,
    coalesce(logs - faults, 0) as attempted,
    coalesce(new_rows, 0) as inserted,
    (sum(coalesce(new_rows, 0)) over ())::bigint as run_inserted
from (select distinct block_number from raw_logs)
left join seen using (block_number)
left join added using (block_number)
"""

RECONCILE_STORE = f"""
with {decoding_ctes()},
kept as (from ({REPAIR_TRANSFER_KEYS}) semi join raw_logs using (block_number))
select
    block_number, transaction_hash,
    case
        when logged.raw_amount is null then 'no_log'
        when kept.raw_amount is null
            then if(logged.block_number <= (select max(block_number) from transfers),
                'missed', 'pending')
        when logged.sender_address = kept.sender_address
            and logged.receiver_address = kept.receiver_address
            and logged.raw_amount = kept.raw_amount then 'same'
        else 'differs'
    end as verdict,
    logged.raw_amount as log_raw_amount,
    kept.raw_amount as stored_raw_amount
from first_logs as logged full join kept using (block_number, transaction_hash)
"""

STORE_AUDIT = f"""
select
    {BLOCK_ERA} as block_era,
    count(*) as row_count,
    min(block_number) as first_block,
    max(block_number) as last_block,
    count(*) - count(distinct (block_number, {NORMALIZED_HASH})) as duplicate_rows,
    count(*) filter (transaction_hash not similar to '0x[0-9a-f]{{64}}') as odd_hashes,
    count(*) filter (
        sender_address not similar to '0x[0-9a-f]{{40}}'
        or receiver_address not similar to '0x[0-9a-f]{{40}}'
    ) as odd_addresses,
    count(*) filter (
        adjusted_amount != raw_amount * 0.000001 or amount_usd != adjusted_amount
    ) as amount_mismatches
from transfers
group by all
"""
