"""DuckDB reference queries for the non-approximate plans in :mod:`whalewake.plans.dashboard`."""

from whalewake.plans.shared_sql import (
    AS_OF_TIMESTAMP,
    INGEST_DATE,
    METADATA,
    decoding_ctes,
    features,
)

ALERT_COLUMNS = """
block_number, transaction_hash, sender_address, receiver_address,
adjusted_amount::double as amount_usd
"""

WHALE_TRANSFERS = f"""
select {ALERT_COLUMNS}, ingested_at from transfers where adjusted_amount >= 50000
"""

WHALE_ALERTS = f"""
select
    (row_number() over (order by block_number desc, transfer_id desc))::int as position,
    {ALERT_COLUMNS}, ingested_at
from transfers
where adjusted_amount >= 50000
qualify position <= 25
"""

LOGS_TO_WHALE_ALERTS = f"""
with {decoding_ctes()}
select (row_number() over newest_first)::int as position, {ALERT_COLUMNS}
from first_logs
where adjusted_amount >= 50000
window newest_first as (order by block_number desc, log_index desc, transaction_hash desc)
qualify position <= 25
"""

TOTAL_RECORDS = "select count(*) as total_records from transfers"

ELIGIBLE_WALLETS = (
    f"with {features()} select count(*) as eligible_wallets from eligible"
)

SERVICE_STATS = f"""
with {METADATA}
select
    ({TOTAL_RECORDS}) as total_records, ({ELIGIBLE_WALLETS}) as eligible_wallets,
    *, {AS_OF_TIMESTAMP} as reported_at
from current_metadata
"""

DAILY_TRANSFER_METRICS = f"""
select
    {INGEST_DATE} as ingest_date,
    count(*) as transfer_count,
    sum(adjusted_amount) as volume_usd,
    max(adjusted_amount) as max_amount_usd,
    count(*) filter (adjusted_amount >= 50000) as whale_count,
    sum(if(adjusted_amount >= 50000, adjusted_amount, 0)) as whale_volume_usd,
    count(distinct sender_address) as senders,
    count(distinct receiver_address) as receivers
from transfers
group by all
"""

LARGEST_TRANSFERS = f"""
select
    {INGEST_DATE} as ingest_date, (row_number() over largest_first)::int as position,
    transfer_id, block_number, transaction_hash, sender_address, receiver_address, adjusted_amount
from transfers
window largest_first as (
    partition by {INGEST_DATE} order by adjusted_amount desc, block_number desc, transfer_id desc
)
qualify position <= 25
"""

ELIGIBLE_WALLET_GROWTH = f"""
with recursive numbered as (
    select
        {INGEST_DATE} as ingest_date,
        row_number() over (partition by sender_address order by ingested_at) as nth
    from transfers
),
calendar as (
    select
        ingest_date,
        row_number() over by_date as day_number,
        (sum(count(*)) over by_date)::bigint as total_records,
        (sum(count(*) filter (nth = 2)) over by_date)::bigint as eligible_wallets,
        count(*) filter (nth = 2) as newly_eligible
    from numbered
    group by ingest_date
    window by_date as (order by ingest_date)
),
decisions as (
    select 0::bigint as day_number, false as retrain, 0::bigint as trained_wallets
    union all
    select
        calendar.day_number,
        eligible_wallets >= 50 and 5 * eligible_wallets > 6 * trained_wallets as due,
        if(due, eligible_wallets, trained_wallets)
    from decisions join calendar on calendar.day_number = decisions.day_number + 1
)
select * exclude (day_number) from calendar join decisions using (day_number)
"""
