"""DuckDB SQL equivalents of the plans in :mod:`whalewake.plans.wallets`."""

from whalewake.plans.decoding_sql import NEW_TRANSFERS
from whalewake.plans.shared_sql import CHECKED_REQUESTS, features

TRANSFER_DIRECTIONS = """
sides as (
    select *, 'out' as direction, sender_address as wallet_address, receiver_address as counterparty
    from transfers
    union all
    select *, 'in', receiver_address, sender_address from transfers
)
"""

VALIDATE_ADDRESSES = f"""
with {CHECKED_REQUESTS} select * exclude (requested_at) from checked_requests
"""

WALLET_LOOKUP = f"""
with {CHECKED_REQUESTS}, {features()}
select
    request_id, checked_requests.wallet_address,
    coalesce(tx_count, 0) as transaction_count,
    coalesce(total_volume_usd, 0) as total_volume_usd,
    coalesce(avg_tx_size, 0) as average_transaction_size
from checked_requests left join senders on lookup_address = senders.wallet_address
where is_valid
"""

WALLET_FEATURES = f"with {features()} from eligible"

FEATURE_MATRIX = (
    f"with {features()} select * replace (tx_count::double as tx_count) from senders"
)

WALLETS_BY_ACTIVITY = f"""
with {features()}
select row_number() over (order by tx_count desc, wallet_address) as position, * from eligible
"""

FEATURE_SUMMARY = f"""
with {features()}
select
    feature,
    count(value) as wallet_count,
    avg(value) as mean_value,
    stddev_samp(value) as std_value,
    min(value) as min_value,
    quantile_cont(value, 0.25) as q25,
    quantile_cont(value, 0.5) as q50,
    quantile_cont(value, 0.75) as q75,
    max(value) as max_value
from (select unnest(['tx_count', 'total_volume_usd', 'avg_tx_size']) as feature)
left join feature_values using (feature)
group by feature
"""

UPSERT_WALLET_FEATURES = f"""
with pooled as (
    select sender_address, adjusted_amount, false as is_new from transfers
    union all
    select sender_address, adjusted_amount, true from ({NEW_TRANSFERS})
),
{features("pooled")},
added as (
    select sender_address as wallet_address, count(*) filter (is_new) as added_transfers
    from pooled
    group by all
)
select
    senders.*, tx_count >= 2 as eligible, added_transfers,
    case added_transfers when 0 then 'unchanged' when tx_count then 'inserted' else 'updated' end
        as merge_action
from senders join added using (wallet_address)
"""

WALLET_FLOWS = f"""
with {TRANSFER_DIRECTIONS}
select
    wallet_address,
    count(*) filter (direction = 'out') as sent_count,
    sum(if(direction = 'out', adjusted_amount, 0)) as sent_usd,
    count(*) filter (direction = 'in') as received_count,
    sum(if(direction = 'in', adjusted_amount, 0)) as received_usd,
    received_usd - sent_usd as net_usd,
    count(distinct counterparty) filter (counterparty != wallet_address) as counterparties,
    min(block_number) as first_block,
    max(block_number) as last_block
from sides
group by wallet_address
"""

WALLET_STATEMENT = f"""
with {TRANSFER_DIRECTIONS}
select
    transfer_id, direction, wallet_address, counterparty, block_number,
    if(direction = 'in', adjusted_amount, -adjusted_amount) as change_usd,
    sum(change_usd) over (
        partition by wallet_address order by block_number, transfer_id, direction desc
    ) as running_net_usd
from sides
"""

TOP_COUNTERPARTIES = """
select
    sender_address,
    (row_number() over (sender order by volume_usd desc, receiver_address))::int as position,
    receiver_address, transfer_count, volume_usd,
    volume_usd::double / nullif(sum(volume_usd) over sender, 0)::double as volume_share
from (
    select
        sender_address, receiver_address,
        count(*) as transfer_count, sum(adjusted_amount) as volume_usd
    from transfers
    group by all
)
window sender as (partition by sender_address)
qualify position <= 3
"""

WALLET_VELOCITY = """
select distinct on (wallet_address) *
from (
    select
        sender_address as wallet_address,
        count(*) over (partition by sender_address) as tx_count,
        count(*) over stretch as peak_count,
        block_number as peak_end_block,
        sum(adjusted_amount) over stretch as peak_volume_usd
    from transfers
    window stretch as (
        partition by sender_address order by block_number
        range between 1799 preceding and current row
    )
)
where tx_count >= 2
order by peak_count desc, peak_end_block
"""
