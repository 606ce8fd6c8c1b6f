"""DuckDB reference queries for :mod:`whalewake.plans.network`."""

from whalewake.plans.shared_sql import SCORED_SENDERS, ZERO_ADDRESS

PAYMENT_GRAPH = f"""
wallets as (
    select distinct unnest([sender_address, receiver_address]) as wallet_address from transfers
),
movements as (
    select sender_address as payer, receiver_address as payee, block_number, adjusted_amount
    from transfers
    where adjusted_amount > 0 and payer != payee
),
payments as (from movements where {ZERO_ADDRESS} not in (payer, payee))
"""

WALLET_CLUSTERS = f"""
with recursive {PAYMENT_GRAPH},
links as (select payer, payee from payments union select payee, payer from payments),
labelled(wallet_address, cluster_id) using key (wallet_address) as (
    select wallet_address, wallet_address from wallets where wallet_address != {ZERO_ADDRESS}
    union all
    select payee, min(labelled.cluster_id)
    from labelled
    join links on payer = labelled.wallet_address
    join recurring.labelled as known on known.wallet_address = payee
    where labelled.cluster_id < known.cluster_id
    group by payee
)
select *, count(*) over (partition by cluster_id) as cluster_size from labelled
"""

HOPS_FROM_FLAGGED = f"""
with recursive {SCORED_SENDERS}, {PAYMENT_GRAPH},
reached(wallet_address, hops, nearest_flagged) using key (wallet_address) as (
    select wallet_address, 0, wallet_address
    from scored
    where threat_alert and wallet_address != {ZERO_ADDRESS}
    union all
    select payee, min(hops) + 1, min(nearest_flagged)
    from reached join payments on payer = wallet_address
    where payee not in (select wallet_address from recurring.reached)
    group by payee
)
from reached
"""

WHALE_FUND_TRACE = f"""
with recursive {PAYMENT_GRAPH},
arrivals as (
    select payee as wallet_address, block_number as earliest_block, true as direct
    from payments
    where adjusted_amount >= 50000
    union
    select payee, block_number, false
    from arrivals join payments on payer = wallet_address and block_number > earliest_block
)
select distinct on (wallet_address) * from arrivals order by earliest_block, direct desc
"""

WALLET_FLOW_RANK = f"""
with recursive {PAYMENT_GRAPH},
weights as materialized (
    select payer, payee, usd::double / (sum(usd) over (partition by payer))::double as weight
    from (select payer, payee, sum(adjusted_amount) as usd from movements group by all)
),
ranks as (
    select 0 as iteration, wallet_address, 1 / count(*) over () as flow_rank from wallets
    union all
    select
        iteration + 1,
        wallet_address,
        0.85 * coalesce(inflow, 0)
            + (0.15 + 0.85 * sum(if(payer is null, flow_rank, 0)) over ()) / count(*) over ()
    from ranks
    left join (select distinct payer from weights) on payer = wallet_address
    left join (
        select payee, sum(flow_rank * weight) as inflow
        from ranks join weights on payer = wallet_address
        group by payee
    ) on payee = wallet_address
    where iteration < 20
)
select wallet_address, flow_rank from ranks where iteration = 20
"""
