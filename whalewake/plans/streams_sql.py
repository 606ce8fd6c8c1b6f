"""DuckDB SQL equivalents of the final results of :mod:`whalewake.plans.streams`."""

from whalewake.plans.dashboard_sql import ALERT_COLUMNS, TOTAL_RECORDS
from whalewake.plans.risk_sql import ANOMALY_SCORES, WALLET_RISK
from whalewake.plans.shared_sql import (
    BLOCK_ERA,
    CHECKED_REQUESTS,
    CLASSIFICATION,
    ON_CHAIN_COLUMNS,
    decoding_ctes,
    scoring_ctes,
)
from whalewake.plans.training_sql import RETRAIN_SIGNAL

STREAM_INGEST = f"""
with {decoding_ctes()} select {ON_CHAIN_COLUMNS}, {BLOCK_ERA} as block_era from first_logs
"""

STREAM_WHALE_FEED = f"""
with {decoding_ctes()} select {ALERT_COLUMNS} from first_logs where adjusted_amount >= 50000
"""

STREAM_WALLET_FEATURES = """
select
    sender_address as wallet_address,
    count(*) as tx_count,
    sum(adjusted_amount)::double as total_volume_usd,
    total_volume_usd / tx_count as avg_tx_size,
    max(block_number) as last_block,
    tx_count >= 2 as eligible
from transfers
group by sender_address
"""

STREAM_WALLET_RISK = f"select * exclude (evaluated_at) from ({WALLET_RISK})"

STREAM_THREAT_WATCHLIST = f"""
select * exclude (threat_alert, ai_classification) from ({ANOMALY_SCORES}) where threat_alert
"""

STREAM_SERVICE_STATS = f"""
select
    ({TOTAL_RECORDS}) as total_records,
    eligible_wallets,
    (select max(block_number) from transfers) as highest_block,
    trained_wallets, retrain
from ({RETRAIN_SIGNAL})
"""

STREAM_VOLUME_WINDOWS = """
select
    to_timestamp(900 * (quarter_hour - back)) as window_start,
    to_timestamp(900 * (quarter_hour - back + 4)) as window_end,
    count(*) as transfer_count,
    sum(adjusted_amount) as volume_usd,
    count(*) filter (adjusted_amount >= 50000) as whale_count,
    sum(if(adjusted_amount >= 50000, adjusted_amount, 0)) as whale_volume_usd
from (
    select *, epoch_us(ingested_at) // 900000000 as quarter_hour, unnest(range(4)) as back
    from transfers
)
group by all
"""

STREAM_BLOCK_LEDGER = """
select
    block_number,
    if(count(error_text) < count(*), 'fetched', 'failed') as status,
    count(*) as attempts,
    count(error_text) as failed_attempts,
    min(fetched_at) filter (error_text is null) as first_success_at,
    max(fetched_at) as last_attempt_at
from (select distinct * from block_fetches)
group by block_number
"""

LIVE_RISK_SERVICE = f"""
with recursive {CHECKED_REQUESTS},
seen as (
    select
        request_id, wallet_address, is_valid, (select max(model_id) from risk_models) as model_id,
        nullif(count(transfer_id), 0) as sent, sum(adjusted_amount)::double as usd
    from checked_requests
    left join (from transfers where exists (from risk_models))
        on sender_address = lookup_address and ingested_at <= requested_at
    group by request_id, wallet_address, is_valid
),
back_then as (select *, if(sent > 0, [sent, usd, usd / sent], null) as point from seen),
{scoring_ctes("scores", "from back_then where sent > 0")}
select
    request_id, wallet_address,
    case
        when model_id is null then 'model_offline'
        when not is_valid then 'invalid_address'
        when sent is null then 'not_found'
        else 'ok'
    end as status,
    sent as transaction_count, usd as total_volume_usd, usd / sent as average_transaction_size,
    {CLASSIFICATION} as ai_classification, risk_score, threat_alert
from back_then left join scores using (model_id, point)
"""
