"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`whalewake.plans.risk`."""

from whalewake.plans.shared_sql import (
    BLOCK_ERA,
    CHECKED_REQUESTS,
    CLASSIFICATION,
    AS_OF_TIMESTAMP,
    SCORED_SENDERS,
    scoring_ctes,
)

ANOMALY_SCORES = f"""
with recursive {SCORED_SENDERS}
select
    wallet_address, tx_count, total_volume_usd, avg_tx_size,
    risk_score, threat_alert, ai_classification
from scored
"""

WALLET_RISK = f"""
with recursive {SCORED_SENDERS}, {CHECKED_REQUESTS}
select
    request_id, checked_requests.wallet_address,
    case
        when not exists (from risk_models) then 'model_offline'
        when not is_valid then 'invalid_address'
        when tx_count is null then 'not_found'
        else 'ok'
    end as status,
    tx_count as transaction_count, total_volume_usd, avg_tx_size as average_transaction_size,
    ai_classification, risk_score, threat_alert, {AS_OF_TIMESTAMP} as evaluated_at
from checked_requests left join scored on lookup_address = scored.wallet_address
"""

POINT_IN_TIME_RISK = f"""
with recursive {CHECKED_REQUESTS},
activity as (
    select
        request_id, is_valid, requested_at,
        count(transfer_id) as sent, sum(adjusted_amount)::double as usd
    from checked_requests
    left join transfers on sender_address = lookup_address and ingested_at <= requested_at
    group by all
),
back_then as (
    select
        *,
        case
            when model_id is null then 'model_offline'
            when not is_valid then 'invalid_address'
            when sent = 0 then 'not_found'
            else 'ok'
        end as status,
        case when status = 'ok' then [sent, usd, usd / sent] end as point
    from (
        select *, (select max(model_id) from risk_models where saved_at <= requested_at) as model_id
        from activity
    )
),
{scoring_ctes("scores", "from back_then where status = 'ok'")}
select
    request_id, model_id, status,
    point[1]::bigint as transaction_count, point[2] as total_volume_usd, risk_score, threat_alert
from back_then left join scores using (model_id, point)
"""

ANOMALY_THRESHOLD = f"""
with recursive {SCORED_SENDERS},
volumes as (
    select sender_address as wallet_address, sum(adjusted_amount) as usd from transfers group by all
),
rated as (
    select risk_score, usd, unnest([1, 2, 5, 10]) as contamination_pct, unnest(cuts) as threshold
    from (
        select risk_score, usd, quantile_cont(risk_score, [0.01, 0.02, 0.05, 0.1]) over () as cuts
        from scored join volumes using (wallet_address)
        where tx_count >= 2
    )
)
select
    contamination_pct, threshold,
    count(*) as wallet_count,
    count(*) filter (risk_score < threshold) as flagged_wallets,
    sum(if(risk_score < threshold, usd, 0)) as flagged_volume_usd
from rated
group by all
"""

CLASSIFY_WALLETS = f"""
with recursive {SCORED_SENDERS}
select *, risk_score < threshold as threat_alert, {CLASSIFICATION} as ai_classification
from (
    select wallet_address, risk_score, quantile_cont(risk_score, 0.05) over () as threshold
    from scored
    where tx_count >= 2
)
"""

MODEL_COMPARISON = f"""
with recursive {SCORED_SENDERS},
rescored as (
    select
        (select model_id from risk_models order by model_id desc limit 1 offset 1) as model_id,
        point
    from scored
),
{scoring_ctes("previous", "from rescored")}
select
    wallet_address, previous.risk_score as previous_score, scored.risk_score as current_score,
    case
        when scored.threat_alert and previous.threat_alert then 'kept'
        when scored.threat_alert then 'raised'
        when previous.threat_alert then 'cleared'
        else 'none'
    end as alert_change
from scored join previous using (point)
"""

FEATURE_DRIFT = f"""
with wallets as (
    select {BLOCK_ERA} as block_era, count(*) as sent, sum(adjusted_amount)::double as usd
    from transfers
    group by block_era, sender_address
    having sent >= 2
),
eras as (
    select
        block_era, f, count(*) as wallet_count, median(value) as era_median,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) as era_iqr
    from (select *, unnest([1, 2, 3]) as f, unnest([sent, usd, usd / sent]) as value from wallets)
    group by all
)
select
    block_era, ['tx_count', 'total_volume_usd', 'avg_tx_size'][f] as feature,
    wallet_count, era_median, era_iqr,
    (era_median - centers[f]) / scales[f] as median_shift, era_iqr / scales[f] as spread_ratio
from eras left join (from risk_models order by model_id desc limit 1) on true
"""

EXPLAIN_THREAT_ALERTS = f"""
with recursive {SCORED_SENDERS},
variants as (
    select
        wallet_address, model_id, risk_score as actual_score,
        ['tx_count', 'total_volume_usd', 'avg_tx_size'][f] as feature, actual[f] as feature_value,
        [if(i = f, centers[i], actual[i]) for i in [1, 2, 3]] as point
    from (select * rename (point as actual), unnest([1, 2, 3]) as f from scored where threat_alert)
    join risk_models using (model_id)
),
{scoring_ctes("typical", "from variants")}
select
    wallet_address, feature, feature_value, actual_score as risk_score,
    typical.risk_score as score_if_typical, not threat_alert as clears_alert
from variants join typical using (model_id, point)
"""

WHALE_SENDER_RISK = f"""
with recursive {SCORED_SENDERS}
select
    transfer_id, block_number, transaction_hash, sender_address, receiver_address,
    adjusted_amount::double as amount_usd,
    sender.risk_score as sender_score, sender.threat_alert as sender_alert,
    receiver.risk_score as receiver_score, receiver.threat_alert as receiver_alert
from transfers
left join scored as sender on sender.wallet_address = sender_address
left join scored as receiver on receiver.wallet_address = receiver_address
where adjusted_amount >= 50000
"""

FLAGGED_EXPOSURE = f"""
with recursive {SCORED_SENDERS}
select
    receiver_address as wallet_address,
    sum(adjusted_amount) as received_usd,
    sum(if(threat_alert, adjusted_amount, 0)) as flagged_usd,
    count(distinct sender_address) filter (threat_alert) as flagged_senders,
    flagged_usd::double / nullif(received_usd, 0)::double as flagged_share
from transfers left join scored on scored.wallet_address = sender_address
where sender_address != receiver_address
group by receiver_address
"""
