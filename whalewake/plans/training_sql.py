"""DuckDB SQL equivalents of the non-randomized plans in :mod:`whalewake.plans.training`."""

from whalewake.plans.dashboard_sql import ELIGIBLE_WALLETS, SERVICE_STATS
from whalewake.plans.shared_sql import METADATA, features
from whalewake.plans.wallets_sql import FEATURE_SUMMARY

TRAINING_READINESS = f"""
select *, greatest(50 - eligible_wallets, 0) as missing_wallets, eligible_wallets >= 50 as ready
from ({ELIGIBLE_WALLETS})
"""

RETRAIN_SIGNAL = f"""
select
    eligible_wallets,
    model_wallets_trained_on as trained_wallets,
    eligible_wallets >= 50 as ready,
    (eligible_wallets - trained_wallets) / nullif(trained_wallets, 0) as gap,
    trained_wallets = 0 or 5 * eligible_wallets > 6 * trained_wallets as retrain
from ({SERVICE_STATS})
"""

ROBUST_SCALER_FIT = f"""
select feature, q50 as center, if(q75 = q25, 1, q75 - q25) as scale
from ({FEATURE_SUMMARY})
where wallet_count > 0
"""

ROBUST_SCALE = f"""
with {features()}, fitted as ({ROBUST_SCALER_FIT})
select
    wallet_address,
    tx_count >= 2 as in_training,
    (tx_count - counts.center) / counts.scale as scaled_tx_count,
    (total_volume_usd - volumes.center) / volumes.scale as scaled_total_volume_usd,
    (avg_tx_size - sizes.center) / sizes.scale as scaled_avg_tx_size
from senders
join fitted as counts on counts.feature = 'tx_count'
join fitted as volumes on volumes.feature = 'total_volume_usd'
join fitted as sizes on sizes.feature = 'avg_tx_size'
"""

MODEL_STORE = """
select
    model_id, tree_id, node_id, feature, split_value, n_samples,
    centers[feature + 1] as center, scales[feature + 1] as scale, sample_size, threshold
from (select model_id, tree_id, unnest(nodes, recursive := true) from model_trees)
join (from risk_models order by model_id desc limit 1) using (model_id)
"""

READ_MODEL_METADATA = f"with {METADATA} from metadata"
