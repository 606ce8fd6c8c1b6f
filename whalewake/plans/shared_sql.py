"""DuckDB expressions and CTEs shared by the plans' SQL queries."""

ZERO_ADDRESS = "'0x' || repeat('0', 40)"
AS_OF_TIMESTAMP = "timestamptz '2026-06-19 00:19:11+00'"
INGEST_DATE = "make_timestamp(epoch_us(ingested_at))::date"
BLOCK_ERA = "block_number // 1000000"
ON_CHAIN_COLUMNS = "block_number, transaction_hash, sender_address, receiver_address, raw_amount, adjusted_amount"

# DuckDB lowercases U+0130 to one character, but the full Unicode case mapping produces two.
_LOWER_HASH = "lower(replace(transaction_hash, chr(304), 'i' || chr(775)))"
NORMALIZED_HASH = f"'0x' || regexp_replace({_LOWER_HASH}, '^0x', '')"

IS_TRANSFER_LOG = """(
    lower(address) = '0x833589fcd6edb6e08f4c7c32d4f71b54bda02913'
    and lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
)"""

CLASSIFICATION = """case
    when threat_alert then 'SUSPICIOUS_HIGH_VELOCITY_ANOMALY'
    when not threat_alert then 'STANDARD_RETAIL_USER'
end"""

STORED_KEYS = f"""
stored_keys as (select distinct block_number, {NORMALIZED_HASH} as transaction_hash from transfers)
"""

FAILED_BLOCKS = """
failed_blocks as (
    select block_number from block_fetches group by all having count(error_text) = count(*)
)
"""

REPLY_LOGS = """
good_replies as (
    select reply_id, block_number, json_extract(document, '$.result[*]') as entries
    from (select *, case when json_valid(body) then body end as document from node_replies)
    where json_type(document, '$.result') = 'ARRAY'
),
reply_logs as (
    select
        reply_id, block_number, (place - 1)::int as log_index,
        entry ->> 'address' as address,
        entry ->> 'transactionHash' as transaction_hash,
        from_json(entry -> 'topics', '["varchar"]') as topics,
        entry ->> 'data' as data
    from (
        select *, unnest(entries) as entry, generate_subscripts(entries, 1) as place
        from good_replies
    )
),
first_reply_logs as (
    from reply_logs where reply_id in (select min(reply_id) from good_replies group by block_number)
)
"""

METADATA = """
metadata as (
    select
        file_id,
        coalesce(json_type(document) = 'OBJECT', false) as readable,
        if(json_type(document, '$.model_version') = 'VARCHAR',
            document ->> 'model_version', 'unknown') as model_version,
        if(json_type(document, '$.trained_at') = 'VARCHAR',
            document ->> 'trained_at', 'unknown') as model_trained_at,
        if(json_type(document, '$.row_count') in ('BIGINT', 'UBIGINT'),
            try_cast(document ->> 'row_count' as bigint), 0) as model_wallets_trained_on
    from (select *, case when json_valid(body) then body end as document from metadata_files)
),
current_metadata as (
    select
        coalesce(arg_max(model_version, file_id), 'unknown') as model_version,
        coalesce(arg_max(model_trained_at, file_id), 'unknown') as model_trained_at,
        coalesce(arg_max(model_wallets_trained_on, file_id), 0) as model_wallets_trained_on
    from metadata
)
"""

CHECKED_REQUESTS = """
checked_requests as (
    select
        *,
        coalesce(regexp_full_match(wallet_address, '0x[0-9a-fA-F]{40}'), false) as is_valid,
        case when is_valid then lower(wallet_address) end as lookup_address
    from risk_requests
)
"""


def decoding_ctes(logs_table: str = "raw_logs") -> str:
    """Build the CTEs that decode, validate and deduplicate transfer logs.

    Defines ``decoded``, ``checked``, ``usable``, ``events`` and ``first_logs``, each filtering
    the previous one.
    """
    address_template = (
        "'0x' || lower(right(replace(replace(topics[{}], '0x', ''), '0X', ''), 40))"
    )
    tiebreak_columns = "sender_address, receiver_address, raw_amount"
    return f"""
decoded as (
    select
        *,
        {NORMALIZED_HASH} as normalized_hash,
        {address_template.format(2)} as sender_address,
        {address_template.format(3)} as receiver_address,
        coalesce(regexp_full_match(data, '(0[xX])?[0-9a-fA-F]*'), false) as is_hex,
        case when is_hex then '0' || ltrim(lower(data), '0x') end as digits,
        case when length(digits) <= 30 then list_reduce(
            [(strpos('0123456789abcdef', digit) - 1)::hugeint for digit in split(digits, '')],
            lambda total, digit: 16 * total + digit
        ) end as amount,
        try_cast(amount as decimal(30, 0)) as raw_amount,
        try_cast(raw_amount * 0.000001 as decimal(20, 6)) as adjusted_amount
    from {logs_table}
),
checked as (
    select
        *,
        case
            when topics[2] is null or topics[3] is null then 'missing_topic'
            when not is_hex then 'bad_data'
            when normalized_hash is null or length(normalized_hash) > 66 then 'bad_hash'
            when adjusted_amount is null then 'amount_too_large'
        end as reason
    from decoded
    where {IS_TRANSFER_LOG}
),
usable as (
    select
        block_number, log_index, normalized_hash as transaction_hash,
        sender_address, receiver_address, raw_amount, adjusted_amount
    from checked
    where reason is null
),
events as (
    from usable
    qualify row_number() over (
        partition by block_number, transaction_hash, log_index order by {tiebreak_columns}
    ) = 1
),
first_logs as (
    from events
    qualify row_number() over (partition by block_number, transaction_hash order by log_index) = 1
)
"""


def features(transfers_table: str = "transfers") -> str:
    """Build the sender feature CTEs: ``senders``, ``eligible`` and ``feature_values``."""
    return f"""
senders as (
    select
        sender_address as wallet_address,
        count(*) as tx_count,
        sum(adjusted_amount)::double as total_volume_usd,
        total_volume_usd / tx_count as avg_tx_size
    from {transfers_table}
    group by sender_address
),
eligible as (from senders where tx_count >= 2),
feature_values as (
    select
        unnest(['tx_count', 'total_volume_usd', 'avg_tx_size']) as feature,
        unnest([tx_count, total_volume_usd, avg_tx_size]) as value
    from eligible
)
"""


def scoring_ctes(cte_name: str, points_query: str) -> str:
    """Build CTEs that score each distinct ``model_id`` and unscaled ``point`` in ``points_query``.

    The final CTE is named ``cte_name``. The enclosing statement must begin with ``with recursive``.
    """

    def average_path_length(size: str) -> str:
        estimate = f"2 * (ln(greatest({size} - 1, 1)) + 0.5772156649) - 2 * ({size} - 1) / {size}"
        return f"if({size} <= 2, {size} - 1, {estimate})"

    return f"""
{cte_name}_nodes as materialized (
    select model_id, tree_id, unnest(nodes, recursive := true) from model_trees
),
{cte_name}_points as materialized (
    select
        row_number() over () as point_id, model_id, point, sample_size, threshold,
        [(point[f] - centers[f]) / scales[f] for f in [1, 2, 3]] as scaled
    from (select distinct model_id, point from ({points_query})) join risk_models using (model_id)
),
{cte_name}_walks as (
    select point_id, scaled, tree_id, 1 as node_id, 0 as depth
    from {cte_name}_points join model_trees using (model_id)
    union all
    select
        point_id, scaled, tree_id,
        2 * node_id + (scaled[feature + 1] > split_value)::int, depth + 1
    from {cte_name}_walks join {cte_name}_nodes using (tree_id, node_id)
    where feature is not null
),
{cte_name}_paths as (
    select point_id, avg((depth + {average_path_length("n_samples")})::decimal(18, 14)) as mean_length
    from {cte_name}_walks join {cte_name}_nodes using (tree_id, node_id)
    where feature is null
    group by point_id
),
{cte_name} as materialized (
    select
        model_id, point, threshold,
        -pow(2, -mean_length / {average_path_length("sample_size")}) as risk_score,
        risk_score < threshold as threat_alert
    from {cte_name}_points join {cte_name}_paths using (point_id)
)
"""


SCORED_SENDERS = f"""
{features()},
sender_points as (
    select
        *,
        (select max(model_id) from risk_models) as model_id,
        [tx_count, total_volume_usd, avg_tx_size] as point
    from senders
),
{scoring_ctes("sender_scores", "from sender_points")},
scored as materialized (
    select *, {CLASSIFICATION} as ai_classification
    from sender_points join sender_scores using (model_id, point)
)
"""
