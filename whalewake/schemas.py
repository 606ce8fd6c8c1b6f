"""Explicit schemas for all data that is read from or written to storage."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
RAW_AMOUNT = DecimalType(30, 0)
USD = DecimalType(20, 6)
USD_TOTAL = DecimalType(38, 6)


def struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema by appending the given fields, in order, to those of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or []), *new_fields])


RAW_LOGS = struct(
    block_number=LONG,
    log_index=INT,
    address=STRING,
    transaction_hash=STRING,
    topics=ArrayType(STRING),
    data=STRING,
)

BINARY_LOGS = struct(
    block_number=LONG,
    log_index=INT,
    address=STRING,
    transaction_hash=BINARY,
    topics=ArrayType(BINARY),
    data=BINARY,
)

REJECTED_LOGS = struct(RAW_LOGS, reason=STRING)

BLOCK_FETCHES = struct(
    fetch_id=LONG,
    block_number=LONG,
    chain_tip=LONG,
    fetched_at=TIMESTAMP,
    error_text=STRING,
)

NODE_REPLIES = struct(reply_id=LONG, block_number=LONG, body=STRING)

TIP_POLLS = struct(poll_id=LONG, polled_at=TIMESTAMP, chain_tip=LONG)

REJECTED_REPLIES = struct(NODE_REPLIES, reason=STRING)

TRANSFERS = struct(
    transfer_id=LONG,
    block_number=LONG,
    transaction_hash=STRING,
    sender_address=STRING,
    receiver_address=STRING,
    raw_amount=RAW_AMOUNT,
    adjusted_amount=USD,
    amount_usd=USD,
    ingested_at=TIMESTAMP,
)

BLOCK_LEDGER = struct(
    block_number=LONG,
    status=STRING,
    attempts=LONG,
    failed_attempts=LONG,
    events=LONG,
    last_error=STRING,
)

RISK_REQUESTS = struct(request_id=LONG, wallet_address=STRING, requested_at=TIMESTAMP)

RISK_MODELS = struct(
    model_id=LONG,
    saved_at=TIMESTAMP,
    centers=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    sample_size=INT,
    threshold=DOUBLE,
)

_NODES = ArrayType(struct(node_id=INT, feature=INT, split_value=DOUBLE, n_samples=INT))

FOREST = struct(tree_id=LONG, nodes=_NODES)

MODEL_TREES = struct(tree_id=LONG, model_id=LONG, nodes=_NODES)

METADATA_FILES = struct(file_id=LONG, body=STRING)

TRAINING_RECORD = struct(
    model_version=STRING,
    trained_at=STRING,
    row_count=LONG,
    features=ArrayType(STRING),
    hyperparams=struct(
        algorithm=STRING,
        scaler=STRING,
        contamination=DOUBLE,
        n_estimators=INT,
        random_state=INT,
    ),
    known_limitations=ArrayType(STRING),
)
