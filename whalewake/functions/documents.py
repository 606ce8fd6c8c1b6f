"""Strict parsing of JSON documents in a string column."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from whalewake.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated per process, so input documents cannot forge it.
_END_SENTINEL = secrets.token_hex(16)


def parse_document(body: Column | str, schema: StructType) -> Column:
    """Parse a JSON object; store the result in a column and pass that to :func:`parsed_object`.

    ``from_json`` stops at the end of the first value and so accepts trailing garbage. The body is
    therefore wrapped in an array between two sentinels. A body that closes the array, or opens
    another, displaces the trailing sentinel and can be rejected.
    """
    sentinel = json.dumps({"_seal": _END_SENTINEL})
    wrapped = F.concat(
        F.lit(f'{{"values":[{sentinel},'), body, F.lit(f",{sentinel}]}}")
    )
    array_type = ArrayType(struct(schema, _seal=STRING))
    return F.from_json(
        wrapped, struct(values=array_type, corrupt=STRING), _STRICT_JSON_OPTIONS
    )


def parsed_object(parsed: Column) -> Column:
    """Return the struct, or null unless the body was exactly one object matching the schema."""
    before, document, after = (F.get(parsed["values"], index) for index in range(3))
    has_sentinels = (before["_seal"] == _END_SENTINEL) & (
        after["_seal"] == _END_SENTINEL
    )
    return F.when(parsed["corrupt"].isNull() & has_sentinels, document)


def typed_value(value: Column, data_type: str) -> Column:
    """Cast a variant to ``STRING`` or ``BIGINT``; return null if its JSON type does not match."""
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))
