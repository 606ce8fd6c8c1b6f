"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from whalewake.plans import (
    dashboard,
    decoding,
    ingest,
    network,
    operations,
    risk,
    streams,
    training,
    wallets,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    decoding,
    operations,
    dashboard,
    wallets,
    training,
    risk,
    network,
    streams,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__ and not name.startswith("_")
}
