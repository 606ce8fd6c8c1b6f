"""Serve point-in-time responses to risk requests while transfers continue to stream in."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whalewake.model.answers import risk_as_of
from whalewake.model.scoring import RiskModel
from whalewake.operators.lookups import requested_wallets
from whalewake.runtime import empty_frame, materialize, materialize_with_metrics
from whalewake.schemas import LONG, RISK_REQUESTS, STRING, TIMESTAMP, USD, struct
from whalewake.sources.answer_table import AnswerTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.folders import Folder
from whalewake.streaming.runner import Schedule

# Each event is either a transfer or a request; the columns of the other type are null.
_EVENTS_SCHEMA = struct(
    RISK_REQUESTS,
    transfer_id=LONG,
    sender_address=STRING,
    adjusted_amount=USD,
    ingested_at=TIMESTAMP,
)


@dataclass(frozen=True)
class RiskService:
    """Maintains the ``profiles`` feature table and scores requests from it with a fixed model.

    Transfers and requests must arrive together in event-time order. A size-limited batch can still
    read one stream ahead of the other. Those events are buffered in the checkpoint directory until
    the other stream catches up or has no more data, so responses never depend on batch size.
    """

    model: RiskModel | None
    profiles: FeatureTable
    answers: AnswerTable
    schedule: Schedule

    def start(self, transfers: DataFrame, requests: DataFrame) -> StreamingQuery:
        """Start the query. Restarts never double-count a transfer or duplicate a response."""
        events = transfers.unionByName(requests, allowMissingColumns=True).select(
            _EVENTS_SCHEMA.names
        )
        # The batch timestamp is stable across replays, so it serves as the batch ID.
        timestamped_events = events.withColumn(
            "batch", F.unix_micros(F.current_timestamp())
        )
        return self.schedule.start(timestamped_events, self._take)

    def finish(self) -> None:
        """Flush all buffered events. Call this once the query has processed all of its input."""
        self._advance(self._held(), self.profiles.note() | {"held": None})

    def _take(self, batch: DataFrame) -> None:
        transfer_ts = F.unix_micros("ingested_at")
        request_ts = F.unix_micros("requested_at")
        batch, batch_ts, max_transfer_ts, max_request_ts = materialize_with_metrics(
            batch, F.max("batch"), F.max(transfer_ts), F.max(request_ts)
        )
        if batch_ts in (None, self.profiles.note().get("batch")):
            return
        events = self._held().unionByName(batch.drop("batch"))
        should_buffer = F.coalesce(
            request_ts >= F.lit(max_transfer_ts),
            transfer_ts > F.lit(max_request_ts),
            F.lit(False),
        )
        buffer_id = uuid.uuid4().hex
        events.filter(should_buffer).write.parquet(self._held_folder(buffer_id).path)
        self._advance(
            events.filter(~should_buffer), {"batch": batch_ts, "held": buffer_id}
        )

    def _advance(self, events: DataFrame, progress: dict) -> None:
        """Respond to the requests in ``events`` before adding the transfers to ``profiles``."""
        transfers = events.filter("request_id is null")
        requests = events.filter("request_id is not null").select(RISK_REQUESTS.names)
        pending_requests = materialize(self.answers.unanswered(requests))
        prior_totals = self.profiles.totals(requested_wallets(pending_requests))
        self.answers.append(
            risk_as_of(pending_requests, prior_totals, transfers, self.model)
        )
        self.profiles.add(transfers, progress)

    def _held(self) -> DataFrame:
        spark = self.answers.folder.spark
        buffer_id = self.profiles.note().get("held")
        if buffer_id is None:
            return empty_frame(spark, _EVENTS_SCHEMA)
        return spark.read.schema(_EVENTS_SCHEMA).parquet(
            self._held_folder(buffer_id).path
        )

    def _held_folder(self, buffer_id: str) -> Folder:
        return (
            Folder(self.answers.folder.spark, self.schedule.progress_dir)
            / "held"
            / buffer_id
        )
