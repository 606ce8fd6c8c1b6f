"""A folder of small, hostile input tables. Everything in them is made up for the tests.

Values are drawn from short lists, so that ties, repeats, clashing spellings and boundary values
are the rule rather than the exception.
"""

import json
import random
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import (
    START,
    fetch,
    log,
    reply_body,
    request,
    topic,
    transfer,
    tx_hash,
    wallet,
)
from whalewake.settings import USDC
from whalewake.sources.tables import SCHEMAS, table_path

STORED_BLOCKS = [
    0,
    47_025_286,
    47_499_999,
    47_500_000,
    47_501_799,
    47_501_800,
    48_999_999,
]
NEW_BLOCKS = [49_000_000, 49_000_002, 49_999_991, 51_999_994, 51_999_995, 2**33]
USD_AMOUNTS = [
    "0",
    "0.000001",
    "1",
    "1",
    "7.5",
    "49999.999999",
    "50000",
    "99999999999999.999999",
]
RAW_AMOUNTS = [
    0,
    1,
    10**6,
    49_999_999_999,
    50_000_000_000,
    2**64,
    10**20 - 1,
    10**20,
    10**30,
    2**256 - 1,
]
EDGE_CASE_DATA = [
    None,
    "",
    "0x",
    "0X",
    "0x1 ",
    "-1",
    "zz",
    "0x" + "0" * 900 + "5",
    "1" + "0" * 64,
]
MICROSECONDS = [
    -1,
    0,
    0,
    900 * 10**6,
    86_400 * 10**6,
    -40 * 86_400 * 10**6,
    9 * 86_400 * 10**6,
]


def write_edge_case_tables(output_dir: str, models_dir: str, seed: int) -> str:
    """Write all input tables to ``output_dir``, copying the saved models from ``models_dir``."""
    for name, rows in _EdgeCaseRowGenerator(seed).tables().items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, table_path(output_dir, name))
    for name in ("risk_models", "model_trees"):
        shutil.copyfile(table_path(models_dir, name), table_path(output_dir, name))
    return str(output_dir)


class _EdgeCaseRowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        sampled = [
            self.transfer(transfer_id)
            for transfer_id in self.sample(range(-50, 2**40), 400)
        ]
        transfers = {
            (row["block_number"], row["transaction_hash"]): row for row in sampled
        }
        logs = [self.log() for _ in range(500)]
        fetches = [self.fetch(fetch_id) for fetch_id in range(18)]
        metadata = json.dumps({"row_count": self.choice([0, 9])})
        return {
            "transfers": list(transfers.values()),
            "raw_logs": logs + self.sample(logs, 50),
            "binary_logs": [self.binary_log() for _ in range(80)],
            "block_fetches": fetches + self.sample(fetches, 5),
            "node_replies": [
                self.reply(reply_id) for reply_id in self.sample(range(99), 30)
            ],
            "risk_requests": [self.request(request_id) for request_id in range(120)],
            "metadata_files": [{"file_id": 1, "body": metadata}],
            "tip_polls": [
                {"poll_id": poll_id, "polled_at": START, "chain_tip": tip}
                for poll_id, tip in enumerate(
                    [None, NEW_BLOCKS[3], NEW_BLOCKS[1], None]
                )
            ],
        }

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def spelling(self, hex_string: str) -> str:
        return self.choice([hex_string, hex_string, hex_string.upper(), hex_string[2:]])

    def party(self) -> int:
        return self.choice([0, 10, 11, self.randrange(10, 90), self.randrange(10, 90)])

    def moment(self):
        return START + timedelta(microseconds=self.choice(MICROSECONDS))

    def block(self) -> int:
        return self.choice(STORED_BLOCKS[2:] + NEW_BLOCKS)

    def transfer(self, transfer_id: int) -> dict:
        return transfer(
            transfer_id,
            usd=self.choice(USD_AMOUNTS),
            block=self.choice(STORED_BLOCKS),
            transaction_hash=self.mostly(
                self.spelling(tx_hash(self.randrange(10, 40))), "", "0x"
            ),
            sender_address=self.mostly(wallet(self.party()), "0x", "0xabc", "0xé"),
            receiver_address=self.mostly(wallet(self.party()), "0x", "0x😀", "0x～"),
            ingested_at=self.moment(),
        )

    def log(self) -> dict:
        signature = self.mostly(
            USDC.transfer_topic, USDC.transfer_topic.upper(), topic(1), None
        )
        parties = [
            self.mostly(self.spelling(topic(self.party())), None, "", "0xABC")
            for _ in "ab"
        ]
        raw_hash = self.spelling(tx_hash(self.randrange(10, 20)))
        return log(
            self.block(),
            self.choice([0, 1, 2, 2**31 - 1]),
            address=self.mostly(
                USDC.contract, USDC.contract.upper(), f" {USDC.contract}", None
            ),
            transaction_hash=self.mostly(raw_hash, None, "", "0X", raw_hash + "00f"),
            topics=self.mostly(
                [signature, *parties], None, [], [signature, *parties, None]
            ),
            data=self.mostly(
                self.spelling(hex(self.choice(RAW_AMOUNTS))), *EDGE_CASE_DATA
            ),
        )

    def binary_log(self) -> dict:
        parties = [
            self.mostly(self.party().to_bytes(32), None, b"", b"\n") for _ in "ab"
        ]
        return log(
            self.block(),
            self.randrange(3),
            transaction_hash=self.mostly(
                self.randrange(10, 24).to_bytes(32), None, b"", bytes(33)
            ),
            topics=self.mostly(
                [bytes.fromhex(USDC.transfer_topic[2:]), *parties], None, []
            ),
            data=self.mostly(self.choice(RAW_AMOUNTS).to_bytes(32), None, b""),
        )

    def fetch(self, fetch_id: int) -> dict:
        tip = self.choice(NEW_BLOCKS[:5])
        error = self.choice([None, None, "", "timed out"])
        return fetch(
            fetch_id, self.block(), tip, error, second=self.choice([0, 0, 119, 120])
        )

    def reply(self, reply_id: int) -> dict:
        body = reply_body(*[self.log() for _ in range(self.choice([0, 1, 12]))])
        body = self.choice(
            [body, body, body, body[:-1], None, '{"result": null}', "[]"]
        )
        return {"reply_id": reply_id, "block_number": self.block(), "body": body}

    def request(self, request_id: int) -> dict:
        address = wallet(self.party())
        raw_address = self.choice([address, "0x" + address[2:].upper()])
        raw_address = self.mostly(
            raw_address, None, "", "0x", address.upper(), address + "\n"
        )
        return {**request(request_id, raw_address), "requested_at": self.moment()}
