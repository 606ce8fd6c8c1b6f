"""End-to-end CLI tests, from store initialization to risk scoring."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same, run_sql
from whalewake.cli import NODE_URL_ENV_VAR, main
from whalewake.plans import ingest_sql, streams_sql
from whalewake.plans.workspace import load_current_model
from whalewake.sources.models import ModelFolder
from whalewake.sources.tables import table_path


def test_ingest_train_and_score(spark, small_dir, tmp_path, capsys):
    store = str(tmp_path / "store")
    model = str(tmp_path / "model")
    logs = table_path(small_dir, "raw_logs")
    fetches = table_path(small_dir, "block_fetches")

    def run_command(*command):
        main([*command, "--output", str(tmp_path / command[0])])
        return pq.read_table(tmp_path / command[0])

    main(["init", store, "--transfers", table_path(small_dir, "transfers")])
    main(["ingest", store, "--logs", logs, "--fetches", fetches])
    main(["ingest", store, "--logs", logs, "--fetches", fetches, "--catch-up"])
    expected = run_sql(ingest_sql.INCREMENTAL_INGEST, small_dir)
    assert_same(run_command("scan", store).select(expected.schema.names), expected)

    main(["train", store, model, "--trees", "20", "--now", "2026-05-01T12:00:00+02:00"])
    (stats,) = run_command("stats", store, model).to_pylist()
    assert (stats["total_records"], stats["model_version"]) == (
        len(expected),
        "v20260501_1000",
    )

    (whale,) = run_command("whales", store, "--limit", "1")[
        "sender_address"
    ].to_pylist()
    main(["risk", store, model, "--wallets", whale, "nonsense"])
    stdout = capsys.readouterr().out
    assert f"{whale}|ok" in stdout and "invalid_address" in stdout


def test_runs_plan_and_stream_by_name(spark, small_dir, tmp_path, capsys):
    main(["plan", "total_records", small_dir])
    assert f"|{len(run_sql('from transfers', small_dir))} " in capsys.readouterr().out
    fetches = table_path(small_dir, "block_fetches")
    main(
        [
            "stream",
            "ledger",
            fetches,
            str(tmp_path / "sink"),
            str(tmp_path / "state"),
            "--once",
        ]
    )
    assert list((tmp_path / "sink").rglob("*.parquet"))


def test_maintenance_commands_produce_repaired_store_and_features(
    spark, small_dir, tmp_path
):
    store, repaired, features, model, stats = (
        str(tmp_path / name)
        for name in ("store", "repaired", "features", "model", "stats")
    )
    logs = table_path(small_dir, "raw_logs")
    fetches = table_path(small_dir, "block_fetches")
    main(["init", store])
    main(["replay", store, "--logs", logs, "--fetches", fetches])
    main(
        ["backfill", store, "--logs", logs, "--fetches", fetches, "--last", "49999999"]
    )
    main(["replies", store, table_path(small_dir, "node_replies")])
    main(["compact", store])
    main(["repair", store, repaired])
    main(["features", repaired, features])
    main(["stats", repaired, model, "--features", features, "--output", stats])
    stored_count = pq.read_table(f"{store}/transfers").num_rows
    assert stored_count > 0
    assert pq.read_table(stats)["total_records"].to_pylist() == [stored_count]


def test_both_risk_streams_respond_to_every_request(spark, small_dir, tmp_path):
    transfers, requests = (
        table_path(small_dir, name) for name in ("transfers", "risk_requests")
    )
    store = str(tmp_path / "store")
    model = str(tmp_path / "model")
    ModelFolder(spark, model).save(load_current_model(spark, small_dir))
    main(["init", store, "--transfers", transfers])

    features, responses, checkpoint = (
        str(tmp_path / "stream" / name) for name in "abc"
    )
    source_args = "--model", model, "--store", store, "--features", features
    main(["stream", "risk", requests, responses, checkpoint, *source_args, "--once"])
    expected = run_sql(streams_sql.STREAM_WALLET_RISK, small_dir)
    assert_same(pq.read_table(responses).drop("id_bucket"), expected)

    profiles, responses, checkpoint = (str(tmp_path / "serve" / name) for name in "abc")
    main(
        ["serve", transfers, requests, model, profiles, responses, checkpoint, "--once"]
    )
    expected = run_sql(streams_sql.LIVE_RISK_SERVICE, small_dir)
    assert_same(pq.read_table(responses).drop("id_bucket"), expected)


def test_ingest_requires_a_source(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(NODE_URL_ENV_VAR, raising=False)
    main(["init", str(tmp_path)])
    with pytest.raises(SystemExit, match=NODE_URL_ENV_VAR):
        main(["ingest", str(tmp_path)])
