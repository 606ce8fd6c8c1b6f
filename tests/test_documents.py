"""Tests for parsing node replies and model metadata. The malformed documents are synthetic."""

from tests.comparing import physical_plan
from tests.rows import BLOCK, log, replies_frame, reply_body, values
from whalewake.operators import replies
from whalewake.operators.metadata import (
    ModelInfo,
    current_model_info,
    read_model_metadata,
)
from whalewake.runtime import local_frame
from whalewake.schemas import METADATA_FILES
from whalewake.sources.tables import read_table

VALID_REPLY = reply_body(log(), log(index=1))
UNKNOWN = ("unknown", "unknown", 0)


def metadata_frame(spark, bodies):
    rows = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    return local_frame(spark, rows, METADATA_FILES)


def test_valid_reply_requires_json_object_with_result_array(spark):
    reasons = {
        VALID_REPLY: None,
        ' {\n"result" : [ ]\n}\n': None,
        None: "empty_body",
        "": "empty_body",
        '{"error": {"code": -32005}}': "node_error",
        '{"result": null}': "no_result",
        '{"Result": []}': "no_result",
        '{"result": "0x1"}': "malformed",
        "<html>busy</html>": "malformed",
        "null": "malformed",
        "{'result': []}": "malformed",
        f"[{VALID_REPLY}]": "malformed",
        f"{VALID_REPLY} trailing": "malformed",
        f"{VALID_REPLY},{VALID_REPLY}": "malformed",
        VALID_REPLY + ",null]} junk": "malformed",
    }
    parsed = replies.parse_replies(
        replies_frame(spark, [(BLOCK, body) for body in reasons])
    )
    assert values(parsed, "reply_id", "reason") == list(enumerate(reasons.values()))
    assert values(replies.reply_logs(parsed), "reply_id", "log_index") == [
        (0, 0),
        (0, 1),
    ]


def test_truncated_replies_are_rejected_without_partial_results(spark):
    truncated = [(BLOCK, VALID_REPLY[:length]) for length in range(len(VALID_REPLY))]
    parsed = replies.parse_replies(replies_frame(spark, truncated))
    assert replies.reply_logs(parsed).isEmpty()
    assert replies.rejected_replies(parsed).count() == len(truncated)


def test_log_entries_are_preserved_and_indexed_by_array_position(spark):
    body = '{"result": [{"logIndex": "0x9", "topics": ["0xA", null], "data": " \\u00e9"}, {}]}'
    entries = replies.reply_logs(
        replies.parse_replies(replies_frame(spark, [(BLOCK, body)]))
    )
    assert values(entries, "log_index", "address", "topics", "data") == [
        (0, None, ["0xA", None], " é"),
        (1, None, None, None),
    ]


def test_reply_body_is_parsed_once(spark, small_dir):
    parsed = replies.parse_replies(read_table(spark, small_dir, "node_replies"))
    for df in (replies.reply_logs(parsed), replies.rejected_replies(parsed)):
        assert physical_plan(df).count("from_json") == 1


def test_keeps_first_valid_reply_per_block_even_if_empty(spark):
    bodies = [
        (BLOCK, "{"),
        (BLOCK, reply_body()),
        (BLOCK, VALID_REPLY),
        (BLOCK + 1, VALID_REPLY),
    ]
    first_valid = replies.first_valid_replies(
        replies.parse_replies(replies_frame(spark, bodies))
    )
    assert values(first_valid, "reply_id") == [1, 3]


def test_metadata_uses_defaults_for_invalid_fields_and_malformed_bodies(spark):
    expected = {
        '{"model_version": " v\\u00fc", "trained_at": "", "row_count": 7}': (
            True,
            " vü",
            "",
            7,
        ),
        '{"model_version": 3, "trained_at": null, "row_count": "7"}': (True, *UNKNOWN),
        '{"model_version": ["v"], "trained_at": {}, "row_count": 7.0}': (
            True,
            *UNKNOWN,
        ),
        '{"row_count": true, "other": {"model_version": "v"}}': (True, *UNKNOWN),
        '{"row_count": 1e2}': (True, *UNKNOWN),
        '{"row_count": 99999999999999999999}': (True, *UNKNOWN),
        '{"row_count": 1, "row_count": -9000000000}': (
            True,
            "unknown",
            "unknown",
            -9 * 10**9,
        ),
        "{}": (True, *UNKNOWN),
        '{"row_count": 7': (False, *UNKNOWN),
        '{"row_count": 7,}': (False, *UNKNOWN),
        '{"row_count": 7} x': (False, *UNKNOWN),
        '{"row_count": 7},null]} junk': (False, *UNKNOWN),
        '{"row_count": 7},{"_seal": ""}],"more":[1': (False, *UNKNOWN),
        '{}],"values":[{},{"row_count": 7}': (False, *UNKNOWN),
        '{"row_count": 7, "loss": NaN}': (False, *UNKNOWN),
        "{'row_count': 7}": (False, *UNKNOWN),
        '[{"row_count": 7}]': (False, *UNKNOWN),
        '"text"': (False, *UNKNOWN),
        "": (False, *UNKNOWN),
        None: (False, *UNKNOWN),
    }
    parsed = read_model_metadata(metadata_frame(spark, expected))
    assert [row[1:] for row in values(parsed, *parsed.columns)] == list(
        expected.values()
    )


def test_malformed_latest_metadata_does_not_fall_back_to_older_file(spark):
    valid = '{"model_version": "v1", "trained_at": "then", "row_count": 60}'
    assert current_model_info(metadata_frame(spark, ["{", valid])) == ModelInfo(
        "v1", "then", 60
    )
    assert current_model_info(metadata_frame(spark, [valid, "{"])) == ModelInfo()
    assert current_model_info(metadata_frame(spark, [])) == ModelInfo()
