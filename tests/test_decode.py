"""Test frame decoding against hand-written cases and Python's JSON parser."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    to_utc_datetime,
    make_records,
    collect_rows,
    run_sql,
    table,
    write_tables,
)
from tickweave.jobs import ingest, quality, stages
from tickweave.operators.decode import decode_trades, parse_trades
from tickweave.operators.relay import keep_keyed, with_routing
from tickweave.operators.summary import (
    SUMMARY_INPUT_COLUMNS,
    flatten_summary,
    summarize_records,
)
from tickweave.schemas import WIRE_FIELDS

NAN = float("nan")

# A synthetic trade with IDs that require 64 bits.
COMPLETE_FRAME = (
    '{"stream":"abcxyz@aggTrade","data":{"e":"aggTrade","E":1767225612345,"a":5000000001,'
    '"s":"ABCXYZ","p":"4321.50","q":"0.125","f":9000000001,"l":9000000003,"T":1767225612300,'
    '"m":true}}'
)

# Deliberately dirty frames, mapped to (has routing key, event time, symbol, price, quantity).
DIRTY_FRAMES = {
    '{"data":{"E":1000,"s":"AAA","p":"100.50","q":"0.25"}}': (
        True,
        1000,
        "AAA",
        100.5,
        0.25,
    ),
    '{"result":null,"id":1}': (False, None, None, None, None),
    "not json": (False, None, None, None, None),
    '{"data":null}': (False, None, None, None, None),
    '{"data":{"E":1000,"p":"1","q":"1"}}': (False, 1000, None, 1.0, 1.0),
    '{"data":{"E":1000,"s":"","p":"1","q":"1"}}': (False, 1000, "", 1.0, 1.0),
    '{"data":{"E":1000,"s":"AAA","p":"abc","q":"2"}}': (True, 1000, "AAA", None, 2.0),
    '{"data":{"T":1000,"s":"AAA","p":"1","q":"1"}}': (True, None, "AAA", 1.0, 1.0),
    '{"data":{"e":"other","E":1000,"s":"AAA","p":1.5,"q":2,"x":9}}': (
        True,
        1000,
        "AAA",
        1.5,
        2.0,
    ),
    '{"data":{"E":"1000","s":"AAA","p":"1","q":"1"}}': (True, None, "AAA", 1.0, 1.0),
    r'{"data":"{\"E\":1000,\"s\":\"BBB\",\"p\":\"1\",\"q\":\"1\"}"}': (
        False,
        1000,
        "BBB",
        1,
        1,
    ),
    '{"data":{"E":1000,"s":"BBB","p":"NaN","q":"1"}}': (True, 1000, "BBB", NAN, 1.0),
    '{"data":{"E":1000,"S":"AAA","p":"1","q":"1"}}': (False, 1000, None, 1.0, 1.0),
    '{"data":{"E":1000,"s":"CCC"}}': (True, 1000, "CCC", None, None),
}


@pytest.mark.parametrize(
    "setting", ["spark.sql.caseSensitive", "spark.sql.ansi.enabled"]
)
@pytest.mark.parametrize("value", ["true", "false"])
def test_complete_frame_decodes_regardless_of_session_config(
    spark, configure, setting, value
):
    configure(setting, value)
    trade = (
        "aggTrade",
        1767225612345,
        "ABCXYZ",
        5000000001,
        4321.5,
        0.125,
        9000000001,
        9000000003,
    )
    decoded_df = decode_trades(
        table(spark, "topic_records", make_records([COMPLETE_FRAME]))
    )
    assert collect_rows(decoded_df) == [
        (*trade, 1767225612300, True, to_utc_datetime(1767225612345))
    ]


def test_decoding_nulls_only_invalid_fields(spark):
    topic_df = table(spark, "topic_records", make_records(DIRTY_FRAMES))
    assert_rows(
        decode_trades(topic_df, SUMMARY_INPUT_COLUMNS, keep=["record_offset"]).drop(
            "event_timestamp"
        ),
        [(offset, *case[1:]) for offset, case in enumerate(DIRTY_FRAMES.values())],
    )


def test_only_frames_with_symbol_get_routing_key(spark):
    frames_df = table(
        spark, "feed_frames", [{"value": frame} for frame in DIRTY_FRAMES]
    )
    expected = [(frame,) for frame, case in DIRTY_FRAMES.items() if case[0]]
    assert_rows(keep_keyed(with_routing(frames_df)).select("value"), expected)


def test_string_resembling_another_json_type_is_valid_routing_key(spark):
    non_string_literals = [
        "7",
        "-0.5",
        "1e999",
        "true",
        "false",
        "null",
        "[1]",
        '{"s":"A"}',
    ]
    strings = [*non_string_literals, "1000AAA", '"quoted"']
    expected_keys = {
        **dict.fromkeys(non_string_literals),
        **{json.dumps(text): text for text in strings},
    }
    rows = [
        {"value": f'{{"stream":{literal},"data":{{"s":{literal}}}}}'}
        for literal in expected_keys
    ]
    routed_df = with_routing(table(spark, "feed_frames", rows))
    assert_rows(
        routed_df.select("stream_name", "key"),
        [(key, key) for key in expected_keys.values()],
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_summary_skips_nulls_propagates_nan_and_counts_duplicates(spark, copies):
    topic_df = table(spark, "topic_records", make_records(list(DIRTY_FRAMES) * copies))
    expected = [
        (None, 0, 2.0 * copies, 1.0),
        ("", 0, 1.0 * copies, 1.0),
        ("AAA", 0, 4.25 * copies, 51.0),
        ("BBB", 0, 2.0 * copies, NAN),
        ("CCC", 0, None, None),
    ]
    assert_rows(flatten_summary(summarize_records(topic_df)), expected)


def test_frame_truncated_at_any_position_decodes_to_nulls(spark):
    truncated_frames = [
        COMPLETE_FRAME[:length] for length in range(len(COMPLETE_FRAME))
    ]
    decoded_df = decode_trades(
        table(spark, "topic_records", make_records(truncated_frames))
    )
    assert collect_rows(decoded_df) == [(None,) * 11] * len(truncated_frames)
    routed_df = with_routing(
        table(spark, "feed_frames", [{"value": frame} for frame in truncated_frames])
    )
    assert set(collect_rows(routed_df.select("stream_name", "key", "is_object"))) == {
        (None, None, False)
    }


def test_frame_with_trailing_non_whitespace_is_malformed(spark, tmp_path):
    # Deliberately corrupted; the last two suffixes try to close the parser's own JSON wrapper.
    suffixes = [
        "}",
        " junk}",
        COMPLETE_FRAME,
        f",{COMPLETE_FRAME}",
        " junk",
        ",{}]}",
        '],"x":[{}',
    ]
    frames = [
        f" {COMPLETE_FRAME}\r\n",
        *(COMPLETE_FRAME + suffix for suffix in suffixes),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_frames=[
            {"frame_id": frame_id, "value": frame}
            for frame_id, frame in enumerate(frames)
        ],
        topic_records=make_records(frames),
        subscriptions=[{"symbol": "ABCXYZ"}],
    )
    quarantined = [(frame_id, "not_json") for frame_id in range(1, len(frames))]
    assert_rows(ingest.feed_to_topic(spark, data_dir).select("value"), [(frames[0],)])
    assert_rows(ingest.frame_quarantine(spark, data_dir).drop("n_bytes"), quarantined)
    assert_rows(stages.key_extract(spark, data_dir).dropna(), [(0, "ABCXYZ")])
    assert ingest.trade_decode(spark, data_dir).dropna(thresh=3).count() == 1
    assert_rows(
        quality.subscription_coverage(spark, data_dir).select("n_frames"), [(1,)]
    )
    assert set(
        collect_rows(quality.wire_schema_drift(spark, data_dir).select("n_records"))
    ) == {(1,)}


def test_string_payload_with_trailing_text_decodes_to_null(spark):
    frames = [
        json.dumps({"data": '{"s":"AAA"}' + suffix})
        for suffix in (" ", "}", " junk}", "{}")
    ]
    decoded_df = decode_trades(
        table(spark, "topic_records", make_records(frames)), ["symbol"]
    )
    assert collect_rows(decoded_df) == [("AAA",), (None,), (None,), (None,)]


def _try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _extract_data(value: bytes | None):
    envelope = _try_parse_json(value and value.decode(errors="replace"))
    return envelope.get("data") if isinstance(envelope, dict) else None


def _to_jvm_string(value) -> str:
    """Format a JSON value like the JVM, with scientific notation for very small or large floats."""
    if type(value) is float and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
        return f"{mantissa}E{int(exponent)}"
    return value if type(value) is str else json.dumps(value, separators=(",", ":"))


def _reference_parse(value: bytes | None) -> dict:
    """Parse a record's ten wire fields into a dict keyed by column name."""
    data = _extract_data(value)
    data = _try_parse_json(data) if isinstance(data, str) else data
    fields = dict.fromkeys(WIRE_FIELDS)
    for name, (key, data_type) in WIRE_FIELDS.items():
        raw_value = data.get(key) if isinstance(data, dict) else None
        if data_type == "string" and raw_value is not None:
            fields[name] = _to_jvm_string(raw_value)
        elif (
            data_type == "bigint"
            and type(raw_value) is int
            and -(2**63) <= raw_value < 2**63
        ):
            fields[name] = raw_value
        elif data_type == "boolean" and type(raw_value) is bool:
            fields[name] = raw_value
    return fields


JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**65), 2**65),
    st.text(max_size=8),
    st.lists(st.integers(0, 9), max_size=2),
    st.dictionaries(st.sampled_from("Es"), st.integers(0, 9)),
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("eEsSapqflTtmM"), JSON_VALUES), min_size=20
    )
)
def test_arbitrary_field_value_does_not_affect_other_fields(spark, payloads):
    rows = make_records(json.dumps({"data": payload}) for payload in payloads)
    expected = [tuple(_reference_parse(row["value"]).values()) for row in rows]
    assert_rows(parse_trades(table(spark, "topic_records", rows)), expected)


def test_each_parsing_step_matches_reference_parser(spark, data_dir):
    statement = "SELECT partition_no, record_offset, value FROM topic_records"
    records = collect_rows(run_sql(data_dir, statement))
    documents, parsed, renamed, flattened = (
        {row[:2]: row[2:] for row in collect_rows(step(spark, data_dir))}
        for step in (
            stages.envelope_unwrap,
            stages.trade_parse,
            stages.field_rename,
            stages.struct_flatten,
        )
    )
    assert (
        len(documents) == len(parsed) == len(renamed) == len(flattened) == len(records)
    )
    for partition_no, record_offset, value in records:
        position = partition_no, record_offset
        data, fields = _extract_data(value), _reference_parse(value)
        non_null_fields = {
            name: field for name, field in fields.items() if field is not None
        }
        (document,) = documents[position]
        assert (
            document if isinstance(data, str) else _try_parse_json(document)
        ) == data
        assert (_try_parse_json(*parsed[position]) or {}) == {
            WIRE_FIELDS[name][0]: field for name, field in non_null_fields.items()
        }
        assert (_try_parse_json(*renamed[position]) or {}) == non_null_fields
        assert flattened[position] == tuple(fields.values())
