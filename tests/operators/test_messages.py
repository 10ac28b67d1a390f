"""Tests for message encoding and decoding. Payloads are synthetic, and most are deliberately malformed."""

import json
import runpy
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hustings.operators import documents
from hustings.operators.messages import (
    decode_messages,
    encode_messages,
    parse_messages,
    parse_votes,
)
from hustings.schemas import (
    MESSAGES_SCHEMA,
    TALLY_MESSAGE_SCHEMA,
    VOTE_EVENT_SCHEMA,
    VOTE_MESSAGE_SCHEMA,
)
from tests.builders import at, make_dataframe, message, vote
from tests.comparison import physical_plan, records, tuples

# Parser envelope keys from a separate run of the same module, which is how a sender could obtain them.
FOREIGN_ENVELOPE_KEYS = [
    runpy.run_path(documents.__file__)[name] for name in ("_ITEMS", "_END", "_ERROR")
]


def topic(spark, payloads):
    return make_dataframe(
        spark,
        MESSAGES_SCHEMA,
        [message(seq, payload) for seq, payload in enumerate(payloads)],
    )


def get_decode_failure_reasons(spark, payloads, schema=VOTE_MESSAGE_SCHEMA):
    return [
        reason
        for _, reason in tuples(
            decode_messages(topic(spark, payloads), schema), "seq", "reason"
        )
    ]


def test_reports_failure_reason_for_each_malformed_payload(spark):
    cases = {
        "empty": [None, b""],
        "bad_encoding": [b'{"note": "\xe9"}', b"\xff", b'{"note": "\xed\xa0\x80"}'],
        "not_json_object": [
            *(
                b" ",
                b"null",
                b"17",
                b'"text"',
                b"[]",
                b'[{"vote": 1}]',
                b'{"vote": 1',
                b'{"vote": "1", "a": "cu',
            ),
            *(b"{} x", b"{}{}", b"{},{}", b"{}}", b"{}]}", b'{}],"a":[{}', b"{},"),
            *(
                b"{'vote': 1}",
                b'{"vote": 1,}',
                b'{"a": NaN}',
                b'{"vote": 01}',
                b'{"a": "\n"}',
                b"\xef\xbb\xbf{}",
            ),
        ],
        "wrong_type": [
            *(
                b'{"vote": "1"}',
                b'{"vote": ""}',
                b'{"vote": 1.0}',
                b'{"vote": true}',
                b'{"vote": 2147483648}',
            ),
            *(
                b'{"registered_age": [1]}',
                b'{"address": "Elm St"}',
                b'{"address": []}',
                b'{"vote": 1, "vote": "1"}',
            ),
            *(
                b'{"voting_time": 1710201600}',
                b'{"voting_time": "2024-03-12"}',
                b'{"voting_time": ""}',
            ),
        ],
        None: [
            b"{}",
            b' {"vote": null}\n',
            b'{"vote": "1", "vote": 1}',
            b'{"Vote": "x", "date_of_birth": "soon"}',
        ],
    }
    expected = {
        payload: reason for reason, payloads in cases.items() for payload in payloads
    }
    assert dict(zip(expected, get_decode_failure_reasons(spark, expected))) == expected


def test_payload_cannot_spoof_parser_envelope(spark):
    spoofed_payloads = [
        b'{"candidate_id":"c0","vote":7},{"__envelope_end__":true}]} rubbish',
        *(
            b'{"vote":7},{"%s":true}]} rubbish' % key.encode()
            for key in FOREIGN_ENVELOPE_KEYS
        ),
        *(b'{}],"%s":[{"vote":7}' % key.encode() for key in FOREIGN_ENVELOPE_KEYS),
    ]
    assert set(get_decode_failure_reasons(spark, spoofed_payloads)) == {
        "not_json_object"
    }
    valid_payloads = [
        {"vote": 1, key: "x"} for key in ["__envelope_end__", *FOREIGN_ENVELOPE_KEYS]
    ]
    assert set(get_decode_failure_reasons(spark, valid_payloads)) == {None}


def test_duplicate_nested_key_does_not_mask_type_errors(spark):
    address = b'"address":{"state":"a","state":"b"}}'
    payloads = [
        b'{"vote":"1","vote":1,' + address,
        b'{"vote":"1",' + address,
        b'{"vote":{"a":1,"a":2}}',
    ]
    payloads += [
        b'{"address":"{}"}',
        b'{"address":"\\u007B}"}',
        b'{"vote":"\\u0031"}',
        b'{"vote":" 1"}',
    ]
    assert get_decode_failure_reasons(spark, payloads) == [None] + ["wrong_type"] * 6
    assert tuples(
        parse_votes(topic(spark, payloads), "vote", "address_state"),
        "vote",
        "address_state",
    ) == [(1, "b")]


def test_number_in_string_field_is_preserved_verbatim(spark):
    values = [
        "12345678.90",
        "1.50",
        "-0.10e+2",
        "1E3",
        "1e999",
        "123456789012345678901234",
        '[1.50,{"a":2e0},"3.0"]',
    ]
    template = '{"promises":"%s", "email": %s, "vote":-3, "gender":"a\\": 1.50,", "address":{"postcode":%s}}'
    payloads = [
        (template % ("long \\n" * 20_000, value, value)).encode() for value in values
    ]
    fields = ["email", "address_postcode", "vote", "gender"]
    expected = [
        (seq, value, value, -3, 'a": 1.50,') for seq, value in enumerate(values)
    ]
    assert (
        tuples(parse_votes(topic(spark, payloads), *fields), "seq", *fields) == expected
    )


def test_total_votes_must_fit_in_int64(spark):
    totals = [
        {"total_votes": 2**63 - 1},
        {"total_votes": -(2**63)},
        {"total_votes": 2**63},
    ]
    assert get_decode_failure_reasons(spark, totals, TALLY_MESSAGE_SCHEMA) == [
        None,
        None,
        "wrong_type",
    ]


def test_string_field_accepts_any_type_and_uses_last_duplicate_key(spark):
    payloads = [
        {"email": 70},
        {"email": True},
        {"email": {"a": [1]}},
        b'{"email": "a", "email": "\\u00e9"}',
        {},
    ]
    parsed_df = parse_votes(topic(spark, payloads), "email")
    assert tuples(parsed_df, "seq", "email") == list(
        enumerate(["70", "true", '{"a":[1]}', "é", None])
    )


def test_nested_address_overrides_flat_address_per_field(spark):
    flat_address = {"address_state": "Flat", "address_city": "Deal"}
    payloads = [
        flat_address,
        flat_address | {"address": {"state": "Nested", "city": None}},
        flat_address | {"address": {"state": ""}},
    ]
    parsed_df = parse_votes(topic(spark, payloads), "address_state", "address_city")
    assert tuples(parsed_df, "address_state", "address_city") == [
        ("", "Deal"),
        ("Flat", "Deal"),
        ("Nested", "Deal"),
    ]


def test_encoding_includes_all_fields_and_round_trips(spark):
    name = ' "Zoë"\\\n\U0001f5f3\x00 '
    event = vote(
        "v1",
        "c0",
        voter_name=name,
        date_of_birth=date(1500, 1, 2),
        voting_time=at(seconds=1.9),
        vote=None,
    )
    (encoded,) = records(
        encode_messages(make_dataframe(spark, VOTE_EVENT_SCHEMA, [event]), "voter_id")
    )
    serialized_fields = {
        "date_of_birth": "1500-01-02",
        "voting_time": "2024-03-12 00:00:01",
    }
    assert encoded["msg_key"] == "v1"
    assert (
        json.loads(encoded["payload"])
        == dict.fromkeys(VOTE_EVENT_SCHEMA.names) | event | serialized_fields
    )
    parsed_df = parse_votes(
        topic(spark, [encoded["payload"]]), "voter_name", "voting_time"
    )
    assert tuples(parsed_df, "voter_name", "voting_time") == [(name, at(seconds=1))]


def test_field_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    parsed_df = parse_messages(
        spark.read.parquet(f"{sample_dir}/vote_messages.parquet"),
        VOTE_MESSAGE_SCHEMA,
        "voter_id",
        "vote",
    )
    # One parse for all messages, one for malformed messages only, and two for fractional numbers in string fields.
    assert (
        physical_plan(parsed_df.filter("vote > 0 AND voter_id IS NOT NULL")).count(
            "from_json"
        )
        == 4
    )


def plain_decode(payload):
    """Decode with Python's JSON parser, returning the failure reason or ``(voter_id, vote, voting_time)``."""
    if not payload:
        return "empty"
    try:
        parsed = json.loads(payload.decode())
    except UnicodeDecodeError:
        return "bad_encoding"
    except ValueError:
        return "not_json_object"
    if not isinstance(parsed, dict):
        return "not_json_object"
    weight = parsed.get("vote")
    address = parsed.get("address")
    voting_time = parsed.get("voting_time")
    if weight is not None and not (type(weight) is int and -(2**31) <= weight < 2**31):
        return "wrong_type"
    if not isinstance(address, dict | None) or voting_time not in (
        None,
        VALID_TIMESTAMP,
    ):
        return "wrong_type"
    return (
        parsed.get("voter_id"),
        weight,
        voting_time and datetime.fromisoformat(voting_time).replace(tzinfo=UTC),
    )


VALID_TIMESTAMP = "2024-03-12 10:00:00"
TEXT_STRATEGY = st.text(max_size=4)
VALUE_STRATEGY = st.sampled_from(
    [
        None,
        1,
        -7,
        2**31,
        1.5,
        True,
        "1",
        VALID_TIMESTAMP,
        [],
        [1],
        {},
        {"state": "Kent"},
    ]
)
ENTRY_STRATEGY = st.tuples(
    st.sampled_from(
        ["vote", "address", "voting_time", "extra", *FOREIGN_ENVELOPE_KEYS]
    ),
    VALUE_STRATEGY,
)
PAYLOAD_SUFFIXES = [
    b"",
    b"",
    b"",
    b"\n",
    b"}",
    b"]",
    b",{}",
    b"\xc3",
    b',{"%s":true}]}' % FOREIGN_ENVELOPE_KEYS[1].encode(),
]


@st.composite
def damaged_payloads(draw):
    entries = draw(
        st.lists(
            ENTRY_STRATEGY | st.tuples(st.just("voter_id"), TEXT_STRATEGY), max_size=3
        )
    )
    body = ", ".join(
        f'"{key}": {json.dumps(value, ensure_ascii=False)}' for key, value in entries
    )
    payload = f"{{{body}}}".encode()
    prefix_length = draw(st.just(len(payload)) | st.integers(0, len(payload)))
    return payload[:prefix_length] + draw(st.sampled_from(PAYLOAD_SUFFIXES))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_payloads(), min_size=150, max_size=150))
def test_decoding_matches_python_json_parser(spark, payloads):
    fields = ["voter_id", "vote", "voting_time"]
    decoded = tuples(
        decode_messages(topic(spark, payloads), VOTE_MESSAGE_SCHEMA, *fields),
        "seq",
        "reason",
        *fields,
    )
    assert [reason or tuple(values) for _, reason, *values in decoded] == list(
        map(plain_decode, payloads)
    )
