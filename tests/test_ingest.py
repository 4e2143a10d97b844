"""Test validation of inbound messages. The corrupted payloads are synthetic."""

import json
import random
import re
import string
from decimal import Decimal

import pytest

from tests.support import at, make_df, with_seq, make_raw_message, collect_rows
from wardlight.alerting import ingest


def validate_payloads(spark, payloads, column, **options):
    messages_df = make_df(
        spark,
        "raw_telemetry",
        with_seq({"payload": text, "ingest_ts": at(0)} for text in payloads),
    )
    return [
        value
        for (value,) in collect_rows(
            ingest.validate(messages_df, **options).orderBy("seq"), column
        )
    ]


def payload_with_field(key, value):
    return (
        f'{{"patient_id": 1, "heart_rate": 70, "oxygen_level": 97, "{key}": {value}}}'
    )


@pytest.mark.parametrize(
    ("key", "column", "cases"),
    [
        (
            "oxygen_level",
            "oxygen_level",
            {
                "89.9": 89,
                '"89"': 89,
                '"89.9"': 89,
                "-0.9": 0,
                "8.9e1": 89,
                "12345678.9": 12345678,
                "true": 1,
            }
            | dict.fromkeys(
                ["null", '"x"', "[1]", '"true"', '"1e2"', '" 89"', '"89\\n"', "false"],
                0,
            ),
        ),
        (
            "patient_id",
            "patient_id",
            {"9223372036854775807": 2**63 - 1, '"-9223372036854775808.9"': -(2**63)},
        ),
        (
            "location_zone",
            "location_zone",
            {
                "null": "Unknown",
                '""': "",
                '" a "': " a ",
                "204": "204",
                "2.0": "2.0",
                '"{}"': "{}",
            }
            | dict.fromkeys(["[1]", "{}"], ""),
        ),
        (
            "dementia_flag",
            "dementia_flag",
            dict.fromkeys(["true", '"true"', "1", "-7", "1" + "0" * 40], True)
            | dict.fromkeys(
                ["false", '"TRUE"', '"1"', "0", "1.0", "0.5", "null", "[true]"], False
            ),
        ),
        (
            "timestamp",
            "event_time",
            {'"2025-03-01T05:30:07.25+05:30"': at(7.25), '"2025-03-01T00:01Z"': at(60)}
            | dict.fromkeys(
                [
                    '"2025-03-01T00:00:07"',
                    '"2025-02-30T00:00:07Z"',
                    '"2025-03-02"',
                    "1740650000",
                ],
                at(0),
            ),
        ),
    ],
)
def test_parses_values_leniently(spark, key, column, cases):
    assert (
        dict(
            zip(
                cases,
                validate_payloads(
                    spark, [payload_with_field(key, value) for value in cases], column
                ),
            )
        )
        == cases
    )


def test_parses_numbers_without_precision_loss(spark):
    oxygen_cases = {
        "89.99999999999999999": 89,
        "8999999999999999999999e-20": 89,
        "0.0089E+4": 89,
        "-5e-1": 0,
        "0e999": 0,
    }
    id_cases = {
        "9007199254740993e0": 2**53 + 1,
        "-9.223372036854775808e18": -(2**63),
        "9.223372036854775808e18": None,
    }
    zone_cases = {
        "3.10": "3.10",
        "1e2": "1e2",
        "-0": "-0",
        "1e999": "1e999",
        '"3.10"': "3.10",
        '"\\" 1.0"': '" 1.0',
    }
    for key, cases in {
        "oxygen_level": oxygen_cases,
        "patient_id": id_cases,
        "location_zone": zone_cases,
    }.items():
        assert (
            dict(
                zip(
                    cases,
                    validate_payloads(
                        spark, [payload_with_field(key, value) for value in cases], key
                    ),
                )
            )
            == cases
        )


def test_accepts_nesting_up_to_spark_depth_limit(spark):
    payloads = [
        payload_with_field("log", "[" * depth + "]" * depth).replace("97", "80.5")
        for depth in (998, 999)
    ]
    assert validate_payloads(spark, payloads, "reason") == [None, None]
    assert validate_payloads(spark, payloads, "oxygen_level") == [80, 80]


def test_assigns_rejection_reasons(spark):
    valid_payload = payload_with_field("extra", "1")
    cases = {
        valid_payload: None,
        f" \n{valid_payload}\t": None,
        payload_with_field("heart_rate", "null"): None,
        payload_with_field("error", '"low battery"'): None,
        None: "empty",
        " \t\r\n": "empty",
        "\N{NO-BREAK SPACE}": "malformed",
        valid_payload[:-1]: "malformed",
        valid_payload + valid_payload: "malformed",
        valid_payload + ',{"_seal":1}]}': "malformed",
        valid_payload.replace('"', "'"): "malformed",
        payload_with_field("extra", "NaN"): "malformed",
        payload_with_field("extra", "007"): "malformed",
        payload_with_field("extra", '"raw\ttab"'): "malformed",
        payload_with_field("location_zone", '"bad \\q, "extra": 1'): "malformed",
        f"[{valid_payload}]": "missing_field",
        "null": "missing_field",
        "{ }": "missing_field",
        '{"a": {}': "malformed",
        valid_payload[:-1] + ",}": "malformed",
        valid_payload + "}": "malformed",
        payload_with_field("patient_id", "9.223372036854775808e18"): "out_of_range",
        '""': "missing_field",
        valid_payload.replace("heart_rate", "HEART_RATE"): "missing_field",
        payload_with_field("heart_rate", "2147483648"): "out_of_range",
        payload_with_field("heart_rate", "1e999"): "out_of_range",
        payload_with_field("patient_id", '"9223372036854775808"'): "out_of_range",
    }
    assert dict(zip(cases, validate_payloads(spark, cases, "reason"))) == cases


def reference_validate(payload):
    """Return the payload's rejection reason, or its three required values if it is valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    def coerce_to_int(value):
        if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
            value = Decimal(value)
        return (
            int(min(max(value, -(2**70)), 2**70))
            if isinstance(value, int | Decimal)
            else 0
        )

    if not payload.strip(string.whitespace):
        return "empty"
    try:
        document = json.loads(
            payload, parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return "malformed"
    if (
        not isinstance(document, dict)
        or not set(ingest.REQUIRED_KEYS) <= document.keys()
    ):
        return "missing_field"
    values = [coerce_to_int(document[key]) for key in ingest.REQUIRED_KEYS]
    in_range = all(
        -(2**bits) <= value < 2**bits for value, bits in zip(values, (63, 31, 31))
    )
    return values if in_range else "out_of_range"


def test_validation_matches_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid_payload = '{"patient_id": 17, "log": [{"a": "\\u00e9\\n"}, -0.5, null], "heart_rate": "72.5", "oxygen_level": 88.9}'
    fuzz_tokens = [
        *'{}[]",:\\/ \t\n\x00\x0c.-+eE019é',
        "",
        "",
        "true",
        "null",
        "NaN",
        "//",
        '"x":1,',
        "9" * 12,
    ]
    nested_array = "[" * 900 + "]" * 900
    payloads = [
        nested_array,
        payload_with_field("deep", nested_array),
        payload_with_field("long", f'"{"x" * 10**6}"'),
    ]
    for _ in range(30_000):
        payload = valid_payload
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fuzz_tokens)
                + payload[offset + rng.choice([0, 0, 1, 1, 4, 200]) :]
            )
        payloads.append(payload)
    messages_df = make_df(
        spark,
        "raw_telemetry",
        with_seq({"payload": text, "ingest_ts": at(0)} for text in payloads),
    )
    results = collect_rows(
        ingest.validate(messages_df), "seq", "reason", *ingest.REQUIRED_KEYS
    )
    assert len(results) == len(payloads)
    for seq, reason, *values in results:
        assert (reason or values) == reference_validate(payloads[seq]), payloads[seq]


def test_strict_validation_rejects_non_numeric_values(spark):
    payloads = [
        payload_with_field("oxygen_level", value) for value in ("null", '"n/a"', '"88"')
    ]
    assert validate_payloads(spark, payloads, "reason", strict=True) == [
        "out_of_range",
        "out_of_range",
        None,
    ]


def test_reload_inserts_only_new_messages(spark, tmp_path):
    messages = with_seq(make_raw_message(second) for second in range(5))
    for batch in (messages[:3], messages[:3], messages[2:]):
        readings_df = ingest.load_readings(
            ingest.validate(make_df(spark, "raw_telemetry", batch)), str(tmp_path)
        )
    assert sorted(collect_rows(readings_df, "seq")) == [(seq,) for seq in range(5)]
