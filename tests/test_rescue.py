"""Tests for undeclared fields and dead-letter repair. The invalid message bodies are synthetic."""

import json
from motionfeed.plans.rescue import consume_keeping_extra_fields, repair_dead_letters
from motionfeed.schemas import MESSAGE_RECORD_SCHEMA
from tests.builders import at, message, record, write_tables
from tests.compare import assert_same_rows


def undeclared_fields(body: bytes | None) -> dict | None:
    try:
        payload = json.loads((body or b"").decode())
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    extra_fields = {
        key: value
        for key, value in payload.items()
        if key not in MESSAGE_RECORD_SCHEMA.names
    }
    geolocation = payload.get("geolocation")
    declared_fields = MESSAGE_RECORD_SCHEMA["geolocation"].dataType.names
    if isinstance(geolocation, dict) and geolocation.keys() - declared_fields:
        extra_fields["geolocation"] = {
            key: geolocation[key] for key in geolocation.keys() - declared_fields
        }
    return extra_fields or None


def test_recovers_only_repairable_dead_letters(spark, tmp_path):
    lowercase_record = {
        key.lower(): value for key, value in record(geolocation={"CITY": "c"}).items()
    }
    bodies = [
        record(),
        record(Index="7", x="1.5", Arrival_Time="2025-03-09T04:00:05.250+02:00"),
        record(Index=7.5, x="overload", geolocation="no fix"),
        lowercase_record,
        json.dumps(
            [record(Index=1), 5, record(Index=2, Creation_Time="2025-03-09T02:00:00Z")]
        ).encode(),
        record(id=None),
        json.dumps(record()).encode()[:-1],
        b"\xff",
        None,
    ]
    folder = write_tables(
        tmp_path,
        topic_messages=[message(offset, body) for offset, body in enumerate(bodies)],
    )
    repaired = repair_dead_letters(spark, folder)
    expected = [
        (1, 0, "wrong_type", at(5), 7, 1.5, None),
        (2, 0, "wrong_type", at(0), None, None, None),
        (3, 0, "incomplete", at(0), 0, 0.0, "c"),
        (4, 0, "malformed", at(0), 1, 0.0, None),
        (4, 2, "malformed", at(0), 2, 0.0, None),
    ]
    columns = [
        "sequence_number",
        "record_no",
        "reason",
        "arrival_time",
        "reading_index",
        "x",
        "city",
    ]
    assert_same_rows(repaired.select(columns), expected)
    assert_same_rows(
        repaired.select("id", "device", "creation_time").distinct(),
        [("r1", "d1", at(0))],
    )
