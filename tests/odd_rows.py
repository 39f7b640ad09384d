"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted text.
"""

import random
from datetime import datetime, timedelta

from motionfeed.functions.times import datetime_to_micros
from tests.builders import START, at, line, message, reading, record

HOUR, DAY = 3600, 86400
DEVICES = ["busy", "busy", "busy", "Busy", "", "gerät", "u1", None]
LABELS = ["sitting", "sitting", "standing", "walking", " walking", "WALKING", "", None]
CITIES = ["Añø", "Añø", 'a "b", c\\', "", "x" * 2000, "\U0001d11e", "ｚ", None]
AXIS_VALUES = [0.0, -0.0, 1.5, float("nan"), float("inf"), 1e200, None]
MALFORMED_TEXTS = [
    "",
    " \t ",
    "{}",
    "null",
    "7",
    "link down",
    '{"Device":"busy","Index":',
    '{"Device":"busy","geolocation":{"city":},"x":2}',
    '{"Device":"busy","Index":"3","x":"1.5","y":true,"z":[1]}',
    '{"device":"busy","Index":1.5,"User":7,"x":"NaN","y":"-Infinity"}',
    '{"Device":"\\u0062usy","Index":9223372036854775808,"geolocation":"no fix","Recorded_At":"12:30"}',
    '{"Device":null,"Index":null,"geolocation":{"PostalCode":7,"accuracy":2},"Recorded_At":false}',
]


def edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _readings(rng)
    records = _records(rng)
    return {
        "readings": readings,
        "warehouse_readings": _warehouse(rng, readings),
        "archived_readings": _archive(rng, readings),
        "topic_messages": _messages(rng, records),
        "sensor_lines": _sensor_lines(rng, records),
        "geo_lines": _geo_lines(records),
        "start_positions": _start_positions(),
    }


def _readings(rng: random.Random) -> list[dict]:
    rows = []
    for start_seconds in (
        -40,
        9 * DAY,
        16 * DAY,
        (datetime(1969, 12, 31, 23, 59) - START).total_seconds(),
    ):
        seconds = start_seconds
        for _ in range(25):
            seconds += rng.choice([0, 2, 10, 11, 30, 30.000001, 590])
            burst = {
                "device": rng.choice(DEVICES),
                "user_name": rng.choice(["u1", "u2", "", None]),
                "model": rng.choice(["m1", "m1", "m2", None]),
                "gt": rng.choice(LABELS),
                "country": rng.choice(["A", "A", "B", None]),
                "state_province": rng.choice(["S", None]),
                "city": rng.choice(CITIES),
                "postal_code": rng.choice(["007", "", None]),
            }
            noise, index = rng.choice([0, 0.3]), 0
            for sample in range(rng.choice([1, 6, 24])):
                seconds += rng.choice([0, 0.125, 0.25, 0.5]) if sample else 0
                index += rng.choice([0, 1, 1, 1, 4])
                z = (
                    9.81
                    + rng.gauss(0, noise)
                    + (rng.random() < 0.05) * rng.uniform(1, 40)
                )
                row = reading(
                    seconds,
                    **burst,
                    reading_index=index,
                    z=z,
                    id=f"r{rng.randrange(600)}",
                )
                row["arrival_time"] += timedelta(
                    seconds=rng.choice([0, 0, 1, 60, -60, -61, 2 * HOUR, 2 * DAY])
                )
                if rng.random() < 0.08:
                    row["x"] = rng.choice(AXIS_VALUES)
                if rng.random() < 0.1:
                    row[rng.choice(list(row))] = None
                rows += [row] * rng.choice([1, 1, 1, 3])
    user_chain = [f"c{number:02d}" for number in rng.sample(range(20), 20)]
    rows += [
        reading(user_name=user, device=f"link{n + step}")
        for n, user in enumerate(user_chain)
        for step in (0, 1)
    ]
    extremes = [datetime(1, 1, 2), datetime(1582, 10, 10), datetime(9999, 12, 30)]
    rows += [
        reading(creation_time=created, arrival_time=arrived)
        for created, arrived in zip(extremes, reversed(extremes))
    ]
    return [
        *rows,
        reading(user_name="alone", device=None),
        reading(4 * DAY, x=0.0, y=float("nan"), id=""),
        {},
        {},
    ]


def _warehouse(rng: random.Random, readings: list[dict]) -> list[dict]:
    edited = [{**row, "gt": "edited"} for row in rng.sample(readings[:200], 10)]
    extra_rows = [
        reading(-9 * DAY, id="old"),
        reading(4 * DAY, x=-0.0, y=float("nan"), id=""),
        {},
    ]
    return [*readings[:300], *readings[:80], *edited, *extra_rows]


def _archive(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = [
        {
            **row,
            "arrival_ms": rng.choice(
                [datetime_to_micros(START) // 1000 + 999, -1500, 2**62, None]
            ),
            "creation_ns": rng.choice([1700000000123456999, -1999, 2**63 - 1, None]),
            "geolocation": rng.choice([row, {}, None]),
            "id": rng.choice([row.get("id"), f"new{rng.randrange(20)}"]),
        }
        for row in rng.sample(readings, 80)
    ]
    return [*rows, *rows[:5], {}]


def _records(rng: random.Random) -> list[tuple[float, dict]]:
    """Generate (event time in seconds since START, message body) pairs."""
    records, seconds = [], -20
    for _ in range(60):
        seconds += rng.choice([0, 5, 10, 11, 600, 6 * HOUR, 6 * HOUR, DAY])
        burst = {
            "Device": rng.choice(DEVICES),
            "User": rng.choice(["u1", None]),
            "gt": rng.choice(LABELS),
            "geolocation": rng.choice(
                [
                    {"country": "A", "city": rng.choice(CITIES), "PostalCode": 7},
                    {},
                    None,
                ]
            ),
        }
        for index in range(rng.choice([1, 3, 16])):
            seconds += rng.choice([0, 0.25]) if index else 0
            axes = {
                "x": rng.choice([0.0, -0.0, 0, 0.5, None]),
                "z": rng.choice([9.5, 9.81, 25, 40.5]),
            }
            body = record(
                seconds,
                **burst,
                **axes,
                Index=index,
                id=rng.choice([f"r{rng.randrange(900)}", 7, None]),
            )
            records += [(seconds, body)] * rng.choice([1, 1, 2])
    return records


def _messages(rng: random.Random, records: list[tuple[float, dict]]) -> list[dict]:
    delays = [0, 0, 0, 0, 10, -60, -60.001, 600, 600.001, -DAY, -DAY - 1]
    events = [(seconds + rng.choice(delays), body) for seconds, body in records]
    malformed = [
        None,
        b"\xff\xfe{}",
        b'[{"id":"r1"}]',
        b'{"_corrupt_record":"x"}',
        *map(str.encode, MALFORMED_TEXTS),
    ]
    events += [(rng.choice(events)[0], body) for body in malformed]
    events += [
        (seconds, record(seconds, Device="daily"))
        for seconds in (0, DAY, 2 * DAY + 0.001)
    ]
    events += [
        (0, record(Arrival_Time=limit, Creation_Time=limit))
        for limit in (2**63 - 1, -(2**63))
    ]
    events += [(0, record(Device=device, z=1e150)) for device in ("nul\0a", "nul\0b")]
    messages, sequence_numbers = [], [0, 0, 65_500]
    for seconds, body in events:
        partition = rng.choice([0, 0, 1, 2])
        sequence_numbers[partition] += rng.choice(
            [1, 1, 1, 1, 3, 200_000] if partition else [1]
        )
        messages.append(message(sequence_numbers[partition], body, seconds, partition))
    return messages


def _sensor_lines(rng: random.Random, records: list[tuple[float, dict]]) -> list[dict]:
    lines = []
    for line_no, (seconds, body) in enumerate(rng.sample(records, 150), start=1):
        time = at(seconds + rng.choice([0, 0, 1, -1, 1.001, DAY]))
        iso_times = [
            f"{time.isoformat()}Z",
            time.isoformat(),
            f"{(time + timedelta(hours=2)).isoformat()}+02:00",
        ]
        recorded_at = rng.choice([*iso_times, datetime_to_micros(time) // 10**6])
        landed_at = seconds + rng.choice([0, 72 * HOUR, -72 * HOUR, 72 * HOUR + 1])
        lines.append(
            line(
                line_no,
                {**body, "Recorded_At": recorded_at},
                landed_at,
                rng.choice(["a.json", "b.json"]),
            )
        )
    duplicates = {
        "twin.json": enumerate(MALFORMED_TEXTS, start=1),
        "Twin.json": zip(range(1, 10**7, 40_000), MALFORMED_TEXTS),
        "reversed.json": enumerate(reversed(MALFORMED_TEXTS), start=1),
    }
    return lines + [
        line(line_no, text, 30 * DAY, file)
        for file, texts in duplicates.items()
        for line_no, text in texts
    ]


def _geo_lines(records: list[tuple[float, dict]]) -> list[dict]:
    extras = [
        {"flag": True, "list": [1], "mixed": {"a": 1}, "nothing": None},
        {"mixed": 2, "device": "lower"},
    ]
    texts = [*[body for _, body in records[:100]], *extras, *MALFORMED_TEXTS[:7]]
    return [line(line_no, text) for line_no, text in enumerate(texts, start=1)]


def _start_positions() -> list[dict]:
    positions = {
        "nothing_given": {},
        "offset": {
            "start_offset": "0900",
            "enqueued_time": at(0),
            "is_inclusive": False,
        },
        "huge_offset": {"start_offset": "9" * 25},
        "unreadable_offset": {"start_offset": "latest", "seq_no": 9},
        "time": {"enqueued_time": at(DAY), "seq_no": 9, "is_inclusive": False},
    }
    return [
        {"subscription_name": name, **position} for name, position in positions.items()
    ]
