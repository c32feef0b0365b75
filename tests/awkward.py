"""Synthetic edge-case rows that test the boundary conditions of the rules."""

import json
import random
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    activity,
    timestamp_at,
    make_delivery,
    make_event,
    make_line,
    make_payload_line,
    text_line,
)

EVENT_TIME_CASES = [
    "2026-03-08T02:30:00Z",
    "2026-03-01T01:00:00+0200",
    "2026-03-01T23:00:00-08",
    "2026-03-01T10:00:00-0000",
    "2026-03-01T10:00:00+00:00",
    "2026-03-01T23:59:59.999999-03:30",
    "2026-03-01T10:00:00.5Z",
    "2026-03-01T10:00:00.1234567Z",
    "2026-03-01T10:00:00.5+0200",
    "2026-03-01T10:00:00",
    "2026-03-01t10:00:00z",
    "2026-03-01T10:00:00Z\n",
    " 2026-03-01T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-02-30T00:00:00Z",
    "2026-13-99T99:99:99Z",
    "1969-12-31T23:59:59Z",
    "",
    None,
]

FIELD_OVERRIDES = [
    *({"event_time": time} for time in EVENT_TIME_CASES),
    *(
        {"event_name": name}
        for name in (" LOGIN ", "click", "\tlogin", "login ", "", None)
    ),
    *({"platform": platform} for platform in (" WEB ", "desktop", "web\n", None)),
    *({"session_id": session_id} for session_id in ("", "  ", "\t", None, 'q"\\é🙂')),
    *({"user_id": user_id} for user_id in (0, -1, None, 2**63 - 1)),
    *({"schema_version": version} for version in (0, 2, 3, None)),
    {"user_id": None, "platform": None},
]

PAYLOADS = [
    None,
    "null",
    "[]",
    "0",
    '"{\\"plan\\":\\"pro\\"}"',
    '{ "amount" : 12.125, "currency": "USD", "plan": "pro" }',
    '{"amount":-0.005,"currency":"usd","plan":1}',
    '{"amount":10000000000,"currency":null,"plan":"basic"}',
    '{"amount":"9.99","currency":"USD","plan":"team","Method":"email"}',
    '{"amount":1.5e1,"currency":"USD","plan":"pro","method":" Email","success":"true"}',
    '{"feature_name":"notes","action":"create","duration_ms":812.0,"object_type":"note"}',
    '{"feature_name":7,"action":null,"duration_ms":"5","success":false}',
    '{"feature_name":"\\u00fcber","action":"VIEW","duration_ms":9223372036854775808}',
    '{"nested":{"feature_name":"notes"},"tags":[1,{"a":null}],"duration_ms":-40}',
    '{"sent_at":1772445600.125,"duration_ms":1500.0}',
]

# Deliberately corrupted JSON.
MALFORMED_JSON = [
    '{"plan":"pro"',
    '{"plan":"pro"} tail',
    "{'plan':'pro'}",
    "{},{}",
    "",
    "words",
]

# Gaps in seconds, on either side of each threshold used by the reports.
GAPS = [0, 0, 0, 1, 2, 3, 59, 60, 30 * MINUTE, 30 * MINUTE + 1, HOUR, DAY]


def make_raw_lines() -> list[dict]:
    valid_line = make_line("glued")["raw_line"]
    # Deliberately corrupted lines.
    texts = [
        *MALFORMED_JSON,
        *(
            "   ",
            "\t",
            "null",
            "5",
            "{}",
            f"[{valid_line}]",
            valid_line[:-1],
            valid_line[:40],
        ),
        *(
            valid_line + valid_line,
            valid_line + " x",
            valid_line + ',"more":1',
            f"  {valid_line}  ",
        ),
        valid_line.replace("glued", "\\u0065scaped").replace(
            '"properties"', '"propertie\\u0073"'
        ),
    ]
    type_mismatches = [
        {"user_id": value} for value in ("7", 7.0, 2**63, True, [7], {"id": 7})
    ]
    return [
        *(text_line(text) for text in texts),
        text_line("  ", landed=3),
        *(
            make_line(f"field-{n}", **overrides)
            for n, overrides in enumerate([*FIELD_OVERRIDES, *type_mismatches])
        ),
        *(
            make_payload_line(f"payload-{n}", payload or "null")
            for n, payload in enumerate(PAYLOADS)
        ),
        *(
            make_line(event_id)
            for event_id in ("a", " a", "A", "", " ", None, 12, ["x"])
        ),
        make_line("copies", 100, landed=1),
        make_line("copies", 50, landed=2, platform="web"),
        make_line("copies", 50, landed=2, platform="android"),
        make_line("copies", 50, landed=2, platform="android", properties=None),
        make_line("copies", 0, user_id=None),
        make_line("extra members", _seal="x", _pair=1, _trouble=[]),
    ]


def deliveries() -> list[dict]:
    rows = [
        *(
            make_delivery(0, f"field-{n}", **overrides)
            for n, overrides in enumerate(FIELD_OVERRIDES)
        ),
        *(
            make_delivery(0, f"payload-{n}", event_name="purchase", properties=payload)
            for n, payload in enumerate([*PAYLOADS, *MALFORMED_JSON])
        ),
        *(
            make_delivery(0, f"delay-{delay}", delay=delay)
            for delay in (-DAY, HOUR, HOUR + 0.001, 72 * HOUR, 72 * HOUR + 0.001)
        ),
        make_delivery(0, "invalid first", user_id=None),
        make_delivery(0, "invalid first"),
        make_delivery(0, "late first", delay=9 * DAY),
        make_delivery(0, "late first", 9 * DAY),
        make_delivery(0, "reused", event_time="2026-03-01T10:00:00.5Z"),
        make_delivery(0, "reused", schema_version=2, platform="web"),
        make_delivery(0, "reused"),
        make_delivery(0, "stored"),
        make_delivery(0, "tangle-0", DAY),
        make_delivery(0, "extends", -9 * DAY, session_id="t0", user_id=1),
    ]
    # The last delivery follows the entire sample feed, so streams receive it in a later batch.
    return [
        *({**row, "delivery_id": index - len(rows)} for index, row in enumerate(rows)),
        make_delivery(
            5_000, "reused", 80 * DAY, event_name="purchase", properties='{"amount":5}'
        ),
    ]


def make_interleaved_events(count: int = 700, seed: int = 1) -> list[dict]:
    """Generate events for a few users with interleaved, shared sessions and tied timestamps."""
    rng = random.Random(seed)
    event_names = ["signup", "login", "logout", "purchase", *["feature_use"] * 5]
    elapsed_by_user = dict.fromkeys([-1, 0, 1, 2, 3], 0)
    rows = []
    for index in rng.sample(range(count), count):
        user_id = rng.choice([*elapsed_by_user, 1, 1])
        elapsed_by_user[user_id] += rng.choice(GAPS)
        payload = {
            "feature_name": rng.choice(
                ["checkout", "notes", "search", "start", "bought"]
            ),
            "action": rng.choice(["create", "delete", "view"]),
            "object_type": "note",
            "object_id": f"note_{rng.randrange(30)}",
            "plan": rng.choice(["basic", "pro"]),
        }
        second = elapsed_by_user[user_id]
        session_id = rng.choice([f"t{second // DAY}", f"t{second // DAY}", "undefined"])
        rows.append(
            make_event(
                f"tangle-{index}",
                second,
                rng.choice(event_names),
                user_id=user_id,
                session_id=session_id,
                platform=rng.choice(["web", "web", "ios"]),
                properties_json=rng.choice(
                    [json.dumps(payload)] * 60 + [None] * 10 + PAYLOADS + MALFORMED_JSON
                ),
            )
        )
    return rows


def make_login_attempts(count: int = 300, seed: int = 2) -> list[tuple[int, str, dict]]:
    """Generate mostly failed logins, in streaks that end on either side of each threshold."""
    rng = random.Random(seed)
    seconds = accumulate(rng.choice(GAPS + GAPS[:6] * 3) for _ in range(count))
    outcomes = [True, False, False, False, "true"]
    return [(second, "login", {"success": rng.choice(outcomes)}) for second in seconds]


def make_stored_events() -> list[dict]:
    week = 168 * HOUR

    def make_user_events(
        user_id: int, *steps: tuple[int, str, dict | None]
    ) -> list[dict]:
        user_fields = {"user_id": user_id, "session_id": f"own-{user_id}"}
        return [
            make_event(f"u{user_id}-{n:03}", *step, **user_fields)
            for n, step in enumerate(steps)
        ]

    search = {"feature_name": "search"}
    checkout = {"feature_name": "checkout"}
    return [
        make_event("stored"),
        *make_interleaved_events(),
        *make_user_events(
            11,
            (0, "signup", None),
            (DAY, "feature_use", search),
            (week, "purchase", None),
        ),
        *make_user_events(12, (0, "signup", None), (DAY + 1, "feature_use", search)),
        *make_user_events(
            13,
            (0, "feature_use", search),
            *((week + n, "purchase", {}) for n in (0, 1)),
        ),
        *make_user_events(
            14, (5, "feature_use", checkout), (5 + 30 * MINUTE, "purchase", None)
        ),
        *make_user_events(
            15, (5, "feature_use", checkout), (6 + 30 * MINUTE, "purchase", None)
        ),
        *make_user_events(
            16, *((HOUR - 30 + 2 * n, "feature_use", search) for n in range(35))
        ),
        *make_user_events(
            17, (HOUR - 1, "login", None), (2 * HOUR - 1, "logout", None)
        ),
        *make_user_events(
            18,
            *(
                (9, name, None)
                for name in ("login", "feature_use", "purchase", "logout")
            ),
        ),
        *make_user_events(
            19,
            *(
                (9, name, None)
                for name in ("login", "purchase", "feature_use", "logout")
            ),
        ),
        *make_user_events(20, *make_login_attempts()),
    ]


def make_activity_rows() -> list[dict]:
    gap = 30 * MINUTE
    rows = [
        *(activity(0, second) for second in (0.5, 0.5, gap + 0.5, 2 * gap + 0.500001)),
        *(
            activity(0, 14 * HOUR + second, session_id=" ")
            for second in (-5, 5, HOUR, DAY)
        ),
        activity(0, 14 * HOUR + gap, event_name="unknown"),
        activity(0, 5 * DAY + 16.5 * HOUR + 0.999999, session_id="kept"),
        activity(0, logged_at=None),
        activity(0, user_id=None, event_name=None),
        activity(
            0, event_name=" Purchase ", amount=Decimal("-0.50"), plan_name='a "b"\\\n'
        ),
        activity(
            0, event_name="purchase", amount=Decimal("120.00"), signup_method="email"
        ),
        activity(0, event_name="feature_use", feature_name="notes"),
        activity(0, event_name="feature_use", feature_name="Notes", object_no=3),
        activity(
            0,
            event_name="feature_use",
            feature_name="profile",
            object_no=-3,
            duration_ms=0,
        ),
    ]
    return [{**row, "log_id": -1 - index} for index, row in enumerate(rows)]


def erasure_requests() -> list[dict]:
    requests = [(11, DAY), (11, 0), (12, -1), (None, DAY), (999, DAY), (1, 3 * DAY)]
    return [
        {
            "request_id": -1 - index,
            "user_id": user_id,
            "requested_at": timestamp_at(second),
        }
        for index, (user_id, second) in enumerate(requests)
    ]


def copy_tables_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the tables from `source` to `target`, appending their edge-case rows."""
    edge_cases = {
        "event_lines": make_raw_lines(),
        "event_feed": deliveries(),
        "event_history": make_stored_events(),
        "app_log": make_activity_rows(),
        "erasure_requests": erasure_requests(),
        "feature_catalog": [],
    }
    for name, rows in edge_cases.items():
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target / f"{name}.parquet")
