"""A small synthetic dataset of edge cases, including deliberately corrupted rows.

Timestamps are drawn from a short list so that ties and exact boundary values are common. Keys are
skewed: one document, one log entry and one probe cycle each make up about a third of their table.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support.rows import (
    at,
    dest_name,
    reference_value,
    source_name,
    to_tagged_value,
    write_parquet,
)
from tidemark.functions.instants import EPOCH
from tidemark.sources import tables

MICROSECOND = timedelta(microseconds=1)

# "Aa" and "BB" have the same path hash, so these eight paths always fall in the same bucket.
COLLIDING_PATHS = [
    "parcels/" + "".join(parts) for parts in itertools.product(["Aa", "BB"], repeat=3)
]
PATHS = [
    *COLLIDING_PATHS,
    *[f"parcels/p{number}" for number in range(40)],
    *[f"notes/n{number}" for number in range(3)],
    "parcels/P1",
    "parcels/p1 ",
    "parcels/caf\u00e9",
    "parcels/cafe\u0301",
    "parcels/\U0001f4e6",
    "parcels/\uff61",
    'parcels/100%s, "done"\n',
    "parcels/" + "long" * 300,
    "parcels/my_ShadowJournal",
    "parcels/_ShadowJournal",
    "parcels/p1/scans/s1",
    "parcels/p1/_ShadowJournal/entry",
    "Parcels/p1",
    "accounts/gone/parcels/p1",
    "accounts/parcels",
    "depots/d1",
    "documents/documents",
    "documents/d1/documents/d2",
    "_ShadowJournal/old",
    "_ShadowJournal/old/parcels/p1",
]
BAD_NAMES = [
    "",
    None,
    "parcels/p1",
    "projects/oldhome/databases/main/Documents/parcels/p1",
]

# Minute offsets around the sync start, the read times, the export and the end of monitoring.
_MINUTES = (-15, -10, 0, 1, 2, 20, 50, 80, 110, 135, 228, 230, 470, 500)
TIMES = [
    at(60 * minute) + micros * MICROSECOND
    for minute in _MINUTES
    for micros in (-1, 0, 0, 1, 999_500)
]
_EXTREME_TIMES = [datetime(year, 1, 2, tzinfo=UTC) for year in (1, 9999)]
EDGE_CASE_TIMES = [
    None,
    EPOCH,
    EPOCH - MICROSECOND,
    EPOCH + MICROSECOND,
    *_EXTREME_TIMES,
]

FIELD_NAMES = [
    "a",
    "b",
    "",
    "a/b",
    "~1",
    "mapValue",
    "referenceValue",
    "\uff61",
    "\U0001f4e6",
    'q"',
]
SCALARS = [
    None,
    True,
    False,
    1,
    -(2**63),
    1.0,
    0.0,
    -0.0,
    1e-310,
    "",
    "caf\u00e9 \U0001f4e6\n",
    '{"referenceValue":"not a reference"}',
    source_name("depots/d1"),
    ("doubleValue", "NaN"),
    ("doubleValue", "-Infinity"),
    ("timestampValue", "2026-01-02T03:04:05.5Z"),
    ("timestampValue", "2026-01-02T03:04:05.500000000Z"),
    ("timestampValue", "1969-12-31T23:59:59.000000001Z"),
    ("timestampValue", "0001-01-01T00:00:00Z"),
    ("geoPointValue", {"longitude": 2, "latitude": -1.5}),
    ("bytesValue", "+/8="),
    ("bytesValue", ""),
    ("referenceValue", dest_name("depots/d1")),
    ("referenceValue", "projects/third/databases/main/documents/depots/d1"),
    reference_value("depots/dangling"),
]

MESSAGES = [
    None,
    "retry op=WRITE lag=5 source=live",
    "migration_metric: doc_count source=live op=write",
    "MIGRATION_METRIC: doc_co",
    "MIGRATION_METRIC: doc_count source=live op=WRITE",
    "MIGRATION_METRIC: doc_count source=live op=NOOP_DELETE op=WRITE lag=7",
    "MIGRATION_METRIC: doc_count source=live op=",
    "MIGRATION_METRIC: doc_counter resource=live\u00e9 op=\u00e9 op=X",
    "MIGRATION_METRIC: doc_count source=Live source=live op=WRITE",
    "MIGRATION_METRIC: doc_count op=WRITE",
    "[w1]\nMIGRATION_METRIC: lag_ms source=backfill lag={lag} ",
    "MIGRATION_METRIC: lag_ms source=live lag={lag}",
    "MIGRATION_METRIC: lag_ms source=live lag=00{lag}",
    "MIGRATION_METRIC: lag_ms source=live lag=-{lag}",
    "MIGRATION_METRIC: lag_ms source=live lag=\u0663 lag={lag}",
    "MIGRATION_METRIC: potential_lag_ms source=live lag={lag}",
    "MIGRATION_METRIC: doc_count source=live op=WRITE MIGRATION_METRIC: lag_ms lag={lag}",
]
LAGS = [0, 99, 100, 349, 350, 5099, 5100, 10_000, 10_001, 10**9 - 1, 10**9, 2**62]

LINE_TIMES = [
    "2026-03-10T08:10:00Z",
    "2026-03-10T08:10:00.000000001Z",
    "2026-03-10T10:10:00.000000001+02:00",
    "2026-03-10T02:40:00.000000002-05:30",
    "2026-03-10T09:00:00.5Z",
    "2026-03-10T09:00:00.500-00:00",
    "2026-03-11T08:59:00.499999999+23:59",
    "1969-12-31T23:59:59.25Z",
]
BAD_LINE_TIMES = [
    None,
    "",
    17,
    "2026-02-30T10:00:00Z",
    "2026-03-10T24:00:00Z",
    "2026-03-10T09:00:60Z",
    "2026-03-10T09:00:00",
    "2026-03-10T09:00:00.Z",
    "2026-03-10T09:00:00.1234567890Z",
    "2026-03-10T09:00:00Z\n",
]
LINE_CORRUPTION_TEMPLATES = [
    "{line} x",
    "{line}{line}",
    "{line},{line}",
    "[{line}]",
    "{line}]",
    " {line}\t",
    "",
    "null",
]

REQUEST_LINES = [
    "a=insert",
    "a=delete",
    "b=update",
    "=insert",
    "c=insert==",
    " a=update",
    "\u0085=delete",
]
BAD_REQUEST_LINES = [
    "",
    "a=",
    "=",
    "a==insert",
    "a=b=insert",
    "a=INSERT",
    "a=insert x",
    "insert",
]

EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, "
    "event_type string, value double, props string"
)


def write_data_set(data_dir: Path, seed: int = 0) -> None:
    """Generate every input table and write it to ``data_dir`` as Parquet."""
    generator = _DataGenerator(seed)
    source_rows, destination_rows = generator.exports()
    rows_by_table = {
        tables.CHANGE_EVENTS: generator.change_events(),
        tables.SCAN_RESPONSES: generator.scan_responses(),
        tables.SOURCE_DOCS: source_rows,
        tables.DEST_DOCS: destination_rows,
        tables.DEST_JOURNAL: generator.journal(),
        tables.EVENT_LINES: generator.event_lines(),
        tables.SINK_LOGS: generator.sink_logs(),
        tables.METRIC_POINTS: generator.metric_points(),
        tables.PROBE_CYCLES: [
            (cycle, at(60 * cycle), 1 + cycle % 5) for cycle in range(9)
        ],
        tables.PROBE_POLLS: generator.probe_polls(),
        tables.OP_REQUESTS: generator.op_requests(),
        tables.Table("events", EVENTS_SCHEMA): generator.events(),
    }
    for table, rows in rows_by_table.items():
        generator.shuffle(rows)
        write_parquet(Path(table.path_in(data_dir)), table.schema, rows)


class _DataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def path(self) -> str:
        return "parcels/p0" if self.random() < 1 / 3 else self.choice(PATHS)

    def name(self) -> str | None:
        return self.mostly([source_name(self.path())], BAD_NAMES)

    def value(self, depth: int) -> dict:
        match self.randrange(10 if depth < 3 else 7):
            case 0:
                return {}
            case 1 | 2:
                return to_tagged_value(reference_value(self.path()))
            case 7:
                values = [self.value(depth + 1) for _ in range(self.randrange(3))]
                return {"arrayValue": {"values": values} if values else {}}
            case 8 | 9:
                nested_fields = self.fields(depth + 1)
                return {"mapValue": {"fields": nested_fields} if nested_fields else {}}
            case _:
                return to_tagged_value(self.choice(SCALARS))

    def fields(self, depth: int = 0) -> dict:
        return {
            name: self.value(depth)
            for name in self.sample(FIELD_NAMES, self.randrange(5))
        }

    def spelled(self, document: object) -> str:
        json_text = json.dumps(
            document,
            sort_keys=self.random() < 0.5,
            ensure_ascii=self.random() < 0.5,
            separators=self.choice([(",", ":"), (" ,\t", " : ")]),
        )
        return (
            json_text.replace("/", "\\/").replace("V", "\\u0056")
            if self.random() < 0.2
            else json_text
        )

    def edited(self, fields: dict) -> dict:
        name = self.choice([*fields, *fields, "added"])
        nested_fields = fields.get(name, {}).get("mapValue", {}).get("fields")
        value = (
            {"mapValue": {"fields": self.edited(nested_fields)}}
            if nested_fields
            else self.value(1)
        )
        return {**fields, name: value}

    def document(self) -> tuple:
        fields_json = self.mostly([self.spelled(self.fields(2))], [None, "{}"])
        return (
            self.name(),
            fields_json,
            self.choice(TIMES),
            self.mostly(TIMES, EDGE_CASE_TIMES),
        )

    def exports(self) -> tuple[list, list]:
        source = {path: self.fields() for path in PATHS}
        destination = {
            path: self.mostly([doc], [self.edited(doc)]) for path, doc in source.items()
        }
        for documents in (source, destination):
            for path in self.sample(PATHS, 5):
                del documents[path]
        # Differences that naive checksums miss: swapped contents and a field moved into a map.
        fields_a = {"n": to_tagged_value(1)}
        fields_b = {"n": to_tagged_value(2)}
        source |= {"parcels/xAa": fields_a, "parcels/xBB": fields_b}
        destination |= {"parcels/xAa": fields_b, "parcels/xBB": fields_a}
        source["parcels/nest"] = {"a": to_tagged_value({}), **fields_a}
        destination["parcels/nest"] = {"a": to_tagged_value({"n": 1})}
        return tuple(
            [
                (
                    to_doc_name(path),
                    self.spelled(fields),
                    at(-9000),
                    self.mostly(TIMES, EDGE_CASE_TIMES[1:]),
                )
                for path, fields in documents.items()
            ]
            for to_doc_name, documents in (
                (source_name, source),
                (dest_name, destination),
            )
        )

    def change_events(self) -> list:
        rows = []
        for seq in self.sample(range(-1000, 10**12), 500):
            new_doc, old_doc = (
                self.mostly([self.document()], [None]) for _ in range(2)
            )
            payload = self.mostly(
                [(new_doc, old_doc), (new_doc, old_doc), (None, old_doc)],
                [None, (None, None)],
            )
            time = self.mostly(TIMES, EDGE_CASE_TIMES)
            event_id = f"event-{self.randrange(600)}"
            rows.append(
                (seq, event_id, "written", None, time, self.choice(TIMES), payload)
            )
        return rows

    def scan_responses(self) -> list:
        return [
            (
                seq,
                seq % 9,
                *self.choices(TIMES, k=2),
                self.mostly([self.document()], [None]),
            )
            for seq in range(120)
        ]

    def journal(self) -> list:
        digests = [
            hashlib.sha256(source_name(path).encode()).digest()
            for path in [*PATHS, "x/y"]
        ]
        keys = [
            base64.urlsafe_b64encode(digest).decode().rstrip("=") for digest in digests
        ]
        return [
            (key, self.mostly(TIMES, EDGE_CASE_TIMES))
            for key in keys
            if self.random() < 0.85
        ]

    def event_lines(self) -> list:
        def generate_document() -> object:
            well_formed_doc = {"fields": self.fields(2), "name": self.name()}
            return self.mostly([well_formed_doc], [7, {"name": 7}, []])

        rows = []
        for line_id in range(250):
            data = {
                "value": self.choice([generate_document(), generate_document(), None]),
                "oldValue": generate_document(),
            }
            event = {
                "id": self.mostly([f"line-{line_id}"], [None, 5, {"a": "b"}]),
                "time": self.mostly(LINE_TIMES, BAD_LINE_TIMES),
                "data": self.mostly([data], [None, "text", [data]]),
                "extra": {"time": "unrelated"},
            }
            line = self.spelled(event)
            truncated = line[: len(line) // 2]
            corrupted_lines = [
                None,
                truncated,
                *(template.format(line=line) for template in LINE_CORRUPTION_TEMPLATES),
            ]
            rows.append(
                (
                    line_id,
                    f"events-{line_id // 50}.jsonl",
                    self.mostly([line], corrupted_lines),
                )
            )
        return rows

    def sink_logs(self) -> list:
        rows = []
        for entry_id in range(500):
            template = self.choice(MESSAGES)
            time = self.choice(TIMES) + self.choice([0, 0, 10, 30]) * timedelta(
                seconds=1
            )
            service = self.mostly(["live-sink"], [None, "Live-Sink"])
            message = template and template.format(lag=self.choice(LAGS))
            instance = self.choice(["a", "b", None])
            rows.append((entry_id, time, at(0), service, instance, "INFO", message))
        duplicate_row = (
            -1,
            at(0),
            at(0),
            "live-sink",
            "a",
            "INFO",
            MESSAGES[-1].format(lag=3),
        )
        return rows + self.sample(rows, 40) + [duplicate_row] * 270

    def metric_points(self) -> list:
        counters = ["doc_count_write", "doc_count_noop_write"]
        metric_types = [
            *counters,
            "write_ops_count",
            "delete_ops_count",
            "read_ops_count",
        ]
        jobs = ["backfill", "backfill-2", "Backfill", "re-backfill", None]
        rows = [
            (
                series_id,
                metric_types[series_id % 5],
                self.choice(jobs),
                self.choice(["main", "Main", "", None]),
            )
            + (time, self.choice([None, 0, 3, 70, 2**62]))
            for series_id in range(20)
            for time in self.sample(sorted(set(TIMES)), 15)
        ]
        return rows + self.sample(rows, 40)

    def probe_polls(self) -> list:
        polls = {}
        for _ in range(200):
            cycle = self.choice([4, 4, 4, 0, 1, 2, 3, 5, 7, 99])
            polled_at = at(60 * cycle + self.choice([-5, 30, 60, 600, 600, 900]))
            polled_at -= self.randrange(2) * MICROSECOND
            probe_id = self.choice(["p", "P"]) + str(
                self.randrange(30 if cycle == 4 else 2)
            )
            times = self.mostly(TIMES, EDGE_CASE_TIMES), self.mostly(
                TIMES, EDGE_CASE_TIMES
            )
            polls[cycle, probe_id, polled_at] = (cycle, probe_id, polled_at, *times)
        return [*polls.values(), *self.sample([*polls.values()], 30)]

    def op_requests(self) -> list:
        rows = []
        for request_id in range(120):
            line_count = self.randrange(5)
            lines = [
                self.mostly(REQUEST_LINES, BAD_REQUEST_LINES) for _ in range(line_count)
            ]
            padding = self.choice(["", "\n", " \x00\r\n", "\u00a0"])
            body = padding + self.choice(["\n", "\r\n", "\r"]).join(lines) + padding
            rows.append(
                (request_id, self.choice(TIMES[:8]), self.mostly([body], [None]))
            )
        return rows

    def events(self) -> list:
        times = [
            time and time.replace(tzinfo=None)
            for time in [*TIMES[:3], *EDGE_CASE_TIMES[:4]]
        ]
        return [
            (self.randrange(2), self.choice(times), self.choice([None, *range(25)]))
            + (
                self.choice([None, "error", "view", "\u00e9"]),
                self.choice([None, 1.5, math.nan]),
            )
            + (self.choice([None, "{}"]),)
            for _ in range(300)
        ]
