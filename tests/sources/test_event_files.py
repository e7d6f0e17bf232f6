from tests.support.rows import event_line, create_df, collect_sorted_tuples
from tidemark.plans import ingest
from tidemark.sources.event_files import decode_event_lines, read_line_files
from tidemark.sources.tables import EVENT_LINES

VALID_LINE = event_line(
    "a/1", "2026-03-10T09:00:00.000000007Z", '{"z":{"doubleValue":-0.0}}'
)

# Synthetic event lines, most of them deliberately corrupted.
EXPECTED_STATUSES = {
    VALID_LINE: "write",
    f" {VALID_LINE}\r": "write",
    VALID_LINE.replace('"value"', '"oldValue"'): "delete",
    VALID_LINE.replace('{"id"', '{"time":"overruled","id"'): "write",
    VALID_LINE.replace("/documents/", "/"): "bad_name",
    '{"time":"2026-03-10T09:00:00Z","data":{"value":{"name":7}}}': "empty",
    '{"time":"2026-03-10T09:00:00Z","data":"text"}': "empty",
    '{"time":1773133200}': "bad_time",
    '{"time":null}': "no_time",
    '{"_seal":[1]}': "no_time",
    None: "unreadable",
    "": "unreadable",
    "null": "unreadable",
    VALID_LINE[:-1]: "unreadable",
    VALID_LINE + "}": "unreadable",
    VALID_LINE + VALID_LINE: "unreadable",
    f"[{VALID_LINE}]": "unreadable",
    f'{VALID_LINE},{{"_seal":"0"}}]': "unreadable",
    VALID_LINE.replace('"', "'"): "unreadable",
}


def test_line_must_be_exactly_one_json_object(spark):
    rows = [
        (line_id, "events.jsonl", text)
        for line_id, text in enumerate(EXPECTED_STATUSES)
    ]
    decoded_df = decode_event_lines(create_df(spark, EVENT_LINES.schema, rows))
    assert collect_sorted_tuples(decoded_df, "seq", "status") == list(
        enumerate(EXPECTED_STATUSES.values())
    )


def test_negative_zero_keeps_sign_in_integer_notation(spark):
    line = VALID_LINE.replace(
        "-0.0}", '-0 }, "e": {"doubleValue": 1e-0}, "s": {"stringValue": "-0}"}'
    )
    [(fields_json,)] = collect_sorted_tuples(
        decode_event_lines(create_df(spark, EVENT_LINES.schema, [(1, "f", line)])),
        "fields_json",
    )
    assert (
        fields_json
        == '{"z":{"doubleValue":-0.0},"e":{"doubleValue":1.0},"s":{"stringValue":"-0}"}}'
    )


def test_line_ids_are_sequential_across_files_and_partitions(spark, tmp_path):
    lines = [
        (name, f"{name} line {number}") for name in ("a", "b") for number in range(300)
    ]
    for name in ("b", "a"):
        (tmp_path / name).write_text(
            "".join(f"{text}\n" for file, text in lines if file == name)
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        actual = collect_sorted_tuples(read_line_files(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def test_directory_ingestion_is_idempotent(spark, tmp_path, store):
    events_dir = tmp_path / "events"
    events_dir.mkdir()
    (events_dir / "first.jsonl").write_text(f"{VALID_LINE}\n\n{VALID_LINE[:9]}\n")
    for _ in range(2):
        ingest.ingest_event_lines(read_line_files(spark, str(events_dir)), store)

    assert collect_sorted_tuples(
        store.read("changes"), "line_id", "rel_path", "nanos", "fields_json"
    ) == [(1, "a/1", 7, '{"z":{"doubleValue":-0.0}}')]
    assert collect_sorted_tuples(store.read("quarantine")) == [
        (2, "unreadable", "first.jsonl", ""),
        (3, "unreadable", "first.jsonl", VALID_LINE[:9]),
    ]
