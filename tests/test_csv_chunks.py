"""Tests for parallel chunked CSV reads. All records are synthetic, some deliberately malformed."""

import csv
import gzip
import random
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.csv
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from ridegauge.kernels.csv_records import in_quotes_after, parse_fields_permissive
from ridegauge.plans import loading, storage, streams
from ridegauge.runtime import CSV_CHUNK_BYTES, clone_session
from ridegauge.sources.csv_chunks import load_in_chunks, validate_in_chunks
from ridegauge.sources.csv_files import read_csv, write_csv
from ridegauge.sources.extracts import load_table
from ridegauge.streaming import feeds
from tests.builders import (
    make_arrow_table,
    at,
    list_data_files,
    deliver,
    stop,
    table,
    values,
)

CSV_SCHEMA = StructType().add("a", "string").add("n", "integer").add("b", "string")
ALPHABET = [
    '"',
    '"',
    ",",
    "\n",
    "\n",
    "\r\n",
    " ",
    "\\",
    "#",
    "\0",
    "\ufeff",
    "\uffff",
    "a",
    "🚕",
]


def format_csv_field(text: str | None) -> str:
    must_quote = text == "" or set(text or "") & set('",\r\n')
    return '"{}"'.format(text.replace('"', '""')) if must_quote else text or ""


def generate_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_text() -> str | None:
        return rng.choice(
            [None, *("".join(rng.choices(ALPHABET, k=k)) for k in range(9))]
        )

    return [(random_text(), row_id, random_text()) for row_id in range(count)]


def to_csv_bytes(rows: list[tuple], newline: str = "\n") -> bytes:
    return newline.join(
        [
            "a,n,b",
            *(f"{format_csv_field(a)},{n},{format_csv_field(b)}" for a, n, b in rows),
        ]
    ).encode()


def load(
    spark, tmp_path, content: bytes, chunk_bytes: int, schema: StructType = CSV_SCHEMA
):
    (tmp_path / "one.csv").write_bytes(content)
    return load_in_chunks(
        spark, f"{tmp_path}/one.csv", schema, f"{tmp_path}/table", chunk_bytes
    )


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


def write_trips_csv(path: Path, *trip_ids: object) -> None:
    path.parent.mkdir(exist_ok=True)
    trips = ({"trip_id": str(trip_id), "city": "New\nAlby"} for trip_id in trip_ids)
    pyarrow.csv.write_csv(make_arrow_table("trips", *trips), path)


@pytest.fixture
def chunking_spark(spark):
    """Return a session with a CSV chunk size small enough to split a file of a few dozen trips."""
    session = clone_session(spark)
    session.conf.set(CSV_CHUNK_BYTES.setting, 1_000)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def test_record_boundaries_match_stdlib_parser():
    lines = [
        "".join(line) for size in range(7) for line in product('",a', repeat=size)
    ] * 3
    random.Random(0).shuffle(lines)
    reader = csv.reader(f"{line}\n" for line in lines)
    expected_end_lines = [reader.line_num for _ in reader][:-1]
    quote_states = in_quotes_after(pa.array(lines, pa.binary()), False)
    assert [
        line_num
        for line_num, in_quotes in enumerate(quote_states[:-1], 1)
        if not in_quotes
    ] == expected_end_lines


@pytest.mark.parametrize(
    ("count", "chunk_bytes", "newline"),
    [(3, 1, "\n"), (30, 17, "\r\n"), (3000, 4096, "\n"), (3000, 10**9, "\n")],
)
def test_records_round_trip_at_any_chunk_size(
    spark, tmp_path, count, chunk_bytes, newline
):
    session = clone_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = [("two\nlines", -1, "🚕"), *generate_rows(count, chunk_bytes)]
    assert (
        collect_sorted(
            load(session, tmp_path, to_csv_bytes(rows, newline), chunk_bytes)
        )
        == rows
    )


def test_field_with_embedded_csv_can_span_multiple_chunks(spark, tmp_path):
    embedded_csv = to_csv_bytes([("x", 7, "y")] * 40 + generate_rows(20, 1)).decode()
    rows = [
        ("first", 0, None),
        (embedded_csv, 1, embedded_csv),
        (embedded_csv, 2, ""),
        ("last", 3, None),
    ]
    assert collect_sorted(load(spark, tmp_path, to_csv_bytes(rows), 100)) == rows


def test_header_and_quote_state_are_handled_per_file(spark, tmp_path):
    rows = generate_rows(90, 2)
    input_dir = tmp_path / "extract"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        "\ufeff".encode() + to_csv_bytes(rows[:30]) + b"\n\n"
    )
    (input_dir / "b.csv").write_bytes(to_csv_bytes(rows[30:60]))
    (input_dir / "c.csv.gz").write_bytes(gzip.compress(to_csv_bytes(rows[60:])))
    (input_dir / "d.csv").write_bytes(to_csv_bytes([]))
    (input_dir / "e.csv").touch()
    assert (
        collect_sorted(
            load_in_chunks(spark, str(input_dir), CSV_SCHEMA, f"{tmp_path}/table", 200)
        )
        == rows
    )


def test_parsed_values_match_single_task_reader(spark, tmp_path):
    schema = StructType.fromDDL(
        "text string, moment timestamp, amount double, day date"
    )
    content = b"""TEXT,moment,amount,day
5" of rain,2024-01-01 10:00:00,1e3,2024-02-29
"a ""b""
c",2024-01-01T10:00:00.000123+05:30,"-0.5",

 padded ,2024-01-01,,
"",2024-01-01T10:00:00Z,-Infinity,
\xff,2024-01-01 10:00,3,
"""
    actual = values(load(spark, tmp_path, content, 40, schema))
    assert actual == values(read_csv(spark, f"{tmp_path}/one.csv", schema))
    assert len(actual) == 5 and actual[2][:3] == ('5" of rain', at("10:00"), 1000)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"a,b,n\nx,1,y\n", "header"),
        (b"a,n,b\nx,one,y\n", "unreadable n"),
        (b"a,n,b\nx,1\n", "Expected 3 columns"),
        (b'a,n,b\nx,1,"y\nx,2,y\nx,3,y\n', "ends within a quoted field"),
    ],
)
def test_load_fails_on_malformed_file(spark, tmp_path, content, complaint):
    with pytest.raises(Exception, match=complaint):
        load(spark, tmp_path, content, 10)


def test_large_extract_is_split_across_tasks_and_matches_unchunked_read(
    spark, data_dir, tmp_path
):
    cancellations_df = load_table(spark, data_dir, "cancellations").replace(
        "price", 'too\n"dear",\n'
    )
    write_csv(cancellations_df.coalesce(1), f"{tmp_path}/cancellations.csv")
    session = clone_session(spark)
    session.conf.set(CSV_CHUNK_BYTES.setting, 20_000)
    unchunked_df, chunked_df = (
        load_table(s, str(tmp_path), "cancellations") for s in (spark, session)
    )
    assert len(unchunked_df.inputFiles()) == 1 and len(chunked_df.inputFiles()) > 4
    assert values(chunked_df) == values(unchunked_df) == values(cancellations_df)


def test_chunked_load_writes_data_dir_with_non_finite_values_nulled(spark, tmp_path):
    trips_df = table(
        spark, "trips", {"city": "New\nAlby"}, {"fare_amount": float("nan"), "city": ""}
    )
    write_csv(trips_df.coalesce(1), f"{tmp_path}/trips.csv")
    for _ in range(2):
        loading.load_csv_chunked(
            spark, str(tmp_path), f"{tmp_path}/out", chunk_bytes=100
        )
    stored_df = load_table(spark, f"{tmp_path}/out", "trips")
    assert values(stored_df, "city", "fare_amount") == [("", None), ("New\nAlby", None)]
    assert len(list_data_files(tmp_path / "out")) > 1


def test_field_count_validation_matches_stdlib_parser():
    lines = [
        "".join(line) for size in range(1, 8) for line in product('",a', repeat=size)
    ]
    lines = [
        line
        for line in lines
        if not in_quotes_after(pa.array([line], pa.binary()), False)[0]
    ]
    parsed_rows = parse_fields_permissive(
        pa.array(lines, pa.binary()), ["x", "y"]
    ).to_pylist()
    for row, fields in zip(parsed_rows, csv.reader(lines), strict=True):
        assert row["_fits"] == (len(fields) == 2)
        expected = fields if row["_fits"] else ["", ""]
        assert [(row[name] or b"").decode() for name in "xy"] == expected


@pytest.mark.parametrize("chunk_bytes", [23, 10**9])
def test_malformed_records_are_quarantined_with_raw_text_and_location(
    spark, tmp_path, chunk_bytes
):
    malformed_records = {
        "x,1": "wrong_field_count",
        '"long enough\nto reach over\nseveral chunks",1,y,z': "wrong_field_count",
        'x,1,"stray\nx,2,y\n"quotes,3,y': "wrong_field_count",
        "x,1,bare\rreturn": "wrong_field_count",
        "x,one,y": "unreadable_n",
        "x,99999999999,y": "unreadable_n",
    }
    rows = generate_rows(12, 3)
    path = tmp_path / "one.csv"
    trailing_records = to_csv_bytes(rows[6:]).partition(b"\n")[2]
    path.write_bytes(
        content := b"\n".join(
            [
                to_csv_bytes(rows[:6]),
                *map(str.encode, malformed_records),
                trailing_records,
            ]
        )
    )
    result = validate_in_chunks(
        spark, str(path), CSV_SCHEMA, f"{tmp_path}/table", chunk_bytes
    )
    assert collect_sorted(result.accepted) == rows
    assert values(result.quarantined, "record", "reason") == sorted(
        malformed_records.items()
    )
    for row in result.quarantined.collect():
        assert urlparse(row.file_path).path == str(path)
        assert (
            0
            <= content.index(f"\n{row.record}\n".encode()) - row.chunk_start
            < chunk_bytes
        )


def test_screened_load_writes_data_dir_with_only_valid_trips(spark, tmp_path):
    write_trips_csv(path := tmp_path / "trips.csv", 1, 2)
    path.write_bytes(path.read_bytes() + b"3,cut off")
    loading.load_csv_screened(spark, str(tmp_path), f"{tmp_path}/out")
    assert values(load_table(spark, f"{tmp_path}/out", "trips"), "trip_id") == [
        "1",
        "2",
    ]


def test_converted_extract_is_cached_until_source_changes(chunking_spark, tmp_path):
    def load_and_get_cache_dir(expected_count: int) -> Path:
        trips_df = load_table(clone_session(chunking_spark), str(tmp_path), "trips")
        assert trips_df.count() == expected_count
        return Path(urlparse(trips_df.inputFiles()[0]).path).parent

    write_trips_csv(tmp_path / "trips.csv", *range(20))
    assert (first_dir := load_and_get_cache_dir(20)) == load_and_get_cache_dir(20)
    (first_dir / "_SUCCESS").unlink()
    assert (second_dir := load_and_get_cache_dir(20)) != first_dir
    write_trips_csv(tmp_path / "trips.csv", *range(21))
    assert load_and_get_cache_dir(21) not in (first_dir, second_dir)


def test_stream_reads_large_files_in_chunks_exactly_once(
    chunking_spark, tmp_path, monkeypatch
):
    def run_stream() -> list:
        totals_df = streams.stream_hourly_demand(
            chunking_spark, str(tmp_path), f"{tmp_path}/out"
        )
        return values(totals_df, "city", "requests")

    def fail_after_load(*args, **kwargs):
        stop(load_in_chunks(*args, **kwargs))

    staging_dir = tmp_path / "out/hourly_demand/staged"
    write_trips_csv(tmp_path / "trips.csv/first [1] 100%.csv", *range(30))
    assert run_stream() == [("New\nAlby", 30)]
    assert len(initial_files := list_data_files(staging_dir)) > 3
    write_trips_csv(tmp_path / "trips.csv/second.csv", 30, 31)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(feeds, "load_in_chunks", fail_after_load)
        run_stream()
    files_after_failure = list_data_files(staging_dir)
    assert run_stream() == [("New\nAlby", 32)]
    assert initial_files < files_after_failure == list_data_files(staging_dir)


def test_new_trips_file_is_read_incrementally_in_chunks(chunking_spark, tmp_path):
    def upsert_and_count() -> int:
        return storage.upsert_trips(
            chunking_spark, str(tmp_path), f"{tmp_path}/out"
        ).count()

    deliver(tmp_path, "trip_updates")
    write_trips_csv(tmp_path / "trips.csv/first.csv", "a")
    assert upsert_and_count() == 1
    write_trips_csv(new_file := tmp_path / "trips.csv/second.csv", *range(30))
    assert upsert_and_count() == 31
    new_trips_df = load_table(
        chunking_spark, str(tmp_path), "trips", file_paths=[f"file:{new_file}"]
    )
    assert new_trips_df.count() == 30 and len(new_trips_df.inputFiles()) > 3
