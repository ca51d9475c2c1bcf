"""Tests that streaming jobs match batch results despite late data, restarts and batch replays."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from aeromart import schemas
from aeromart.streaming import facts, tables, totals
from aeromart.streaming.feeds import StreamConfig, read_file_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    at,
    files_read,
    create_df,
    sort_rows,
    count_parquet_rows,
    collect_sorted,
)

TABLES = generate_edge_case_tables()


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on out-of-order rows, with a restart and a batch replay."""
    checkpoint_dir = tmp_path / "checkpoint"

    def run_with_restart(start_query, **source_schemas):
        for attempt in range(2):
            streams = []
            for name, schema in source_schemas.items():
                rows = random.Random(1).sample(TABLES[name], len(TABLES[name]))
                (tmp_path / name).mkdir(exist_ok=True)
                for file_index in ([0], [1, 2])[attempt]:
                    arrow_table = create_arrow_table(rows[file_index::3], schema)
                    pq.write_table(
                        arrow_table, tmp_path / name / f"{file_index}.parquet"
                    )
                streams.append(
                    read_file_stream(spark, tmp_path / name, schema, files_per_batch=1)
                )
            query = start_query(*streams, StreamConfig(str(checkpoint_dir)))
            query.awaitTermination()
            if attempt == 0:
                # Simulate a crash after processing the batch but before the checkpoint commit.
                (checkpoint_dir / "commits/0").unlink()
                (checkpoint_dir / "commits/.0.crc").unlink()
        assert [progress["batchId"] for progress in query.recentProgress] == [0, 1, 2]

    return run_with_restart


def test_rows_scanned_per_batch_stay_bounded_as_fact_table_grows(
    spark, tmp_path, monkeypatch
):
    fact_table = facts.StreamingFactTable(spark, str(tmp_path))
    scanned_row_counts = []
    flight_attrs = ("AAA", "BBB", at("2024-01-01"), 1, 5000, "Economy")
    for batch_id in range(6):
        flight_ids = [batch_id << 16 | offset for offset in range(100)]
        booking_rows = [
            (batch_id, at("2023-01-01"), n, 1, 1)
            for n in (0, flight_ids[1], flight_ids[1] + (1 << 16))
        ]
        flights_df = create_df(
            spark,
            [(flight_id, *flight_attrs) for flight_id in flight_ids],
            schemas.FLIGHT,
        )
        bookings_df = create_df(spark, booking_rows, schemas.BOOKING)
        for _ in range(2):
            with files_read(monkeypatch, tmp_path) as scanned_files:
                fact_table.add(flights_df, bookings_df, f"batch{batch_id}")
            scanned_row_counts.append(count_parquet_rows(scanned_files))
    assert (fact_table.read().count(), fact_table.waiting().count()) == (17, 1)
    assert max(scanned_row_counts) <= 210


def test_streaming_sessions_match_batch_result(spark, run, tmp_path):
    table = totals.SessionTable(spark, str(tmp_path / "table"))
    run(
        lambda stream, config: totals.maintain_sessions(stream, table, config),
        bookings=schemas.BOOKING,
    )
    events = [
        (customer_id, time, seats or 0)
        for _, time, _, customer_id, seats in TABLES["bookings"]
    ]
    sessions, session_gap = [], timedelta(minutes=30)
    for customer_id, time, seats in sorted(
        event for event in events if None not in event
    ):
        if (
            not sessions
            or sessions[-1][0] != customer_id
            or time - sessions[-1][2] > session_gap
        ):
            sessions.append([customer_id, time, time, 0, 0])
        sessions[-1][2:] = time, sessions[-1][3] + 1, sessions[-1][4] + seats
    assert collect_sorted(table.read()) == sort_rows(sessions)


@pytest.mark.parametrize("max_pending", [1, 16])
def test_late_booking_merges_sessions_across_month_boundary(
    spark, tmp_path, max_pending
):
    table = totals.SessionTable(spark, str(tmp_path))
    table.pieces.max_pending = max_pending
    midnight = at("2022-01-01")
    gap = totals.SESSION_GAP
    next_session_start = midnight + 2 * gap + timedelta(microseconds=1)
    for batch_id, times in enumerate(
        [[midnight - gap, midnight + gap, next_session_start], [midnight]]
    ):
        bookings_df = create_df(
            spark, [(0, time, 1, 7, 2) for time in times], schemas.BOOKING
        )
        table.add(bookings_df, f"batch {batch_id}")
    merged_session = (7, midnight - gap, midnight + gap, 3, 6)
    assert collect_sorted(table.read()) == [
        merged_session,
        (7, next_session_start, next_session_start, 1, 2),
    ]
