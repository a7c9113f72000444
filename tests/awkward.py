"""Generate a small test dataset with frequent edge cases. All values, including the corrupted ones, are synthetic."""

import csv
import io
import random
from datetime import UTC, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import HEADER, NOW, at, day, utc_time
from towerlake import schemas
from towerlake.functions.naming import daily_file_name_of
from towerlake.functions.utc import MAX_EPOCH_SECONDS
from towerlake.sources.csv_records import LINES_SCHEMA
from towerlake.sources.landing import FILES_SCHEMA

SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS_SCHEMA,
    "resent_readings": schemas.RAW_READINGS_SCHEMA,
    "reading_history": f"{schemas.CLEAN_READINGS_SCHEMA}, source_file string, ingestion_timestamp timestamp",
    "landing_files": FILES_SCHEMA,
    "landing_lines": LINES_SCHEMA,
    "run_requests": "request_id bigint, run_date string, run_type string, requested_at timestamp",
    "events": "user_id bigint, event_type string, value double, props string",
}

HEADERS = [
    HEADER,
    '\ufeff"tower_id",region,timestamp,signal_strength,data_volume_mb,"a,b",A.b,,tower_id\r',
    "data_volume_mb,signal_strength,Region,timestamp,region,tower_id,source_file",
    "tower_id,region,timestamp,data_volume_mb",
    None,
    " \r",
    HEADER,
]


def write_test_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write the test tables to ``output_dir`` as Parquet. If ``with_rows`` is false, write only their schemas."""
    rng = random.Random(6)
    files, lines = _generate_landing_rows(rng)
    tables = {
        "raw_readings": _generate_raw_rows(rng, [16, 17, 19, 20], no_valid_row=19),
        "resent_readings": _generate_raw_rows(rng, [17, 18, 20], no_valid_row=20),
        "reading_history": _generate_history_rows(rng),
        "landing_files": files,
        "landing_lines": lines,
        "run_requests": _generate_run_requests(),
        "events": [
            (n or None, "view", value, "{}")
            for n, value in enumerate([1.0, 2.0] * 9 + [float("nan"), -1.0, 9.0])
        ],
    }
    for name, rows in tables.items():
        schema = StructType.fromDDL(SCHEMAS[name])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows if with_rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_epoch(rng: random.Random, batch: int) -> int:
    epoch = at(
        batch - rng.choice([0, 0, 0, 0, 1, 3]),
        rng.randrange(24),
        rng.choice([0, 0, 0, 1_800, 3_599]),
    )
    return rng.choice(
        [epoch] * 30
        + [epoch * 1_000 + 7, epoch * 1_000_000, epoch * 10**9, -3_600, 4_102_444_800]
    )


def _random_raw_fields(rng: random.Random, batch: int) -> dict[str, str | None]:
    def add_noise(clean_value: object, *edge_cases: str) -> str | None:
        return rng.choice(
            [str(clean_value)] * 25
            + [f" {clean_value}\t", *edge_cases, "NA", "junk", None]
        )

    is_hot_key = rng.random() < 1 / 3
    tower, epoch = (
        (7, at(batch))
        if is_hot_key
        else (rng.choice([-1, 0, 1, 2, 3, 99]), _random_epoch(rng, batch))
    )
    return {
        "tower_id": add_noise(tower, f"{tower}.0", "1.5", f"T{tower}", "TT1"),
        "region": add_noise(
            rng.choice(["North", "south", "EAST"]), " West", 'a "b", c', " "
        ),
        "timestamp": add_noise(
            epoch, "9" * 20, "2025-11-19T00:00:07", "2025-02-30T00:00:00"
        ),
        "signal_strength": add_noise(
            rng.choice([-150, -130.5, -70, -70, 50, 75]),
            "inf",
            "-0",
            "\u221270dBm",
            "-70 dBm ",
        ),
        "data_volume_mb": add_noise(
            rng.choice([0, 1, 1, 2, 2.5, 3, 4, 9, 14, 40, 900]), "-1", "-0", "1,5"
        ),
    }


def _generate_raw_rows(
    rng: random.Random, batches: list[int], no_valid_row: int
) -> list[tuple]:
    rows = []
    for batch in batches:
        for _ in range(150):
            raw_fields = _random_raw_fields(rng, batch) | (
                {"data_volume_mb": None} if batch == no_valid_row else {}
            )
            rows.append(
                (
                    *raw_fields.values(),
                    len(rows) * 2**33 - 5,
                    daily_file_name_of(day(batch)),
                    NOW,
                    day(batch),
                )
            )
    return rows


def _generate_history_rows(rng: random.Random) -> list[tuple]:
    rows = {}
    for tower, readings_per_day in {-1: 1, 0: 3, 1: 20, 2: 45, 7: 90}.items():
        for batch in sorted(set(range(17)) - {4}):
            has_weak_signal = rng.random() < 0.3
            has_stuck_values = rng.random() < 0.3
            for _ in range(readings_per_day):
                epoch = (
                    _random_epoch(rng, batch)
                    * (1_000 if batch == 9 and tower == 0 else 1)
                    % 2**62
                )
                region = (
                    "NONE"
                    if tower == 0
                    else rng.choice(["NORTH"] * 8 + ["SOUTH", "NONE", "", "ALL"])
                )
                signals = (
                    [-110.0, -115.5, -150.0] if has_weak_signal else [-70.1, 0.0, 50.0]
                )
                signal = -111.0 if has_stuck_values else rng.choice(signals)
                volume = (
                    0.0
                    if has_stuck_values
                    else rng.choice([0.0, 1.0, 1.0, 2.0, 2.5, 400.0])
                )
                rows[batch, tower, epoch] = (region, signal, volume)
    rows[3, 5, at(3)] = ("WEST", -70.0, 1.0)
    rows[18, 5, at(3) * 10**9] = ("WEST", -70.0, 1.0)

    def to_event_time(epoch: int):
        return (
            utc_time(epoch).replace(tzinfo=UTC)
            if abs(epoch) <= MAX_EPOCH_SECONDS
            else None
        )

    return [
        (
            tower,
            region,
            epoch,
            signal,
            volume,
            to_event_time(epoch),
            day(batch),
            daily_file_name_of(day(batch)),
            NOW,
        )
        for (batch, tower, epoch), (region, signal, volume) in rows.items()
    ]


def _generate_landing_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    headers = {
        daily_file_name_of(day(batch)): header for batch, header in enumerate(HEADERS)
    }
    headers |= {
        daily_file_name_of(day(9)): HEADER,
        "network_metrics_20251131.csv": HEADER,
        "notes.txt": "hello",
    }
    files = [
        (name, 0 if name == daily_file_name_of(day(6)) else 99, NOW, header)
        for name, header in headers.items()
    ]
    files.append((daily_file_name_of(day(8)), 57, NOW, HEADER))

    lines = []
    for batch, (name, header) in enumerate(
        [*headers.items(), ("unlisted.csv", HEADER)]
    ):
        columns = next(csv.reader([(header or HEADER).strip("\ufeff\r")]))
        for _ in range(60):
            raw_fields = _random_raw_fields(rng, batch)
            fields = [
                raw_fields.get(column, rng.choice(["4.10", 'x,"y"', "NA", "", " "]))
                for column in columns
            ]
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                rng.choice([fields] * 12 + [fields[:3], [*fields, ""]])
            )
            line = buffer.getvalue().removesuffix(rng.choice(["\n", "\r\n"]))
            lines.append(
                (len(lines) * 3, name, rng.choice([line] * 15 + ["", "\t \r", HEADER]))
            )
    return files, lines


def _generate_run_requests() -> list[tuple]:
    requests = [(f"{day(batch):%Y%m%d}", "manual") for batch in range(9)]
    requests += [
        ("2025-11-3", "scheduled"),
        ("2025-11-09", "scheduled"),
        ("2025-11-04", "scheduled"),
    ]
    requests += [
        (None, "scheduled"),
        ("2025-11-31", "scheduled"),
        ("2025-11-05 ", "retry"),
    ]
    return [
        (i, run_date, run_type, NOW + timedelta(i // 4))
        for i, (run_date, run_type) in enumerate(requests)
    ]
