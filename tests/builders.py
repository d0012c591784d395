"""Builders for small test input tables. All names, codes and figures are synthetic."""

from __future__ import annotations

import contextlib
import os
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.schemas import SCHEMAS

Record = dict[str, Any]

NAN = float("nan")
POSITION_COLUMNS = ("row_no", "line_no", "rule_no")
NON_NULLABLE_COLUMNS = {
    "panel_feed": {"year", "date", "quarter", "received_at"},
    "master_lines": {"file_kind"},
    "daily_doses": {"sheet"},
    "analyst_rules": {"kind"},
}
MOLECULES = [{"molecule": "Alpha", "molecule_cn": "甲"}]


def make_feed_line(
    date: str = "202001", sales: float | None = 10.0, **overrides: Any
) -> Record:
    """Build a feed line for the default market that passes all validation checks."""
    return {
        "year": date[:4],
        "date": date,
        "quarter": f"{date[:4]}Q{(int(date[4:6]) + 2) // 3}",
        "pchc": "S1",
        "hospital": "Site",
        "province": "P",
        "city": "C",
        "district": "D",
        "market": "OAD",
        "atc3": "A1",
        "molecule": "ALPHA",
        "packid": "0000101",
        "units": 1.0,
        "sales": sales,
        "received_at": datetime(2020, 2, 1, tzinfo=UTC),
    } | overrides


def make_site(pchc: str | None, est: float | None = 100.0, **overrides: Any) -> Record:
    """Build a site register row in the same district as the default feed line."""
    return {
        "pchc": pchc,
        "province": "P",
        "city": "C",
        "district": "D",
        "pop": 1000.0,
        "est": est,
    } | overrides


def make_delivery_row(**overrides: Any) -> Record:
    """Build a row for a delivery or for the partner's results."""
    return {
        "pack_id": "0000101",
        "channel": "CHC",
        "province": "P",
        "city": "C",
        "date": "2020Q1",
        "atc3": "A1",
        "mkt": "OAD",
        "molecule_desc": "ALPHA",
        "prod_desc": "PILL",
        "pck_desc": "TAB 10",
        "corp_desc": "MAKER",
        "sales": 100.0,
        "units": 10.0,
        "dosage_units": 50.0,
    } | overrides


def make_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow input table. Missing columns are null, and position columns default to the row number."""
    numbered = [
        dict.fromkeys(POSITION_COLUMNS, row_no) | record
        for row_no, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(numbered, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows, with size statistics available to Spark."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples (nulls first), or as scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def write_inputs(input_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables. Omitted tables are empty, except ``market_molecules``, which defaults to one molecule."""
    input_dir.mkdir(exist_ok=True)
    tables = {"market_molecules": MOLECULES} | tables
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_feed_folder(input_dir: Path, **tables: Iterable[Record]) -> Path:
    """Write the input tables, replace the feed file with an empty directory and return that directory."""
    feed_path = Path(write_inputs(input_dir, **tables), "panel_feed.parquet")
    feed_path.unlink()
    feed_path.mkdir()
    return feed_path


def write_feed_file(
    path: Path,
    lines: Iterable[Record],
    without: Sequence[str] = (),
    **type_overrides: pa.DataType,
) -> Path:
    """Write feed lines to a Parquet file, optionally dropping or casting columns to simulate schema drift."""
    feed = make_arrow_table("panel_feed", lines).drop_columns(list(without))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        feed.cast(
            pa.schema(dict(zip(feed.schema.names, feed.schema.types)) | type_overrides)
        ),
        path,
    )
    return path


@contextlib.contextmanager
def unreadable(path: Path) -> Iterator[None]:
    """Temporarily corrupt a file so that reading it fails, preserving its size and timestamps."""
    original_content = path.read_bytes()
    file_stat = path.stat()

    def overwrite(new_content: bytes) -> None:
        path.write_bytes(new_content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite(bytes(len(original_content)))
    yield
    overwrite(original_content)


def read_inputs(input_dir: str) -> dict[str, list[Record]]:
    """Read all tables in a small input directory into memory."""
    return {
        name: pq.read_table(Path(input_dir, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    """Copy an input directory, injecting nulls, NaNs, zeros, negative numbers, empty strings and duplicate rows."""
    rng = random.Random(7)
    tables = read_inputs(source_dir)
    for name, records in tables.items():
        protected_columns = {*POSITION_COLUMNS, *NON_NULLABLE_COLUMNS.get(name, ())}
        for record in records:
            for column, value in record.items():
                if (
                    column not in protected_columns
                    and value is not None
                    and rng.random() < 0.02
                ):
                    bad_values = (
                        [None, NAN, 0.0, -value]
                        if isinstance(value, float)
                        else [None, None, ""]
                    )
                    record[column] = rng.choice(bad_values)
        duplicates = rng.sample(records, len(records) // 20)
        records += [
            record | dict.fromkeys(POSITION_COLUMNS, 10**9 + index)
            for index, record in enumerate(duplicates)
        ]
        rng.shuffle(records)
    return write_inputs(target_dir, **tables)


def make_large_feed_lines(count: int) -> list[Record]:
    """Build distinct feed lines, each with a random 2,000-character site name."""
    rng = random.Random(0)
    return [make_feed_line(hospital=rng.randbytes(1000).hex()) for _ in range(count)]


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes
