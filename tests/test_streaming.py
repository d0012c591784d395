"""Tests that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from panelcast.sources.inputs import Inputs
from panelcast.specs import build_spec_sql
from panelcast.streaming import (
    ArrivalMonitor,
    CityPrices,
    DistinctLines,
    LivePanel,
    PriceAlerts,
    SiteReadiness,
)
from tests.builders import (
    MOLECULES,
    NAN,
    make_arrow_table,
    make_large_feed_lines,
    make_feed_line,
    read_inputs,
    get_shuffle_file_sizes,
    table,
    values,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def consume(spark, tmp_path):
    """Process each batch with a new consumer, then replay the last batch to simulate a crash before its commit."""

    def run_batches(consumer_factory, *batches):
        source_dir = tmp_path / "inbox"
        consumer_dir = tmp_path / "consumer"
        source_dir.mkdir(exist_ok=True)
        for lines in batches:
            batch_id = len(list(source_dir.iterdir()))
            pq.write_table(
                make_arrow_table("panel_feed", lines),
                source_dir / f"{batch_id}.parquet",
            )
            consumer_factory(spark, consumer_dir).catch_up(source_dir)
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (consumer_dir / "progress" / "commits" / filename).unlink()
        consumer = consumer_factory(spark, consumer_dir)
        consumer.catch_up(source_dir)
        assert (consumer_dir / "progress" / "commits" / str(batch_id)).exists()
        return consumer

    return run_batches


def test_live_panel_matches_batch_panel(spark, consume, damaged_dir):
    lines = read_inputs(damaged_dir)["panel_feed"]
    consumer_factory = partial(
        LivePanel, molecules=Inputs(spark, damaged_dir)["market_molecules"]
    )
    consumer = consume(consumer_factory, lines[:100], [], lines[100:3000], lines[3000:])
    assert_same_rows(
        consumer.result(), run_sql(build_spec_sql("normalize_panel"), damaged_dir)
    )


def test_deduplicates_within_and_across_batches(consume):
    late_timestamp = datetime(2030, 1, 1, tzinfo=UTC)
    first_batch = [make_feed_line(pchc=None)] * 3 + [make_feed_line(sales=NAN)]
    second_batch = [
        make_feed_line(pchc=None, received_at=late_timestamp),
        make_feed_line(sales=None),
        make_feed_line(hospital="Site "),
    ]
    totals_df = consume(DistinctLines, first_batch, second_batch).control_totals()
    assert values(totals_df, "pchc", "line_count", "sales") == [
        (None, 1, 10),
        ("S1", 2, 10),
    ]


def test_city_prices_aggregate_valid_lines_across_batches(consume):
    first_batch = [
        make_feed_line(packid="4777501", sales=30.0, city=None),
        make_feed_line(sales=float("inf")),
        make_feed_line(units=0.0),
        make_feed_line(packid=None),
    ]
    prices_df = consume(
        CityPrices,
        first_batch,
        [make_feed_line(packid="5890601", units=3.0, city=None)],
    ).result()
    assert values(
        prices_df, "packid", "city", "line_count", "sales", "units", "price"
    ) == [("5890601", None, 2, 40, 4, 10)]


def test_readiness_emits_each_status_change_once(consume):
    batches = (
        [make_feed_line("201901"), make_feed_line("201802")],
        [make_feed_line("201901"), make_feed_line("202001")],
        [make_feed_line("201902"), make_feed_line("202003")],
    )
    consumer = consume(SiteReadiness, *batches)
    assert values(consumer.changes(), "batch", "status") == [(0, "thin"), (2, "growth")]
    assert values(consumer.result(), "qtr", "months_2019", "months_2020", "status") == [
        ("Q1", 2, 2, "growth")
    ]


def test_arrival_monitor_counts_out_of_order_records(consume):
    january_timestamp = datetime(2020, 1, 31, 23, tzinfo=UTC)
    august_timestamp = datetime(2020, 8, 1, tzinfo=UTC)
    first_batch = [
        make_feed_line("202013", received_at=august_timestamp),
        make_feed_line("201912", received_at=january_timestamp),
    ]
    daily_df = consume(
        ArrivalMonitor,
        first_batch,
        [make_feed_line("201911", NAN, received_at=january_timestamp)],
    ).result()
    assert values(
        daily_df, "arrival_day", "row_count", "sales", "late_rows", "max_lag"
    ) == [
        (date(2020, 1, 31), 2, 10, 1, 2),
        (date(2020, 8, 1), 1, 10, 0, None),
    ]


def test_price_alerts_keep_initial_base_prices_after_restart(spark, consume):
    first_batch = [
        make_feed_line(sales=31.0, row_no=1),
        make_feed_line(sales=30.0, row_no=2),
        make_feed_line(sales=999.0, packid="new", row_no=3),
    ]
    consume(
        partial(
            PriceAlerts,
            history=table(spark, "panel_feed", [make_feed_line("201901", 10.0)]),
        ),
        first_batch,
    )
    restart_factory = partial(
        PriceAlerts, history=table(spark, "panel_feed", [make_feed_line("201901", 3.0)])
    )
    alerts_df = consume(
        restart_factory,
        [
            make_feed_line(sales=3.0, row_no=4),
            make_feed_line("201901", 999.0, row_no=5),
        ],
    ).result()
    assert values(alerts_df, "row_no", "base_price", "direction") == [
        (1, 10, "high"),
        (4, 10, "low"),
    ]


@pytest.fixture(params=[LivePanel, DistinctLines, CityPrices, SiteReadiness])
def table_keeper(request, spark):
    """Return a factory for a consumer that adds each batch to a persisted table."""
    if request.param is LivePanel:
        return partial(LivePanel, molecules=table(spark, "market_molecules", MOLECULES))
    return request.param


def test_consumer_writes_incrementally_and_rejects_different_checkpoint(
    spark, table_keeper, tmp_path
):
    def ingest_batch(consumer, first_site_id: int, num_sites: int) -> None:
        lines = [
            make_feed_line(pchc=str(n), city=str(n))
            for n in range(first_site_id, first_site_id + num_sites)
        ]
        pq.write_table(
            make_arrow_table("panel_feed", lines),
            source_dir / f"{first_site_id}.parquet",
        )
        consumer.catch_up(source_dir)

    source_dir = tmp_path / "inbox"
    consumer_dir = tmp_path / "consumer"
    source_dir.mkdir()
    consumer = table_keeper(spark, consumer_dir)
    ingest_batch(consumer, 0, 5000)
    ingest_batch(consumer, 4950, 100)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in consumer_dir.glob("table/data/**/*.parquet")
        )
        <= 5100
    )

    consumer.progress_path = str(tmp_path / "other progress")
    with pytest.raises(StreamingQueryException, match="does not belong to"):
        ingest_batch(consumer, 9000, 1)
    assert consumer.result().count() == 5050


def test_unique_lines_are_written_without_shuffle(spark, consume):
    lines = make_large_feed_lines(1000)
    existing_shuffle_files = get_shuffle_file_sizes(spark)
    consumer = consume(DistinctLines, lines + lines[:3])
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_shuffle_files
        )
        < 500_000
    )
    assert consumer.result().count() == 1000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_hash_collisions_do_not_drop_distinct_lines(
    consume, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "panelcast.streaming.tables.line_hash", lambda: xxhash64("date")
    )
    monkeypatch.setattr("panelcast.operators.sieve.BROADCAST_BYTES", broadcast_bytes)
    consumer = consume(
        DistinctLines,
        [make_feed_line(), make_feed_line(), make_feed_line(sales=1.0)],
        [make_feed_line(), make_feed_line(sales=2.0)],
    )
    assert sorted(values(consumer.result(), "sales")) == [1, 2, 10]
