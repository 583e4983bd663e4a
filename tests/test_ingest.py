from __future__ import annotations

import json

import pytest

from panelcast.plans import ingest
from panelcast.plans.ingest_sql import PAGE_QUARANTINE_SQL
from panelcast.sources import landing, pages
from panelcast.sources.catalog import SCHEMAS
from panelcast.sources.landing import quarantine_table
from tests.support import (
    to_sorted_pandas,
    make_df,
    last_write,
    run_sql,
    collect_sorted_tuples,
    list_latest_commit_files,
)


def test_quarantine_records_each_fault_once_after_rerun(spark, odd_dir, output_dir):
    for _ in range(2):
        ingest.flatten_candle_pages(spark, odd_dir, output_dir)
    quarantined = to_sorted_pandas(quarantine_table(spark, output_dir).read())
    expected = to_sorted_pandas(run_sql(PAGE_QUARANTINE_SQL, odd_dir)).query(
        "source_table == 'candle_pages'"
    )
    assert quarantined.groupby("page_id").size().to_dict() == dict(
        zip(expected.page_id, expected.n_rejected.fillna(1))
    )
    assert {"no_ticker", "unreadable_time", "malformed_payload", "http_error"} <= set(
        quarantined.reason
    )
    records = map(
        json.loads, quarantined.content[quarantined.reason == "unreadable_number"]
    )
    assert "0x10" in {record.get("volume") for record in records}


def test_strict_mode_raises_on_unparseable_number(spark, odd_dir):
    with pytest.raises(ValueError, match="unreadable numbers"):
        ingest.flatten_trade_pages(spark, odd_dir, strict=True)


def test_quarantine_preserves_raw_payloads(spark, odd_dir, output_dir):
    ingest.page_quarantine(spark, odd_dir, output_dir)
    quarantined_df = last_write(spark, output_dir, "faulty_pages").where(
        "source_table = 'trade_pages'"
    )
    raw_pages = run_sql("FROM trade_pages", odd_dir).to_pydict()
    payloads = set(collect_sorted_tuples(quarantined_df.select("page_id", "payload")))
    assert len(payloads) > 10 and payloads <= set(
        zip(raw_pages["page_id"], raw_pages["payload"])
    )


def test_series_and_tickers_without_candles_are_reported(spark, odd_dir, output_dir):
    panel_df = ingest.series_panel_from_pages(spark, odd_dir, output_dir)
    missing = set(
        collect_sorted_tuples(last_write(spark, output_dir, "series_without_candles"))
    )
    assert ("EMPTY",) in missing and missing.isdisjoint(
        collect_sorted_tuples(panel_df.select("series_ticker"))
    )
    assert list_latest_commit_files(
        output_dir, "series_panel", "bar_month=2026-01-01/*.parquet"
    )

    ingest.ticker_panel_from_pages(spark, odd_dir, output_dir)
    missing = collect_sorted_tuples(
        last_write(spark, output_dir, "tickers_without_candles")
    )
    assert ("EMPTY-1",) in missing and ("ODD-1",) not in missing


def test_payload_with_trailing_content_is_malformed(spark):
    # Synthetic payloads with suffixes that try to close the JSON envelope used for parsing.
    suffixes = ["", '],"x":[1', '],"bodies":[{},{}', "]}", ",{}", "]", " x"]
    payloads = ['{"markets":[{"ticker":"A"}]}' + suffix for suffix in suffixes]
    rows = [
        (page_id, "S", None, 200, payload, None)
        for page_id, payload in enumerate(payloads)
    ]
    raw_df = make_df(spark, SCHEMAS["market_pages"], rows)
    parsed = collect_sorted_tuples(
        pages.parse_market_pages(raw_df).select("page_id", "tickers", "reason")
    )
    assert parsed == [
        (0, ["A"], None),
        *((page_id, None, "malformed_payload") for page_id in range(1, len(suffixes))),
    ]


def test_pages_are_filtered_by_ticker_with_and_without_broadcast(
    spark, odd_dir, monkeypatch
):
    tickers_df = make_df(spark, "ticker STRING", [("ODD-1",)])
    with_broadcast = collect_sorted_tuples(
        landing.parse_landed(spark, odd_dir, "trade_pages", tickers_df).select(
            *pages.QUARANTINE_COLUMNS
        )
    )
    monkeypatch.setattr(landing, "MAX_BROADCAST_BYTES", 0)
    without_broadcast = collect_sorted_tuples(
        landing.parse_landed(spark, odd_dir, "trade_pages", tickers_df).select(
            *pages.QUARANTINE_COLUMNS
        )
    )
    assert without_broadcast == with_broadcast and {
        subject for _, _, subject, *_ in with_broadcast
    } == {"ODD-1"}
