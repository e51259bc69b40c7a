"""Builders for small hand-made hit feeds (all values are made up for tests)."""

from __future__ import annotations

import datetime as dt

from hitflow.schema import HIT_FEED_SCHEMA

BASE = {f.name: None for f in HIT_FEED_SCHEMA.fields}


def hit(**kw):
    row = dict(BASE)
    row.update(
        hitid_high="1",
        hitid_low="1",
        visid_high="100",
        visid_low="200",
        hit_time_gmt=1_740_000_000,
        date_time=dt.datetime(2025, 2, 19, 21, 20),
        dt=dt.date(2025, 2, 19),
        visit_num=1,
        visit_page_num=1,
        page_event=0,
    )
    row.update(kw)
    return tuple(row[f.name] for f in HIT_FEED_SCHEMA.fields)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), HIT_FEED_SCHEMA)
