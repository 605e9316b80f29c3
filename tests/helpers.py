"""Test data builders, a pure Python reference matcher, and result assertions."""

import gzip
import json
from collections import defaultdict
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from siptally.sources.tables import SCHEMAS, create_local_table

TERMS = [
    ("en", "coffee", "coffee"),
    ("en", "tea", "tea"),
    ("en", "soft drink", "cola"),
    ("en", "alcohol", "beer"),
    ("es", "coffee", "café"),
    ("it", "coffee", "latte"),
    ("it", "healthy drink", "latte"),
]

MORNING = datetime(2014, 10, 1, 8, 15)


def format_created_at(timestamp):
    return timestamp.strftime("%a %b %d %H:%M:%S +0000 %Y")


def make_post(post_id, text, lang="en", at=MORNING, offset=0, **fields):
    """Build a synthetic post by user 1, received at creation time, with ``fields`` as overrides."""
    return {
        "post_id": post_id,
        "user_id": 1,
        "text": text,
        "lang": lang,
        "created_at": format_created_at(at),
        "user": {"utc_offset": offset, "followers_count": 10},
        "received_at": at,
        **fields,
    }


def make_posts_df(spark, posts):
    columns = StructType.fromDDL(SCHEMAS["posts"]).names
    return create_local_table(
        spark, [tuple(map(row.get, columns)) for row in posts], SCHEMAS["posts"]
    )


def make_log_line(text, lang="en", at=MORNING, offset=0, **fields):
    """Build a synthetic post as a JSON log line."""
    record = {"id": 1, "text": text, "lang": lang, "created_at": format_created_at(at)}
    return json.dumps({**record, "user": {"utc_offset": offset}, **fields})


def write_log(log_dir, day, lines):
    log_dir.mkdir(exist_ok=True)
    (log_dir / f"statuses.log.{day}.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )


@cache
def table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _parse_created_at(created_at):
    try:
        timestamp = datetime.strptime(created_at, "%a %b %d %H:%M:%S +0000 %Y")
    except (TypeError, ValueError):
        return None
    return (
        timestamp
        if format_created_at(timestamp)[3:] == created_at[3:]
        and created_at[:3].istitle()
        else None
    )


@cache
def matched_rows(data_dir):
    """Return each ``posts`` row with its ``tokens``, ``time`` and ``(category, term)`` mentions."""
    categories = defaultdict(list)
    for entry in table_rows(data_dir, "drink_terms"):
        categories[entry["lang"], entry["term"]].append(entry["drink_type"])
    rows = []
    for row in table_rows(data_dir, "posts"):
        tokens = [] if row["text"] is None else row["text"].lower().split(" ")
        mentions = [
            (c, token)
            for token in tokens
            for c in categories.get((row["lang"], token), ())
        ]
        timestamp = _parse_created_at(row["created_at"])
        rows.append(dict(row, tokens=tokens, mentions=mentions, time=timestamp))
    return rows


def get_distinct_matched_posts(data_dir):
    """Return ``matched_rows`` deduplicated by ``post_id``."""
    return list({row["post_id"]: row for row in matched_rows(data_dir)}.values())


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_rows(rows):
    def sort_key(row):
        return [
            f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected):
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Only floats get a tolerance, for summation order."""
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(actual) == approx_expected


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def stop(*_):
    """Raise an error to simulate a job being killed at the step this stub replaces."""
    raise RuntimeError("stopped")
