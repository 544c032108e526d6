"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "meter_readings_1",
    "meter_readings_2",
    "meter_readings_3",
    "meter_multipliers",
    "multiplier_updates",
    "meter_topology_snapshots",
    "interval_cuts",
    "reading_messages",
]


def ts(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM``."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)


def d(text: str) -> date:
    return date.fromisoformat(text)


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
