"""Small hand-made ride and pass tables with known results (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridelake.schemas import PASSES_RAW_SCHEMA, RIDES_RAW_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None):
    return None if text is None else Decimal(text)


LOADED = ts("2024-03-03 02:00:00")

# ride_id, vehicle, type, start, end, lng_s, lat_s, lat_e, lng_e, fare, pass, city
RIDES = [
    ("r01", "v1", "scooter", "2024-03-01 08:00:00", "2024-03-01 08:10:00", 4.1, 52.1, 52.2, 4.2, "2.00", None, "Alba"),
    ("r01", "v1", "scooter", "2024-03-01 08:00:00", "2024-03-01 08:10:00", 4.1, 52.1, 52.2, 4.2, "2.00", None, "Alba"),
    ("r02", "v1", "scooter", "2024-03-01 08:20:50", "2024-03-01 08:25:10", 4.1, 52.1, 52.2, 4.2, "0.00", "p1", "Alba"),
    ("r03", "v2", "scooter", "2024-03-02 08:05:00", "2024-03-02 08:20:00", 4.1, 52.1, 52.2, 4.2, "1.00", "p1", "Alba"),
    ("r04", "v2", "scooter", "2024-03-02 08:30:00", "2024-03-02 08:36:00", 4.1, 52.1, 52.2, 4.2, "4.00", "p9", "Alba"),
    ("r05", "v3", "ebike", "2024-03-01 23:55:00", "2024-03-02 00:07:00", 4.1, 52.1, 52.2, 4.2, "5.00", None, "Alba"),
    ("r06", "v3", "ebike", "2024-03-02 17:00:00", "2024-03-02 17:09:00", 4.1, 52.1, 52.2, 4.2, None, "p2", "Alba"),
    ("r07", "v4", "scooter", "2024-03-02 12:00:00", None, 2.3, 48.8, None, None, "0.50", "p1", "Brio"),
    ("r08", "v5", "ebike", "2024-03-02 13:01:30", "2024-03-02 13:00:00", 2.3, 48.8, 48.9, 2.4, "3.00", None, "Brio"),
    ("r09", "v5", "ebike", "2024-03-02 14:00:00", "2024-03-02 14:05:00", 2.3, 48.8, 48.9, 2.4, "1.00", "p4", "Brio"),
    ("r10", "v6", "scooter", None, None, None, None, None, None, "1.50", None, None),
]

PASSES = [
    ("p1", "2024-03-01 07:00:00", "9.00"),
    ("p1", "2024-03-01 07:00:00", "9.00"),
    ("p2", "2024-03-01 09:00:00", "5.00"),
    ("p3", "2024-03-02 10:00:00", "20.00"),
    ("p4", "2024-03-02 11:00:00", None),
]


def rides_raw(spark, rows=RIDES, loaded_at=LOADED, source="rides_001.csv"):
    data = [(r[0], r[1], r[2], ts(r[3]), ts(r[4]), r[5], r[6], r[7], r[8], money(r[9]), r[10], r[11],
             source, loaded_at) for r in rows]
    return spark.createDataFrame(data, RIDES_RAW_SCHEMA)


def passes_raw(spark, rows=PASSES, loaded_at=LOADED, source="pass_purchases_001.csv"):
    data = [(p[0], ts(p[1]), money(p[2]), source, loaded_at) for p in rows]
    return spark.createDataFrame(data, PASSES_RAW_SCHEMA)
