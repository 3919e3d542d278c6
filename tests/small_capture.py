"""A made-up capture that is small enough to work out by hand: 400 packets of a camera, 400 of a plug, and a few others."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

CLASSES = {"Front Cam": "Camera", "Desk Plug": "Plug", "Old Hub": "Hub"}
HOSTS = [None, " ", "a.example", "b.example", "B.example", "a.example"]
ROLES = [
    ("device_mac", "label_source", 0, False), ("packet_id", "excluded", 0, False), ("absent", "categorical", 0, False),
    ("l4_tcp", "categorical", 1, False), ("http_host", "categorical", 2, True), ("ttl", "numeric", 0, False), ("size", "numeric", 1, False),
]


def packets() -> list[dict]:
    """Every packet once; the table holds the first ten twice."""
    rows = []
    for i in range(806):
        device = "Front Cam" if i < 400 else "Desk Plug" if i < 800 else "Old Hub" if i < 804 else None if i == 804 else "desk plug"
        rows.append({
            "packet_id": i, "capture_file": f"part{i % 2}", "file_row": i // 2, "frame_time": dt.datetime(2031, 3, 2) + dt.timedelta(minutes=i), "device_mac": device,
            "l4_tcp": ["1", "1.0", "x", None][i % 4], "http_host": f"{i}.example" if i % 40 == 7 else HOSTS[i % 6],
            "ttl": ["64", "N/A", " 128 ", "1e1", None][i % 5], "size": None if i % 7 == 3 else float(i % 90) + (1000.0 if i < 400 else 0.0), "note": "?",
        })
    return rows


def write(spark: SparkSession, folder: Path) -> str:
    kinds = "packet_id long, capture_file string, file_row long, frame_time timestamp_ntz, device_mac string, l4_tcp string, http_host string, ttl string, size double, note string"
    names = [part.split()[0] for part in kinds.split(", ")]
    rows = [tuple(r[c] for c in names) for r in packets()]
    tables = {
        "packets": spark.createDataFrame([*rows, *rows[:10]], kinds),
        "device_labels": spark.createDataFrame(list(CLASSES.items()), "device_name string, device_class string"),
        "role_lists": spark.createDataFrame(ROLES, "column_name string, role string, list_pos int, high_cardinality boolean"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
