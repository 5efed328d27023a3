"""Helpers for building small test inputs and reading job output without Spark."""

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

from siftmill.operators.joins import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from siftmill.operators.ordering import BLOCK_BITS_SETTING

# Force small inputs through the code paths used for data too large to broadcast or sort.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_ROWS_SETTING: "5",
    BLOCK_BITS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def march_date(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def make_order(order_id: str, day: int = 1, **overrides) -> dict:
    """Build a valid, completed order for one unit priced 100, placed at 10:00 on its feed date."""
    return {
        "feed_date": march_date(day),
        "order_id": order_id,
        "customer_id": "c1",
        "order_date": f"{march_date(day)}T10:00:00",
        "product_id": "p1",
        "category": "audio",
        "quantity": 1,
        "unit_price": Decimal(100),
        "region": "north",
        "payment_method": "card",
        "status": "completed",
        **overrides,
    }


def add_line_numbers(rows: list[dict], start: int = 1) -> list[dict]:
    """Return the rows with consecutive ``line_no`` values."""
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start)]


def make_product(product_id: str, day: int, **overrides) -> dict:
    """Build a product snapshot row with the same attributes on every day unless overridden."""
    return {
        "product_id": product_id,
        "snapshot_date": march_date(day),
        "product_name": "Kettle",
        "category": "appliance",
        "price": 100,
        "stock": 50,
        "status": "active",
        "updated_at": march_date(1),
        **overrides,
    }


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_rows(path: Path, rows: list[dict], without: tuple[str, ...] = ()) -> str:
    """Write a CSV file with a header using the ``csv`` module."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        columns = [name for name in rows[0] if name not in without]
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_rows(directory: Path) -> list[dict]:
    """Read a directory's CSV files in filename order using the ``csv`` module."""
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def file_names(directory: Path) -> list[str]:
    """List part files. Spark names them uniquely per write, so equal names mean no rewrite."""
    return sorted(
        str(path.relative_to(directory)) for path in directory.rglob("part-*")
    )
