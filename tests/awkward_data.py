"""Generate a small test warehouse with many edge-case rows.

All data is synthetic, including the names, email addresses and deliberately corrupted text.
Keys have low cardinality, so duplicates, ties and hot keys are common.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siftmill.sources import tables

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    WIDE_SPACE,
    "All",
    "null",
    'a,"b"',
    "x\r\ny\n",
    "#\\",
    "é😀",
]
BLANKS = [None, "", " \t", WIDE_SPACE, "\N{NO-BREAK SPACE}"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025-02-30",
    "2025-03-09T24:00:00",
    "2025-03-09\n",
    "2025-3-9",
]

# Includes a DST transition: much of North America skipped from 02:00 to 03:00 on 9 March 2025.
DAYS = [dt.date(2025, 3, day) for day in (4, 5, 6, 7, 9, 10, 13, 14, 15)]


class RandomDataGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a skewed key: key 0 a third of the time, otherwise a uniformly sampled one."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def time(self) -> dt.datetime:
        time_of_day = dt.time(
            self.choice([0, 2, 2, 23]), self.choice([0, 30, 59]), self.randrange(60)
        )
        return dt.datetime.combine(self.choice(DAYS), time_of_day)

    def time_text(self, invalid_rate: float = 0.1) -> str | None:
        ts = self.time()
        return self.mostly(
            [ts.isoformat(), str(ts), str(ts.date())], INVALID_TIMESTAMPS, invalid_rate
        )

    def sequence(self, count: int) -> list[int]:
        """Return ``count`` distinct 64-bit integers in random order."""
        return self.sample(range(-(2**40), 2**50), count)


def order_feed(rng: RandomDataGenerator):
    for line_no in rng.sequence(400):
        yield (
            line_no,
            rng.choice(DAYS),
            rng.mostly([rng.key("o", 300)], EDGE_CASE_STRINGS[1:], 0.05),
            rng.mostly([rng.key("c", 90)], BLANKS, 0.02),
            rng.time_text(0.02),
            rng.mostly([rng.key("p", 40)], BLANKS, 0.02),
            rng.mostly(["audio", "pantry", "Audio"], EDGE_CASE_STRINGS),
            rng.mostly([1, 2, 2, 10**9], [None, 0, -1], 0.02),
            rng.mostly(
                [None, *map(Decimal, ("0", "0.10", "5", "999999.99"))],
                [Decimal(-1)],
                0.02,
            ),
            rng.mostly(["north", "south"], EDGE_CASE_STRINGS),
            rng.mostly(["card", "cash"], EDGE_CASE_STRINGS),
            rng.mostly(
                ["completed"] * 3 + ["cancelled", "returned"], [None, "", "completed "]
            ),
        )


def sales_raw(rng: RandomDataGenerator):
    edge_case_numbers = [
        None,
        "",
        "NaN",
        "1e3",
        "1d",
        "1,000",
        ".5",
        "5.",
        "\t2",
        "2\n",
        "-1",
        "0",
        "0.9",
    ]
    for line_no in rng.sequence(300):
        yield (
            line_no,
            rng.randrange(30),
            rng.mostly(
                [f"ORD-{rng.randrange(200):08d}"], [None, "", "ORD-00000001\n"], 0.03
            ),
            rng.mostly([rng.key("p", 40)], BLANKS, 0.05),
            rng.mostly(["Kettle", "kettle"], EDGE_CASE_STRINGS, 0.4),
            rng.mostly(["Food", "Books"], [None, "", "food", "Food "], 0.03),
            rng.mostly(["1", "+3", " 4 ", "2.5", "007"], edge_case_numbers),
            rng.mostly(["0.1", "19.99", "1000"], edge_case_numbers),
            rng.time_text(),
            rng.mostly([rng.key("c", 120)], BLANKS, 0.05),
        )


def _maybe_corrupt(rng: RandomDataGenerator, body: str, rate: float) -> str:
    return rng.mostly(
        [body], [body[:-1], body + " trailing", body + body, "", "<html>"], rate
    )


def order_documents(rng: RandomDataGenerator):
    def make_item() -> dict:
        return {
            "product_id": rng.mostly([rng.key("p", 40)], [None]),
            "name": rng.mostly(["Kettle"], EDGE_CASE_STRINGS),
            "quantity": rng.mostly([1, 2, 3, 700], [None, 0, -2], 0.3),
            "price": rng.mostly([10, 25], [None]),
        }

    def make_order() -> dict:
        customer = {
            "id": rng.mostly([rng.key("c", 20)], [None, ""]),
            "name": rng.choice(EDGE_CASE_STRINGS),
            "email": rng.choice([None, "someone@example.invalid"]),
        }
        return {
            "order_id": rng.mostly([rng.key("w", 80)], [None]),
            "customer": rng.mostly([customer], [None, {}]),
            "items": rng.mostly(
                [[make_item() for _ in range(rng.randrange(4))]], [None, [None]]
            ),
            "order_date": rng.time_text(),
            "status": rng.mostly(["completed"], [None, "cancelled"], 0.3),
            "extra": {"status": 1},
        }

    for doc_no in rng.sequence(40):
        document = rng.mostly(
            [{"orders": [make_order() for _ in range(rng.randrange(9))]}], [{}]
        )
        yield doc_no, _maybe_corrupt(
            rng, json.dumps(document, indent=rng.choice([None, 2])), 0.2
        )


def _product_values(rng: RandomDataGenerator) -> list:
    return [
        rng.choice(EDGE_CASE_STRINGS),
        rng.mostly(["audio", "pantry"], EDGE_CASE_STRINGS, 0.3),
        rng.choice([None, 0, 10_000, 10_001, 2**53 + 1]),
        rng.choice([None, 0, 10, 11]),
        rng.choice([None, "", "active"]),
    ]


def product_snapshots(rng: RandomDataGenerator):
    for i in range(40):
        values = [None] * 6
        for day in DAYS:
            new_values = [*_product_values(rng), rng.choice([None, day, day, DAYS[0]])]
            values = [
                rng.mostly([old], [new], 0.2) for old, new in zip(values, new_values)
            ]
            if rng.random() < 0.8:
                yield f"p{i}", day, *values


def product_change_log(rng: RandomDataGenerator):
    for change_id in rng.sequence(80):
        action = rng.choice(["INSERT", "UPDATE", "DELETE", "delete"])
        change = change_id, rng.key("p", 50), action, rng.time(), *_product_values(rng)
        yield from [change] * rng.choice([1, 1, 2])


def request_log(rng: RandomDataGenerator):
    for _ in range(300):
        request = (
            rng.time().replace(microsecond=rng.choice([0, 1])),
            rng.mostly([rng.key("u", 12)], [None, ""]),
            rng.mostly([rng.key("/e", 40)], EDGE_CASE_STRINGS),
            rng.choice([200, 399, 400, 500]),
            rng.mostly([rng.randrange(1000)], [-5, 1000, 1001]),
        )
        yield from [request] * rng.choice([1, 1, 2])


def access_log(rng: RandomDataGenerator):
    pages = [
        "/products/1",
        "/products",
        "/products-sale/",
        "/",
        "//x",
        "a/b",
        "plain",
        "",
        None,
    ]
    for _ in range(300):
        action = rng.mostly(
            ["view", "view", "purchase", "prefetch"], [None, "", "View"]
        )
        event = (
            rng.mostly([rng.key("u", 60)], [None, ""]),
            rng.time_text(),
            rng.choice(pages),
            action,
            (
                None
                if action == "prefetch"
                else rng.mostly([rng.randrange(90)], [None, None, -1], 0.3)
            ),
            rng.mostly([200, 399], [None, 400]),
        )
        yield from [event] * rng.choice([1, 1, 2])


def app_log_lines(rng: RandomDataGenerator):
    edge_case_endpoints = ["/a=b", "ms", "/x,[y]", "/a b", "/a\tb"]
    for line_no in rng.sequence(400):
        line = (
            f"{rng.mostly([rng.time()], ['2025-02-30 00:00:00', '2025-03-09T02:00:00'], 0.05)}"
            f" [{rng.choice(['INFO', 'ERROR'])}]"
            f" server={rng.mostly(['a', 'A', 'サーバ_1'], ['a-1', ''], 0.05)}"
            f" endpoint={rng.mostly([rng.key('/e', 50)], edge_case_endpoints)}"
            f" method=GET status={rng.mostly([200, 400, '0500'], ['1234567890', '２００'], 0.05)}"
            f" response_time={rng.mostly([rng.randrange(9)], [999_999_999, -1], 0.05)}ms"
        )
        yield line_no, rng.mostly(
            [line, line + "ms status=1", line + "\r"], ["", " " + line], 0.05
        )


def hr_departments(rng: RandomDataGenerator):
    for i in range(16):
        manager_id = rng.mostly([f"e{rng.randrange(20)}"], [None, "unknown"], 0.1)
        yield f"d{i}", rng.choice(EDGE_CASE_STRINGS), manager_id


def hr_employees(rng: RandomDataGenerator):
    for i in range(60):
        department_id = rng.mostly([f"d{rng.randrange(15)}"], [None, "", "D1"], 0.1)
        yield f"e{i}", rng.choice(EDGE_CASE_STRINGS), department_id, rng.choice(
            [None, DAYS[0]]
        )


def hr_attendance(rng: RandomDataGenerator):
    def make_clock_time() -> str | None:
        hour = rng.randrange(24)
        minute = rng.randrange(0, 60, 3)
        valid_times = [f"{hour}:{minute:02d}", f"{hour:02d}:{minute:02d}"]
        return rng.mostly(
            valid_times, [None, None, "", "24:00", "9:60", "9:5", " 9:00", "9:00\n"]
        )

    for _ in range(200):
        employee_id = rng.mostly([rng.key("e", 70)], [None, ""], 0.05)
        status = rng.choice(["normal", "overtime", "Overtime", None])
        record = (
            employee_id,
            rng.mostly(DAYS, [None]),
            make_clock_time(),
            make_clock_time(),
            status,
        )
        yield from [record] * rng.choice([1, 1, 2])


def api_responses(rng: RandomDataGenerator):
    def make_employee() -> dict:
        join_date = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(4200))
        return {
            "id": rng.mostly([rng.randrange(30)], [None]),
            "name": rng.choice(EDGE_CASE_STRINGS),
            "department_id": rng.mostly([1, 1, 2], [None, 3, 9]),
            "salary": rng.mostly([rng.randrange(10**6, 10**7)], [None], 0.25),
            "join_date": rng.mostly(
                [str(join_date)], [None, "2020-02-30", "2020-01-01T00:00:00"]
            ),
            "status": rng.choice(["active", "inactive", None]),
        }

    def generate_payloads(total_pages: int | None):
        departments = [
            {"id": key, "name": rng.choice(EDGE_CASE_STRINGS[:3])}
            for key in (1, 2, 3, 1, None)
        ]
        yield "/api/departments", 1, {"data": departments}
        yield "/api/health", 1, {}
        for page in range(rng.choice([0, 4, 4, 4, 4, 5])):
            employees = rng.mostly([[make_employee() for _ in range(12)]], [None, []])
            yield "/api/employees", page, {
                "data": employees,
                "pagination": {"total_pages": total_pages},
            }

    response_ids = iter(rng.sequence(1000))
    for site in range(14):
        for endpoint, page, payload in generate_payloads(
            rng.choice([None, 0, 1, 3, 3, 3, 6])
        ):
            for _ in range(rng.choice([1, 2, 3, 5])):
                status = rng.mostly([200, 304], [None, 400, 503])
                body = rng.mostly(
                    [_maybe_corrupt(rng, json.dumps(payload), 0.1)], [None], 0.05
                )
                yield next(response_ids), site, endpoint, page, status, body


ROW_GENERATORS = {
    tables.ORDER_FEED: order_feed,
    tables.SALES_RAW: sales_raw,
    tables.ORDER_DOCUMENTS: order_documents,
    tables.PRODUCT_SNAPSHOTS: product_snapshots,
    tables.PRODUCT_CHANGE_LOG: product_change_log,
    tables.REQUEST_LOG: request_log,
    tables.ACCESS_LOG: access_log,
    tables.APP_LOG_LINES: app_log_lines,
    tables.HR_DEPARTMENTS: hr_departments,
    tables.HR_EMPLOYEES: hr_employees,
    tables.HR_ATTENDANCE: hr_attendance,
    tables.API_RESPONSES: api_responses,
}


def write_warehouse(
    output_dir: Path, seed: int = 1, max_rows: int | None = None
) -> None:
    """Write all twelve tables as Parquet, each with at most ``max_rows`` rows."""
    for table, generate_rows in ROW_GENERATORS.items():
        rows = list(generate_rows(RandomDataGenerator(f"{table.name} {seed}")))[
            :max_rows
        ]
        records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
