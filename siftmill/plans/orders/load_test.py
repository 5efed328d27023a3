"""Generate a synthetic order feed of any size with exact counts of invalid and duplicate rows.

Every value is derived from a hash of the seed and the order index, so the output is deterministic
on any cluster and requires no shuffle.
"""

import datetime
import random
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    lpad,
    md5,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    when,
    xxhash64,
)

from siftmill.functions.base import evaluate_once, concat_flag_names
from siftmill.functions.numbers import total
from siftmill.functions.times import date_literal
from siftmill.plans.orders.cleaning import CANCELLED, COMPLETED, RETURNED, order_rules
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish

# The values to sample from for each categorical column.
CATEGORICAL_VALUES = {
    "category": ["audio", "appliance", "apparel", "pantry", "fiction"],
    "region": ["north", "east", "south", "west", "central"],
    "payment_method": ["card", "invoice", "wallet", "voucher"],
    "status": [COMPLETED, CANCELLED, RETURNED],
}

# The invalid value that each fault type injects into its column.
INVALID_VALUES = {
    "quantity": -1,
    "unit_price": -99.9,
    "order_date": "INVALID",
    "customer_id": "",
    "product_id": "",
}
ALL_FAULTS = "all_faults"

_SHUFFLE_ROUNDS = 24
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FeedSpec:
    """Feed settings: ``orders`` distinct orders on one ``day``, with invalid and duplicate rates.

    ``invalid_rate`` is split evenly across four single faults: quantity, price, date and a
    missing id. ``all_invalid_rate`` selects a separate set of rows that have every fault.
    """

    orders: int
    invalid_rate: float = 0.02
    all_invalid_rate: float = 0.01
    duplicate_rate: float = 0.02
    seed: int = 0
    day: datetime.date = datetime.date(2025, 3, 3)

    def __post_init__(self):
        rates = self.invalid_rate, self.all_invalid_rate, self.duplicate_rate
        if self.orders < 0 or min(rates) < 0 or max(rates[0] + rates[1], rates[2]) > 1:
            raise ValueError(
                "the size must not be negative, and shares lie between 0 and 1"
            )

    def rows_at(self, rate: float) -> int:
        """Return ``rate`` times the order count, rounded down without floating-point error."""
        return int(Fraction(str(rate)) * self.orders)

    def fault_counts(self) -> dict[str, int]:
        """Return the number of orders to generate for each fault type."""
        per_fault = self.rows_at(self.invalid_rate) // 4
        counts = dict(
            zip(
                INVALID_VALUES,
                (
                    per_fault,
                    per_fault,
                    per_fault,
                    per_fault // 2,
                    per_fault - per_fault // 2,
                ),
            )
        )
        return {**counts, ALL_FAULTS: self.rows_at(self.all_invalid_rate)}


def _permute_index(index: Column, size: int, seed: str) -> Column:
    """Apply a pseudo-random permutation of 0 to ``size - 1``, computed independently per row.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012).
    """
    size = max(size, 1)
    rng = random.Random(seed)
    round_keys = array(*[lit(rng.getrandbits(62)) for _ in range(_SHUFFLE_ROUNDS)])

    def apply_round(position: Column, round_key: Column) -> Column:
        partner = pmod(round_key - position, lit(size))
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(round_keys, index, apply_round)


def generate_feed(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """Generate all orders, some invalid, followed by exact duplicates of distinct random rows."""
    size, seed = spec.orders, spec.seed
    num_rows = size + spec.rows_at(spec.duplicate_rate)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    row_id = col("id")
    order_index = when(row_id < size, row_id).otherwise(
        _permute_index(row_id - size, size, f"copies {seed}")
    )

    counts = spec.fault_counts()
    upper_bounds = zip(counts, accumulate(counts.values()))
    fault = coalesce(
        *[when(col("lot") < end, fault_type) for fault_type, end in upper_bounds]
    )
    orders = (
        spark.range(num_rows, numPartitions=num_partitions)
        .select(evaluate_once(order_index).alias("number"))
        .withColumn(
            "lot", evaluate_once(_permute_index(col("number"), size, f"faults {seed}"))
        )
        .select(*_generate_order_columns(spec), fault.alias("fault"))
    )

    def inject_fault(name: str) -> Column:
        invalid_value = lit(INVALID_VALUES[name]).cast(orders.schema[name].dataType)
        return when(col("fault").isin(name, ALL_FAULTS), invalid_value).otherwise(
            col(name)
        )

    return orders.withColumns(
        {name: inject_fault(name) for name in INVALID_VALUES}
    ).drop("fault")


def _generate_order_columns(spec: FeedSpec) -> list[Column]:
    def random_int(name: str, low: int, high: int) -> Column:
        digest = xxhash64(lit(f"{name} {spec.seed}"), "number")
        return pmod(digest, lit(high - low + 1)) + low

    def random_choice(name: str) -> Column:
        return get(
            lit(CATEGORICAL_VALUES[name]),
            random_int(name, 0, len(CATEGORICAL_VALUES[name]) - 1).cast("int"),
        )

    def random_id(name: str, prefix: str) -> Column:
        return concat(
            lit(prefix), lpad(random_int(name, 1, 999_999).cast("string"), 6, "0")
        )

    midnight = date_literal(spec.day).cast("timestamp_ntz")
    placed_at = timestamp_add(
        "SECOND", random_int("order_date", 0, 24 * 3600 - 1), midnight
    )
    cents = random_int("unit_price", 100, 9_999_999).cast("decimal(9,0)")
    columns = {
        "order_id": _format_uuid(
            md5(concat(lit(f"{spec.seed} "), col("number").cast("string")))
        ),
        "customer_id": random_id("customer_id", "C"),
        "order_date": replace(placed_at.cast("string"), lit(" "), lit("T")),
        "product_id": random_id("product_id", "P"),
        "category": random_choice("category"),
        "quantity": random_int("quantity", 1, 100),
        "unit_price": (cents * lit(Decimal("0.01"))).cast("decimal(18,2)"),
        "region": random_choice("region"),
        "payment_method": random_choice("payment_method"),
        "status": random_choice("status"),
    }
    return [column.alias(name) for name, column in columns.items()]


def _format_uuid(digest: Column) -> Column:
    """Format 32 hexadecimal digits as a version 4 UUID."""
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )


def count_faults(feed: DataFrame) -> DataFrame:
    """Count distinct orders with each single fault, all faults or none, plus duplicate rows."""
    failed_columns = concat_flag_names(
        {rule.column: rule.is_broken for rule in order_rules()}
    )
    columns_by_fault = {
        **{name: name for name in INVALID_VALUES},
        ALL_FAULTS: ",".join(INVALID_VALUES),
        "clean": "",
    }
    orders = feed.groupBy("order_id", failed_columns.alias("broken")).agg(
        count("*").alias("copies")
    )
    counts = orders.agg(
        *[
            count_if(col("broken") == names).alias(fault_type)
            for fault_type, names in columns_by_fault.items()
        ],
        total(col("copies") - 1).alias("duplicate"),
    )
    return counts.unpivot([], counts.columns, "kind", "row_count")


def run(spark: SparkSession, spec: FeedSpec, output_path: str) -> JobResult:
    """Write a load-test feed to ``<output>/orders`` as CSV."""
    return finish(
        "load-test feed", publish({"orders": generate_feed(spark, spec)}, output_path)
    )
