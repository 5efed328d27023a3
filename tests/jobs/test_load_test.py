import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from siftmill.plans.orders import load_test
from siftmill.plans.orders.load_test import FeedSpec
from tests.comparing import rows


def test_generates_exact_invalid_and_duplicate_row_counts(spark, tmp_path):
    orders_df = load_test.run(spark, FeedSpec(1000, 0.15, 0.05, 0.29), str(tmp_path))[
        "orders"
    ]
    assert dict(rows(load_test.count_faults(orders_df))) == {
        "quantity": 37,
        "unit_price": 37,
        "order_date": 37,
        "customer_id": 18,
        "product_id": 19,
        "all_faults": 50,
        "clean": 802,
        "duplicate": 290,
    }
    assert Counter(Counter(rows(orders_df)).values()) == {1: 710, 2: 290}


def test_generated_rows_depend_on_seed_but_not_partition_count(spark, monkeypatch):
    feed = load_test.generate_feed(spark, FeedSpec(300)).collect()
    monkeypatch.setattr(load_test, "ROWS_PER_TASK", 17)
    assert load_test.generate_feed(spark, FeedSpec(300)).collect() == feed
    assert not set(
        load_test.generate_feed(spark, FeedSpec(300, seed=1)).collect()
    ) & set(feed)


def test_values_are_uniform_within_their_ranges(spark):
    feed = load_test.generate_feed(spark, FeedSpec(6000, 0, 0, 0)).collect()
    assert {uuid.UUID(row.order_id).version for row in feed} == {4}
    assert {row.quantity for row in feed} == set(range(1, 101))
    assert all(1 <= row.unit_price <= Decimal("99999.99") for row in feed)
    assert {dt.datetime.fromisoformat(row.order_date).date() for row in feed} == {
        FeedSpec.day
    }
    for column, choices in load_test.CATEGORICAL_VALUES.items():
        expected = dict.fromkeys(choices, 6000 / len(choices))
        assert Counter(row[column] for row in feed) == pytest.approx(expected, rel=0.1)


def test_invalid_rows_are_evenly_distributed(spark):
    feed = load_test.generate_feed(spark, FeedSpec(4000, 0, 0.25, 0)).collect()
    invalid_per_bucket = Counter(
        i // 1000 for i, row in enumerate(feed) if row.quantity == -1
    )
    assert invalid_per_bucket == pytest.approx(dict.fromkeys(range(4), 250), rel=0.2)


def test_feed_spec_rejects_combined_invalid_rate_above_one():
    with pytest.raises(ValueError):
        FeedSpec(10, invalid_rate=0.6, all_invalid_rate=0.6)
