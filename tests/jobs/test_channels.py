import json
from decimal import Decimal

from siftmill.plans.channels import assortment, combined
from siftmill.plans.orders.cleaning import clean_orders
from siftmill.sources.tables import (
    ORDER_DOCUMENTS,
    ORDER_FEED,
    PRODUCT_SNAPSHOTS,
    SALES_RAW,
)
from tests.builders import add_line_numbers, make_order, make_product
from tests.comparing import rows


def test_staging_retains_invalid_order_lines(frame):
    json_without_id = json.dumps({"orders": [{"items": [{"quantity": 2}, None]}]})
    order_lines_df = combined.union_order_lines(
        frame(ORDER_FEED.ddl, add_line_numbers([make_order("a", quantity=-1)])),
        frame(SALES_RAW.ddl, [{"line_no": 1, "quantity": "two"}]),
        frame(ORDER_DOCUMENTS.ddl, [(1, json_without_id), (2, json_without_id[:-1])]),
    )
    assert rows(order_lines_df, "channel", "order_id", "quantity") == [
        ("documents", None, None),
        ("documents", None, 2.0),
        ("feed", "a", -1.0),
        ("stores", None, None),
    ]


def test_orders_join_catalogue_on_exact_product_id_and_date(frame):
    records = [
        make_order("a", 1, unit_price=Decimal("99.5")),
        make_order("b", 2),
        make_order("c", 1, product_id="P1"),
    ]
    orders_df = clean_orders(frame(ORDER_FEED.ddl, add_line_numbers(records)))
    catalogue_df = frame(
        PRODUCT_SNAPSHOTS.ddl, [make_product("p1", 1), make_product("unsold", 1)]
    )
    assert rows(
        assortment.compare_to_list_prices(orders_df, catalogue_df),
        "order_id",
        "price_gap",
    ) == [("a", -0.5)]
    assert rows(
        assortment.find_unlisted_products(orders_df, catalogue_df), "product_id"
    ) == [("P1",)]
    revenues = rows(
        assortment.compute_sell_through(orders_df, catalogue_df),
        "product_id",
        "total_revenue",
    )
    assert revenues == [("p1", 199.5), ("unsold", 0.0)]
