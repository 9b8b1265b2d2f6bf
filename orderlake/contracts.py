"""Table and topic contracts.

Each raw export table is published to one topic; each topic has a cleaning
contract: its fixed all-text wire schema, the columns that must be present, and
the columns cast to timestamp, int or double.  One contract drives batch and
streaming cleaning alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class TopicContract:
    topic: str
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    ints: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    key_column: str | None = None
    watermark_column: str | None = None
    watermark_delay: str | None = None
    partitions: int = 1
    extra: dict = field(default_factory=dict)

    @property
    def wire_schema(self) -> StructType:
        """Every field travels as a nullable JSON string."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def cast_columns(self) -> tuple[str, ...]:
        return self.timestamps + self.ints + self.doubles


ORDERS = TopicContract(
    topic="orders",
    table="shop_orders",
    columns=("order_id", "customer_id", "order_status", "order_purchase_timestamp",
             "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date"),
    required=("order_id", "customer_id"),
    timestamps=("order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date"),
    key_column="order_id",
    watermark_column="order_purchase_timestamp",
    watermark_delay="1 hour",
    partitions=3,
)

ORDER_ITEMS = TopicContract(
    topic="order_items",
    table="order_items",
    columns=("order_id", "order_item_id", "product_id", "seller_id",
             "shipping_limit_date", "price", "freight_value"),
    required=("order_id", "product_id", "seller_id"),
    timestamps=("shipping_limit_date",),
    ints=("order_item_id",),
    doubles=("price", "freight_value"),
    key_column="order_id",
    partitions=3,
)

ORDER_PAYMENTS = TopicContract(
    topic="order_payments",
    table="order_payments",
    columns=("order_id", "payment_sequential", "payment_type",
             "payment_installments", "payment_value"),
    required=("order_id",),
    ints=("payment_sequential", "payment_installments"),
    doubles=("payment_value",),
    key_column="order_id",
    partitions=3,
)

CUSTOMERS = TopicContract(
    topic="customers",
    table="customers",
    columns=("customer_id", "customer_unique_id", "customer_zip_code_prefix",
             "customer_city", "customer_state"),
    required=("customer_id",),
    partitions=3,
)

PRODUCTS = TopicContract(
    topic="products",
    table="products",
    # The misspelling "lenght" is part of the input contract.
    columns=("product_id", "product_category_name", "product_name_lenght",
             "product_description_lenght", "product_photos_qty", "product_weight_g",
             "product_length_cm", "product_height_cm", "product_width_cm"),
    required=("product_id",),
    doubles=("product_name_lenght", "product_description_lenght", "product_photos_qty",
             "product_weight_g", "product_length_cm", "product_height_cm",
             "product_width_cm"),
)

SELLERS = TopicContract(
    topic="sellers",
    table="sellers",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    required=("seller_id",),
)

# Publishing order of the six topics.
ALL_CONTRACTS: tuple[TopicContract, ...] = (
    CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, PRODUCTS, SELLERS)

EVENT_CONTRACTS = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)
REFERENCE_CONTRACTS = (CUSTOMERS, PRODUCTS, SELLERS)

BY_TOPIC = {c.topic: c for c in ALL_CONTRACTS}
BY_TABLE = {c.table: c for c in ALL_CONTRACTS}

# Status text that marks a canceled order; compared exactly, case-sensitive.
CANCELED = "canceled"
DELIVERED = "delivered"
UNSPECIFIED_CATEGORY = "unspecified"

# Envelope of one message as a broker source delivers it.
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
