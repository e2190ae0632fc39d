"""Declared shape of the six shop tables.

Each table has a fixed schema, a first-column key, NOT NULL columns, maximum
string lengths in characters, defaults for absent columns and, for child
tables, the column that must match a loaded parent row.  The load, the audit
and the conform step all read their rules from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    # columns whose values get the carriage-return clean-up
    label_columns: tuple[str, ...] = ()
    # (child column, parent table, parent column)
    parent: tuple[str, str, str] | None = None
    extra: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def bounded_strings(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()

SHOPPERS = TableSpec(
    "shoppers",
    (
        Column("user_id", S, max_length=20),
        Column("signup_date", T.DateType()),
        Column("channel", S, max_length=30),
        Column("device_type", S, max_length=20),
        Column("country", S, nullable=True, max_length=50, default="India"),
    ),
    label_columns=("channel",),
)

WEB_SESSIONS = TableSpec(
    "web_sessions",
    (
        Column("session_id", S, max_length=20),
        Column("user_id", S, max_length=20),
        Column("session_date", T.DateType()),
        Column("channel", S, max_length=30),
        Column("device_type", S, max_length=20),
        Column("duration_sec", T.IntegerType(), nullable=True, default=0),
    ),
    label_columns=("channel",),
    parent=("user_id", "shoppers", "user_id"),
)

SHOP_EVENTS = TableSpec(
    "shop_events",
    (
        Column("event_id", S, max_length=20),
        Column("user_id", S, max_length=20),
        Column("session_id", S, nullable=True, max_length=20),
        Column("event_type", S, max_length=30),
        Column("event_ts", T.TimestampNTZType()),
        Column("channel", S, max_length=30),
        Column("device_type", S, max_length=20),
    ),
    label_columns=("event_type", "channel", "device_type"),
    parent=("user_id", "shoppers", "user_id"),
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        Column("order_id", S, max_length=20),
        Column("user_id", S, max_length=20),
        Column("order_ts", T.TimestampNTZType()),
        Column("total_amount", MONEY),
        Column("channel", S, max_length=30),
        Column("device_type", S, max_length=20),
        Column("coupon_used", T.ByteType(), nullable=True, default=0),
        Column("coupon_code", S, nullable=True, max_length=20),
    ),
    label_columns=("channel",),
    parent=("user_id", "shoppers", "user_id"),
)

ORDER_LINES = TableSpec(
    "order_lines",
    (
        Column("item_id", S, max_length=20),
        Column("order_id", S, max_length=20),
        Column("product_id", S, max_length=20),
        Column("category", S, max_length=30),
        Column("unit_price", MONEY),
        Column("quantity", T.IntegerType(), default=1),
    ),
    label_columns=("category",),
    parent=("order_id", "shop_orders", "order_id"),
)

AD_SPEND = TableSpec(
    "ad_spend",
    (
        Column("spend_id", T.LongType()),
        Column("spend_date", T.DateType()),
        Column("channel", S, max_length=30),
        Column("spend_usd", MONEY),
    ),
)

# Parents before children: every child is checked against a loaded parent.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (SHOPPERS, WEB_SESSIONS, SHOP_EVENTS, SHOP_ORDERS, ORDER_LINES, AD_SPEND)
}
TABLE_ORDER: tuple[str, ...] = tuple(TABLES)

# The funnel stages, in order.
FUNNEL_STAGES: tuple[str, ...] = ("visit", "product_view", "add_to_cart", "checkout_start", "purchase")
