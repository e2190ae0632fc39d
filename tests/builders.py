"""Small tables built by the tests, in the declared shop schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.schemas import TABLES


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark, name: str, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def events(spark, rows):
    """rows: (event_id, user_id, event_type, event_ts[, channel, device_type])."""
    full = []
    for r in rows:
        eid, uid, etype, t = r[:4]
        channel = r[4] if len(r) > 4 else "organic"
        device = r[5] if len(r) > 5 else "mobile"
        full.append((eid, uid, None, etype, ts(t), channel, device))
    return table(spark, "shop_events", full)


def orders(spark, rows):
    """rows: (order_id, user_id, order_ts, amount[, channel, coupon_used])."""
    full = []
    for r in rows:
        oid, uid, t, amount = r[:4]
        channel = r[4] if len(r) > 4 else "organic"
        coupon = r[5] if len(r) > 5 else 0
        full.append((oid, uid, ts(t), Decimal(amount), channel, "mobile", coupon, None))
    return table(spark, "shop_orders", full)


def lines(spark, rows):
    """rows: (item_id, order_id, product_id, category, unit_price, quantity)."""
    return table(spark, "order_lines", [(i, o, p, c, Decimal(u), q) for i, o, p, c, u, q in rows])
