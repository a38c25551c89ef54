"""Declared schemas of the raw feeds and of the JSON payloads read from them.

Feeds are always read with these schemas so that a drifting export fails
loudly or yields NULLs in known places instead of silently changing types.
Money is ``decimal(14,2)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
EXACT = T.DecimalType(19, 5)
RATE = T.DecimalType(4, 2)
NTZ = T.TimestampNTZType()

ORDER_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)

ORDER_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("date", NTZ),
        T.StructField("final_status", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("order_items", T.ArrayType(ORDER_ITEM)),
        T.StructField("cost", MONEY),
        T.StructField("payment", MONEY),
        T.StructField("bonus_payment", MONEY),
        T.StructField("bonus_grant", MONEY),
        T.StructField(
            "statuses",
            T.ArrayType(
                T.StructType(
                    [T.StructField("status", T.StringType()), T.StructField("dttm", NTZ)]
                )
            ),
        ),
        T.StructField("update_ts", NTZ),
    ]
)

RESTAURANT_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "menu",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("price", MONEY),
                        T.StructField("category", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("update_ts", NTZ),
    ]
)

USER_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("update_ts", NTZ),
    ]
)

COURIER_API = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("fetched_at", NTZ),
    ]
)

DELIVERY_API = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_ts", NTZ),
        T.StructField("courier_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("delivery_ts", NTZ),
        T.StructField("rate", T.IntegerType()),
        T.StructField("sum", MONEY),
        T.StructField("tip_sum", MONEY),
        T.StructField("fetched_at", NTZ),
    ]
)

BONUS_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_ts", NTZ),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_value", T.StringType()),
    ]
)

BONUS_USERS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("order_user_id", T.StringType())]
)

BONUS_RANKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("bonus_percent", EXACT),
        T.StructField("min_payment_threshold", EXACT),
    ]
)

FEEDS: dict[str, T.StructType] = {
    "order_docs": ORDER_DOCS,
    "restaurant_docs": RESTAURANT_DOCS,
    "user_docs": USER_DOCS,
    "courier_api": COURIER_API,
    "delivery_api": DELIVERY_API,
    "bonus_events": BONUS_EVENTS,
    "bonus_users": BONUS_USERS,
    "bonus_ranks": BONUS_RANKS,
}

# The entries of a loyalty transaction that the sales fact reads.  Amounts are
# read as exact decimals straight from the JSON text.
PRODUCT_PAYMENT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("bonus_payment", EXACT),
        T.StructField("bonus_grant", EXACT),
    ]
)

# Staging envelope of a document: id, canonical JSON text, update time.
ENVELOPE = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_value", T.StringType()),
        T.StructField("update_ts", NTZ),
    ]
)
