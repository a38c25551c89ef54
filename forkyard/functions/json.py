"""JSON in and out of the staging layer.

Documents are staged as canonical JSON text: every column a key, keys sorted at
every depth, NULLs written as ``null``, non-ASCII text kept, decimals as JSON
numbers and timestamps as text.  Loyalty events arrive as JSON text and are
parsed once, into variant, then into typed columns, so amounts never pass
through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.functions.time import SECOND_TEXT

MICRO_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def sorted_struct(col: Column, data_type: T.DataType) -> Column:
    """Rebuild nested structs with their fields in code-point order of the names.

    A NULL struct stays NULL; arrays are mapped element by element in order.
    """
    if isinstance(data_type, T.StructType):
        fields = sorted(data_type.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[sorted_struct(col[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(data_type, T.ArrayType):
        return F.transform(col, lambda x: sorted_struct(x, data_type.elementType))
    return col


def to_canonical_json(df_schema: T.StructType, cols: list[str] | None = None,
                      timestamp_format: str = SECOND_TEXT, sort_keys: bool = True) -> Column:
    """JSON text of the given top-level columns (all by default).

    Keys are sorted at every depth unless ``sort_keys`` is false (API payloads
    keep their field order); NULL fields are written as ``null``.
    """
    names = cols or df_schema.fieldNames()
    types = {f.name: f.dataType for f in df_schema.fields}
    if sort_keys:
        names = sorted(names)
        body = F.struct(*[sorted_struct(F.col(n), types[n]).alias(n) for n in names])
    else:
        body = F.struct(*[F.col(n) for n in names])
    return F.to_json(
        body,
        {"ignoreNullFields": "false", "timestampNTZFormat": timestamp_format},
    )


# Typed view of a usable loyalty transaction.  Numbers are read straight from
# the JSON text into decimals.
PAYLOAD_SCHEMA = (
    "user_id bigint, order_id string, order_date string, "
    "product_payments array<struct<product_id string, bonus_payment decimal(19,5), bonus_grant decimal(19,5)>>, "
    "payment_sum decimal(38,10), granted_sum decimal(38,10)"
)


def parse_bonus_transactions(df: DataFrame, col: str = "event_value") -> DataFrame:
    """Add the parsed fields of a ``bonus_transaction`` JSON value to ``df``.

    ``reason`` is NULL for a usable value, else ``malformed_json`` (not one
    complete JSON object), ``missing_order_id`` (absent, NULL or not text) or
    ``missing_payments`` (absent or not an array).  Typed fields (``user_id,
    order_id, order_date, product_payments, payments, payment_sum,
    granted_sum``) are NULL unless the value is usable.

    Validity is judged on the variant form of the text (parsed once, in its
    own projection, so Spark does not inline it per use); the typed fields
    come from ``from_json`` with a declared schema, which streams the text
    straight into decimals.
    """
    text = F.col(col)
    parsed = df.withColumn("_v", F.try_parse_json(text))
    v = F.col("_v")
    typed = parsed.withColumn(
        "_order_id_type", F.schema_of_variant(F.try_variant_get(v, "$.order_id", "variant"))
    ).withColumn(
        "_payments", F.try_variant_get(v, "$.product_payments", "array<variant>")
    )
    is_object = v.isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed_json"))
        .when(F.coalesce(F.col("_order_id_type"), F.lit("")) != "STRING", F.lit("missing_order_id"))
        .when(F.col("_payments").isNull(), F.lit("missing_payments"))
    )
    checked = typed.withColumn("reason", reason).withColumn("_p", F.from_json(text, PAYLOAD_SCHEMA))
    ok = F.col("reason").isNull()

    def field(name: str) -> Column:
        return F.when(ok, F.col(f"_p.{name}"))

    return checked.select(
        *df.columns,
        "reason",
        field("user_id").alias("user_id"),
        field("order_id").alias("order_id"),
        field("order_date").alias("order_date"),
        field("product_payments").alias("product_payments"),
        F.when(ok, F.size("_payments")).alias("payments"),
        field("payment_sum").alias("payment_sum"),
        field("granted_sum").alias("granted_sum"),
    )
