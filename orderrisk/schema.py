"""Table specifications: schema, key, required columns and references.

The six landing-zone tables arrive as Parquet with these types. Keys are
64-bit integers and timestamps are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    # Columns that must not be null; every non-key column unless stated.
    required: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG, DOUBLE, STRING = T.LongType(), T.DoubleType(), T.StringType()
TS, DATE = T.TimestampNTZType(), T.DateType()

CUSTOMERS = _struct(("customer_id", LONG), ("full_name", STRING), ("email", STRING),
                    ("signup_date", STRING), ("country", STRING), ("loyalty_tier", STRING))
PRODUCTS = _struct(("product_id", LONG), ("product_name", STRING), ("category", STRING),
                   ("price", DOUBLE), ("sku", STRING))
SHOP_ORDERS = _struct(("order_id", LONG), ("customer_id", LONG), ("order_date", TS),
                      ("order_total", DOUBLE), ("payment_method", STRING),
                      ("order_status", STRING), ("ingested_at", TS))
ORDER_ITEMS = _struct(("item_id", LONG), ("order_id", LONG), ("product_id", LONG),
                      ("quantity", LONG), ("unit_price", DOUBLE))
FRAUD_SIGNALS = _struct(("order_id", LONG), ("ip_country", STRING), ("billing_country", STRING),
                        ("device_change_flag", LONG), ("high_value_flag", LONG),
                        ("payment_risk_score", DOUBLE), ("ingested_at", TS))
CHARGEBACKS = _struct(("chargeback_id", LONG), ("order_id", LONG), ("reported_at", TS),
                      ("reason_code", STRING), ("amount", DOUBLE))
AUDIT_LOG = _struct(("id", LONG), ("action", STRING), ("timestamp", TS), ("detail", STRING))


def _spec(name: str, schema: T.StructType, key: str) -> TableSpec:
    return TableSpec(name, schema, key, tuple(f.name for f in schema.fields if f.name != key))


SPECS: dict[str, TableSpec] = {
    "customers": _spec("customers", CUSTOMERS, "customer_id"),
    "products": _spec("products", PRODUCTS, "product_id"),
    "shop_orders": _spec("shop_orders", SHOP_ORDERS, "order_id"),
    "order_items": _spec("order_items", ORDER_ITEMS, "item_id"),
    "fraud_signals": _spec("fraud_signals", FRAUD_SIGNALS, "order_id"),
    "chargebacks": _spec("chargebacks", CHARGEBACKS, "chargeback_id"),
}

# The five tables of a load, in load order (parents before children).
LOAD_ORDER = ("customers", "products", "shop_orders", "order_items", "fraud_signals")

# References between tables: (child, child column, parent, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("fraud_signals", "order_id", "shop_orders", "order_id"),
    ("chargebacks", "order_id", "shop_orders", "order_id"),
)
