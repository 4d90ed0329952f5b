"""Declared schemas and integrity rules of the stock, purchasing and sales tables.

Money and fractional bottle counts are ``decimal(10,2)``; identifiers are ``long``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(("product_id", _L), ("name", _S), ("brand", _S), ("type", _S),
                        ("quantity", MONEY), ("unit_price", MONEY)),
    "supplier_products": _struct(("supplier_id", _L), ("product_id", _L)),
    "drinks": _struct(("drink_id", _L), ("name", _S), ("price", MONEY)),
    "recipes": _struct(("drink_ingredient", _L), ("drink_id", _L), ("ingredient_type", _S),
                       ("ingredient_id", _L), ("quantity", _I)),
    "staff": _struct(("employee_id", _L), ("name", _S), ("position", _S), ("contact_info", _S)),
    "bills": _struct(("sale_id", _L), ("sale_date", _D), ("sale_total", MONEY), ("tip", MONEY),
                     ("total_amount", MONEY)),
    "bill_lines": _struct(("sale_detail_id", _L), ("sale_id", _L), ("drink_id", _L),
                          ("quantity", _I), ("unit_price", MONEY), ("employee_id", _L)),
    "stock_adjustments": _struct(("adjustment_id", _L), ("product_id", _L), ("adjustment_date", _D),
                                 ("quantity_change", _I), ("reason", _S),
                                 ("recorded_at", T.TimestampType())),
    "purchase_orders": _struct(("order_id", _L), ("supplier_id", _L), ("order_date", _D),
                               ("total_amount", MONEY)),
    "purchase_lines": _struct(("order_detail_id", _L), ("order_id", _L), ("product_id", _L),
                              ("quantity", _I), ("unit_price", MONEY)),
    "tip_updates": _struct(("update_id", _L), ("sale_id", _L), ("seq", _I), ("tip", MONEY),
                           ("updated_at", T.TimestampType())),
    "patron_orders": _struct(("customer_order_id", _L), ("customer_id", _L), ("sale_id", _L),
                             ("order_date", _D), ("total_amount", MONEY)),
}

#: The twelve ledger tables, which jobs over the full table set load, check and write.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Feeds from tills, vendors and the delivery door, each read only by the jobs that need it.
SCHEMAS |= {
    "bill_times": _struct(("sale_id", _L), ("sold_at", T.TimestampType())),
    "vendor_prices": _struct(("supplier_id", _L), ("product_id", _L), ("list_price", MONEY),
                             ("preferred", T.BooleanType())),
    "goods_receipts": _struct(("receipt_id", _L), ("order_detail_id", _L), ("received_date", _D),
                              ("quantity", _I)),
}

# Primary key of each table; vendor-product links have none.
PRIMARY_KEYS: dict[str, str] = {
    "products": "product_id",
    "drinks": "drink_id",
    "recipes": "drink_ingredient",
    "staff": "employee_id",
    "bills": "sale_id",
    "bill_lines": "sale_detail_id",
    "stock_adjustments": "adjustment_id",
    "purchase_orders": "order_id",
    "purchase_lines": "order_detail_id",
    "tip_updates": "update_id",
    "patron_orders": "customer_order_id",
}

# Reference edges as (child table, child column, parent table, parent key). Vendor and
# customer ids have no master table, so they are not checked.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("supplier_products", "product_id", "products", "product_id"),
    ("recipes", "ingredient_id", "products", "product_id"),
    ("stock_adjustments", "product_id", "products", "product_id"),
    ("purchase_lines", "product_id", "products", "product_id"),
    ("recipes", "drink_id", "drinks", "drink_id"),
    ("bill_lines", "drink_id", "drinks", "drink_id"),
    ("bill_lines", "employee_id", "staff", "employee_id"),
    ("bill_lines", "sale_id", "bills", "sale_id"),
    ("tip_updates", "sale_id", "bills", "sale_id"),
    ("patron_orders", "sale_id", "bills", "sale_id"),
    ("purchase_lines", "order_id", "purchase_orders", "order_id"),
)

# Enum domains, compared ignoring case: product names and types, recipe ingredient
# types, stock adjustment reasons.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("products", "name"): ("whiskey", "vodka", "rum", "gin", "tequila"),
    ("products", "type"): ("beer", "wine", "spirits"),
    ("recipes", "ingredient_type"): ("hard_liquor", "non_alcoholic", "cordials_liqueurs"),
    ("stock_adjustments", "reason"): ("spilled", "theft", "promotion"),
}

# Declared maximum lengths of text columns, in characters.
LENGTH_LIMITS: dict[tuple[str, str], int] = {
    ("products", "brand"): 50,
    ("drinks", "name"): 50,
    ("staff", "name"): 50,
    ("staff", "position"): 50,
    ("staff", "contact_info"): 100,
}

# Reorder rule of the restock procedure: order when stock is below 36 bottles, 72 at a time.
REORDER_LEVEL = 36
REORDER_QUANTITY = 72
# One pour is 1/22 of a bottle.
POURS_PER_BOTTLE = 22
