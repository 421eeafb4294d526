"""Column lists, declared schemas and the fixed values the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of an export line, in export order.
EXPORT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]

# Columns added when a file is landed; they locate a line but are not part of it.
LANDING_COLUMNS = ["source_file", "line_no", "ingested_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[1:16]]
    + [
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns derived while cleaning, in the order they are added.
FEATURE_COLUMNS = [
    "order_year", "order_month", "order_month_name", "order_quarter",
    "order_day", "shipping_days", "profit_margin", "is_loss", "discount_band",
]

CLEAN_COLUMNS = EXPORT_COLUMNS + FEATURE_COLUMNS

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType()) if f.name in ("order_date", "ship_date") else f
        for f in RAW_SCHEMA.fields
        if f.name in EXPORT_COLUMNS
    ]
    + [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_month_name", T.StringType()),
        T.StructField("order_quarter", T.StringType()),
        T.StructField("order_day", T.StringType()),
        T.StructField("shipping_days", T.IntegerType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("is_loss", T.BooleanType()),
        T.StructField("discount_band", T.StringType()),
    ]
)

# Header names of an export after normalisation, in export order.
EXPECTED_HEADER = [
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode",
    "Customer_ID", "Customer_Name", "Segment", "City", "State",
    "Postal_Code", "Region", "Product_ID", "Category", "Sub_Category",
    "Product_Name", "Sales", "Quantity", "Discount", "Profit",
]

# Discount bands: (lower bound exclusive, upper bound inclusive, label), in band order.
DISCOUNT_BANDS = [
    (-0.01, 0.0, "No Discount"),
    (0.0, 0.1, "1-10%"),
    (0.1, 0.2, "11-20%"),
    (0.2, 0.3, "21-30%"),
    (0.3, 0.5, "31-50%"),
    (0.5, 1.0, "51%+"),
]

# Date formats accepted for order and ship dates, with the shape each must have.
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]

# Text length limits of the warehouse tables, in characters.
TEXT_LIMITS = {
    "order_id": 20, "customer_id": 20, "product_id": 20, "postal_code": 20,
    "customer_name": 100, "city": 100, "state": 100,
    "product_name": 255,
    "category": 50, "sub_category": 50, "region": 50, "segment": 50, "ship_mode": 50,
}

# Keys of the fact table; a longer value rejects the whole line.
FACT_KEY_LIMIT = 20
FACT_KEY_COLUMNS = ["order_id", "customer_id", "product_id"]

# Amount limits: decimal(10,2) money holds below 10^8, decimal(5,2) discount below 1000.
MONEY_LIMIT = 10**8
DISCOUNT_LIMIT = 1000

DEFAULT_COUNTRY = "United States"

STAR_TABLES = ["dim_region", "dim_segment", "dim_ship_mode", "dim_customer", "dim_product", "fact_orders"]

FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode_id",
    "customer_id", "product_id", "sales", "quantity", "discount", "profit",
    "profit_margin", "shipping_days", "order_year", "order_month",
    "order_month_name", "order_quarter", "order_day", "discount_band", "is_loss",
]

STAR_SCHEMAS = {
    "dim_region": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "dim_segment": T.StructType([
        T.StructField("segment_id", T.LongType()),
        T.StructField("segment", T.StringType()),
    ]),
    "dim_ship_mode": T.StructType([
        T.StructField("ship_mode_id", T.LongType()),
        T.StructField("ship_mode", T.StringType()),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region_id", T.LongType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]),
    "fact_orders": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("sales", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DecimalType(5, 2)),
        T.StructField("profit", T.DecimalType(10, 2)),
        T.StructField("profit_margin", T.DecimalType(10, 2)),
        T.StructField("shipping_days", T.IntegerType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_month_name", T.StringType()),
        T.StructField("order_quarter", T.StringType()),
        T.StructField("order_day", T.StringType()),
        T.StructField("discount_band", T.StringType()),
        T.StructField("is_loss", T.ByteType()),
    ]),
}

EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.StringType()),
])
