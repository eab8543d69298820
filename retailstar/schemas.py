"""Declared schemas of the raw sources and the warehouse tables, plus the column rules
the warehouse enforces (required values, text lengths, price range)."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw sources
PURCHASES = T.StructType([
    T.StructField("t_dat", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales_channel_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("fn", T.DoubleType()),
    T.StructField("active", T.DoubleType()),
    T.StructField("club_member_status", T.StringType()),
    T.StructField("fashion_news_frequency", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("postal_code", T.StringType()),
])


ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("product_code", T.LongType()),
    T.StructField("prod_name", T.StringType()),
    T.StructField("product_type_no", T.IntegerType()),
    T.StructField("product_type_name", T.StringType()),
    T.StructField("product_group_name", T.StringType()),
    T.StructField("graphical_appearance_name", T.StringType()),
    T.StructField("colour_group_name", T.StringType()),
    T.StructField("perceived_colour_value_name", T.StringType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("garment_group_name", T.StringType()),
    T.StructField("detail_desc", T.StringType()),
])

ARTICLE_ATTRIBUTES = ["product_type_name", "product_group_name", "colour_group_name",
                      "department_name", "index_name"]

SHOPPER_UPDATES = T.StructType([
    T.StructField("delivered_on", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("club_member_status", T.StringType()),
    T.StructField("fashion_news_frequency", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("t_dat", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sales_channel_id", T.IntegerType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed purchase rows parsed from delivered CSV files.
LANDED_PURCHASES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("t_dat", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales_channel_id", T.IntegerType()),
])

# ---------------------------------------------------------------- warehouse
DIM_CUSTOMER = T.StructType([
    T.StructField("customer_sk", T.LongType(), False),
    T.StructField("customer_id_nk", T.StringType(), False),
    T.StructField("age", T.IntegerType()),
    T.StructField("generation_cohort", T.StringType()),
    T.StructField("club_member_status", T.StringType()),
    T.StructField("fashion_news_frequency", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

DIM_ARTICLE = T.StructType([
    T.StructField("article_sk", T.LongType(), False),
    T.StructField("article_id_nk", T.StringType(), False),
    T.StructField("product_type_name", T.StringType()),
    T.StructField("product_group_name", T.StringType()),
    T.StructField("colour_group_name", T.StringType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_sk", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("quarter", T.IntegerType(), False),
    T.StructField("season", T.StringType()),
])

DIM_CHANNEL = T.StructType([
    T.StructField("channel_sk", T.LongType(), False),
    T.StructField("sales_channel_id", T.IntegerType(), False),
])

FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType(), False),
    T.StructField("date_sk", T.IntegerType()),
    T.StructField("customer_sk", T.LongType()),
    T.StructField("article_sk", T.LongType()),
    T.StructField("channel_sk", T.LongType()),
    T.StructField("price", T.DecimalType(10, 6), False),
])

WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_article": DIM_ARTICLE,
    "dim_date": DIM_DATE,
    "dim_channel": DIM_CHANNEL,
    "fact_sales": FACT_SALES,
}

# Surrogate key and natural key of each dimension.

# Keys whose values must be unique in each table.
UNIQUE_KEYS = [
    ("dim_customer", "customer_sk"), ("dim_customer", "customer_id_nk"),
    ("dim_article", "article_sk"), ("dim_article", "article_id_nk"),
    ("dim_date", "date_sk"),
    ("dim_channel", "channel_sk"), ("dim_channel", "sales_channel_id"),
    ("fact_sales", "sale_id"),
]

# Required (not null) columns checked before a load writes anything.
NOT_NULL_RULES = {
    "dim_customer": ["customer_id_nk"],
    "dim_article": ["article_id_nk"],
    "dim_date": ["date_sk", "full_date", "year", "month", "day", "quarter"],
    "dim_channel": ["sales_channel_id"],
    "fact_sales": ["price"],
}

# Maximum text length, in characters, of the warehouse's text columns.
MAX_LENGTH_RULES = {
    "dim_customer": {"customer_id_nk": 255, "generation_cohort": 50, "club_member_status": 50,
                     "fashion_news_frequency": 50, "postal_code": 255},
    "dim_article": {"article_id_nk": 20, "product_type_name": 100, "product_group_name": 100,
                    "colour_group_name": 100, "department_name": 100, "index_name": 100},
    "dim_date": {"season": 20},
}

# Prices are stored as NUMERIC(10,6): the absolute value must stay below this bound.
PRICE_LIMIT = 10000
PRICE_TYPE = T.DecimalType(10, 6)
MONEY_SUM_TYPE = T.DecimalType(20, 6)
MONEY_AVG_TYPE = T.DecimalType(14, 10)
GROWTH_TYPE = T.DecimalType(12, 2)

# Columns of the published report and dashboard datasets, on which their readers rely.
DATASETS = {
    "monthly_growth": "sales_month date, generation_cohort string, active_customers bigint, revenue decimal(20,6), "
                      "previous_revenue decimal(20,6), growth_pct decimal(12,2)",
    "product_performance": "product_group string, product_type string, avg_price decimal(14,10), "
                           "revenue decimal(20,6), sales_count bigint",
    "catalogue_cleanup": "article_id_nk string, colour_group_name string, department_name string, main_tone string, "
                         "clean_department string",
    "top_products_by_cohort": "generation_cohort string, product_type string, revenue decimal(20,6), revenue_rank int",
    "ytd_revenue_by_channel": "year int, month int, generation_cohort string, sales_channel_id int, "
                              "revenue decimal(20,6), ytd_revenue decimal(20,6)",
    "kpi_summary": "total_revenue decimal(20,6), active_customers bigint, avg_ticket decimal(14,10)",
    "tone_breakdown": "main_tone string, revenue decimal(20,6), sales_count bigint",
    "kpis_by_month_and_cohort": "sales_month date, generation_cohort string, revenue decimal(20,6), "
                                "active_customers bigint, sales_count bigint, avg_ticket decimal(14,10)",
}
