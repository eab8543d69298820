"""Small hand-made inputs with hand-derived results (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas

D = dt.date

# customer_id, age
CUSTOMERS = [("c1", 24.0), ("c2", 25.0), ("c3", 40.0), ("c4", 41.0), ("c5", 59.0), ("c6", 60.0),
             ("c7", None), ("c8", 99.0)]

# article_id, product_type_name, product_group_name, colour_group_name, department_name
ARTICLES = [
    (1, "Trousers", "Lower body", "Dark Blue", "Denim/Trousers"),
    (2, " t-shirt ", " upper body", "Off-White", "Tops & Tees"),
    (3, "Dress", "Full body", "2 Tone", "Niño 2-8"),
    (4, "Sweater", None, None, "Knitwear"),
    (5, None, "Accessories", "Black", None),
    (6, "Socks", "Hosiery", "White", "Basics"),
]

# t_dat, customer_id, article_id, price, sales_channel_id
SALES = [
    (D(2018, 12, 31), "c8", 6, 0.50, 1),
    (D(2019, 1, 15), "c1", 1, 0.10, 2),
    (D(2019, 1, 15), "c1", 1, 0.10, 2),
    (D(2019, 2, 28), "c1", 2, 0.15, 2),
    (D(2019, 4, 1), "c1", 3, 0.15, 1),
    (D(2019, 4, 1), "c1", 4, 0.10, 2),
    (D(2019, 4, 1), "c1", 5, 0.05, 2),
    (D(2019, 6, 1), "c2", 1, 0.00, 1),
    (D(2019, 7, 1), "c3", 1, 0.04, 1),
    (D(2019, 9, 1), "c4", 2, 0.03, 2),
    (D(2019, 9, 1), "c5", 2, 0.03, 2),
    (D(2019, 12, 1), "c7", 3, 0.05083051, 2),
    (D(2019, 12, 1), "c6", 4, 0.02, 1),
    (D(2019, 12, 31), "c9", 1, 0.09, 1),
]


def shoppers(spark: SparkSession, rows=CUSTOMERS) -> DataFrame:
    full = [(cid, None, None, "ACTIVE", "NONE", age, f"p-{cid}") for cid, age in rows]
    return spark.createDataFrame(full, schemas.SHOPPERS)


def articles(spark: SparkSession, rows=ARTICLES) -> DataFrame:
    full = [(aid, aid, f"name {aid}", 1, t, g, "Solid", c, "Dark", d, None, "Section", "Group", "desc")
            for aid, t, g, c, d in rows]
    return spark.createDataFrame(full, schemas.ARTICLES)


def purchases(spark: SparkSession, rows=SALES, arrival: dt.datetime | None = None) -> DataFrame:
    """Purchase lines, received the night after the sale unless ``arrival`` is given."""
    stamped = []
    for d, cid, aid, price, ch in rows:
        received = arrival or (dt.datetime.combine(d, dt.time(3)) + dt.timedelta(days=1) if d else dt.datetime(2019, 1, 1))
        stamped.append((d, cid, aid, price, ch, received))
    return spark.createDataFrame(stamped, schemas.PURCHASES)


def year_2019(df: DataFrame) -> DataFrame:
    return df.where((F.col("t_dat") >= D(2019, 1, 1)) & (F.col("t_dat") < D(2020, 1, 1)))
