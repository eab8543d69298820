"""Data-quality audits of warehouse tables.

Each audit returns a small DataFrame of findings.  Key and domain rules re-state the
relational constraints (primary keys, NOT NULL, VARCHAR lengths, NUMERIC range) as
queries, because Parquet tables do not enforce them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.schemas import MAX_LENGTH_RULES, NOT_NULL_RULES, PRICE_LIMIT

def _severity(violations, level: str = "error"):
    return F.when(violations > 0, F.lit(level)).otherwise(F.lit("ok"))


def article_orphans(facts: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Facts whose article key is null or matches no article row; one row, any orphan is
    an error.  A left anti join, so null keys count as orphans."""
    orphans = facts.select("article_sk").join(dim_article.select("article_sk"), "article_sk", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("article_orphans").alias("check"), F.lit("fact_sales").alias("table_name"),
        F.col("violations").cast("long").alias("violations"),
        _severity(F.col("violations")).alias("severity"))


FOREIGN_KEYS = [
    ("date_sk", "dim_date"),
    ("customer_sk", "dim_customer"),
    ("article_sk", "dim_article"),
    ("channel_sk", "dim_channel"),
]


def foreign_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key: facts with a non-null key that matches no row of its dimension."""
    parts = []
    for column, dim in FOREIGN_KEYS:
        missing = (facts.select(column).where(F.col(column).isNotNull())
                   .join(dims[dim].select(column), column, "left_anti"))
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(column).alias("fact_column"), F.lit(dim).alias("dimension"),
            F.col("violations").cast("long").alias("violations")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("severity", _severity(F.col("violations")))


def key_uniqueness(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Per (table, key): distinct non-null values occurring more than once, and the rows
    beyond the first of each such value."""
    parts = []
    for table, column in keys:
        counts = (tables[table].select(column).where(F.col(column).isNotNull())
                  .groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        parts.append(counts.agg(
            F.count(F.lit(1)).cast("long").alias("repeated_values"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                    "repeated_values", "extra_rows"))
    return reduce(DataFrame.unionByName, parts)


def column_domains(tables: dict[str, DataFrame], price_table: str = "fact_sales",
                   price_col: str = "price") -> DataFrame:
    """One row per (table, column, rule) with the violating row count, zero included.

    One aggregation pass per table evaluates all of that table's rules together.
    """
    parts = []
    for table, df in tables.items():
        rules = []
        for column in NOT_NULL_RULES.get(table, []):
            rules.append((column, "not_null", F.col(column).isNull()))
        for column, limit in MAX_LENGTH_RULES.get(table, {}).items():
            rules.append((column, "max_length", F.length(F.col(column)) > limit))
        if table == price_table:
            rules.append((price_col, "range", F.abs(F.col(price_col)) >= PRICE_LIMIT))
        if not rules:
            continue
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}")
                          for i, (_, _, cond) in enumerate(rules)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)])).alias("r")).select("r.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)

def warehouse_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Every structural rule of the stored star in one table: key uniqueness, foreign
    keys, article orphans and column domains, one row per (check, table, column) with its
    violation count."""
    from retailstar.schemas import UNIQUE_KEYS

    uniq = key_uniqueness(tables, UNIQUE_KEYS).select(
        F.lit("unique").alias("check"), "table_name", F.col("key_column").alias("column_name"),
        F.col("extra_rows").alias("violations"))
    fks = foreign_keys(tables["fact_sales"], tables).select(
        F.lit("foreign_key").alias("check"), F.lit("fact_sales").alias("table_name"),
        F.col("fact_column").alias("column_name"), "violations")
    orphans = article_orphans(tables["fact_sales"], tables["dim_article"]).select(
        F.lit("article_orphans").alias("check"), "table_name", F.lit("article_sk").alias("column_name"), "violations")
    domains = column_domains(tables).select(
        F.col("rule").alias("check"), "table_name", "column_name", "violations")
    return (uniq.unionByName(fks).unionByName(orphans).unionByName(domains)
            .orderBy("check", "table_name", "column_name"))
