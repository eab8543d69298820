"""Readers for the raw retail sources: Parquet or CSV tables with declared schemas,
keyword file selection in landing folders, delivered CSV text lines and JDBC tables."""

from retailstar.sources.tables import (
    read_articles,
    read_landing_lines,
    read_purchases,
    read_shopper_updates,
    read_shoppers,
    read_table,
)

__all__ = [
    "read_articles", "read_landing_lines", "read_purchases", "read_shopper_updates",
    "read_shoppers", "read_table",
]
