"""Serving tables over JDBC: truncate-and-refill and appends.

These run against any database with a JDBC driver on the classpath; the
caller supplies the URL and connection properties (user, password, driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace the contents of ``table`` while keeping its definition and keys.

    ``truncate`` makes Spark empty the table instead of dropping and
    recreating it, so the primary key and column types survive.
    """
    df.write.option("truncate", True).jdbc(url=url, table=table, mode="overwrite", properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to ``table``."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)
