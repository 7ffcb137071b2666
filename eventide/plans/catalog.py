"""Catalog listing: the data set's tables as the session catalog exposes them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import EVENT_TABLES, read_table


def register_tables(spark: SparkSession, data_dir: str, tables=EVENT_TABLES) -> list[str]:
    """Expose each table of the data set as a temporary view under its own name."""
    for t in tables:
        read_table(spark, data_dir, t).createOrReplaceTempView(t)
    return list(tables)


def catalog_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog and database, and every table of the data set by name, with its
    column count and row count (counted by Spark from the table itself)."""
    names = register_tables(spark, data_dir)
    catalog = spark.catalog.currentCatalog()
    database = spark.catalog.currentDatabase()
    listed = {t.name: t for t in spark.catalog.listTables() if t.name in names}
    parts = []
    for name in names:
        t = listed[name]
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(catalog).alias("current_catalog"), F.lit(database).alias("current_database"),
            F.lit(name).alias("table_name"), F.lit(t.tableType).alias("table_type"),
            F.lit(bool(t.isTemporary)).alias("is_temporary"),
            F.lit(len(spark.table(name).columns)).alias("column_count"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_default(spark: SparkSession) -> DataFrame:
    """The current catalog and database, from a query without FROM."""
    return spark.sql("SELECT current_catalog() AS current_catalog, current_database() AS current_database")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose a DataFrame (batch or stream) as a view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def jdbc_catalog_tables(spark: SparkSession, name: str, url: str, namespace: str | None = None,
                        driver: str | None = None) -> DataFrame:
    """Register a relational database as catalog `name` and list its tables by name."""
    spark.conf.set(f"spark.sql.catalog.{name}", JDBC_CATALOG)
    spark.conf.set(f"spark.sql.catalog.{name}.url", url)
    if driver:
        spark.conf.set(f"spark.sql.catalog.{name}.driver", driver)
    where = f"{name}.{namespace}" if namespace else name
    return spark.sql(f"SHOW TABLES IN {where}")
