"""Registration of views and external tables in the Spark session catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalstar.schema import quoted, sql_string_literal
from vitalstar.sources import files
from vitalstar.sources.tables import read_table, table_names


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the current snapshot of each table in a data folder or warehouse as a temp view."""
    for name in table_names(spark, folder):
        read_table(spark, folder, name).createOrReplaceTempView(quoted(name))


def save_external_table(
    df: DataFrame, database: str, name: str, folder: str
) -> DataFrame:
    """Save ``df`` under ``folder`` as the external table ``database.name`` and read it back.

    For an existing table, only the location is updated, and only after the write completes.
    Readers never see a partial table, and the previous files are left in place.
    """
    spark = df.sparkSession
    folder = files.qualify_path(spark, folder)
    location = f"{folder}/{name}/{uuid.uuid4().hex}"
    table = f"{quoted(database)}.{quoted(name)}"
    df.write.parquet(location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string_literal(folder)}"
    )
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string_literal(location)}")
    else:
        spark.catalog.createTable(table, location, "parquet", df.schema)
    return spark.read.schema(df.schema).parquet(location)
