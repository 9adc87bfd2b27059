"""JDBC export to a relational database, for tools that cannot read Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_to_database(
    df: DataFrame,
    url: str,
    table: str,
    *,
    batch_size: int = 1000,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``df`` to a table with batched inserts, using at most ``connections`` connections.

    The JDBC driver JAR must be on the classpath; ``options`` holds credentials and other Spark
    JDBC options. Each task commits independently, so a retried job can insert duplicate rows.
    Append to a staging table if duplicates are a concern.
    """
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "batchsize": batch_size,
        "numPartitions": connections,
    }
    df.write.save(format="jdbc", mode="append", **{**jdbc_options, **(options or {})})
