"""Publishing tables to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_publish(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table`` in batched inserts, one connection per partition.

    ``partitions`` caps the number of concurrent connections; the database's
    JDBC driver must be on the Spark classpath.
    """
    out = df if partitions is None else df.coalesce(partitions)
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
