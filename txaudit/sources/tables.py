"""Reading the audit tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Readers never pick columns or rows themselves: Catalyst prunes the
columns and pushes the filters of the operators down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER = "transacciones_procesadas"
LEDGER_SNAPSHOT = "transacciones_corte"
CUSTOMERS = "clientes"
ACCOUNTS = "cuentas"
FEED = "mensajes"
PREDICTIONS = "predicciones_modelo"
REPORTS = "reportes_regulatorios"
CATALOG_COLUMNS = "columnas_catalogo"
CATALOG_ROLES = "roles_catalogo"
GRANTS = "privilegios"
ROLE_POLICY = "politica_roles"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one audit table; a missing table raises instead of returning nothing."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A table stored in few large files yields few input splits; before a
    CPU-heavy per-row step (JSON parsing, sealing) such a scan is
    redistributed round-robin.  A large table already has many splits and is
    returned unchanged, so this never adds a shuffle at scale.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ``num_partitions``
    parallel range reads on a numeric ``partition_column`` when given.  A
    read failure raises; there is no fallback data."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned JDBC read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append_rows(df: DataFrame, target: str, table: str | None = None,
                properties: dict | None = None) -> None:
    """Append ``df`` to a Parquet table at ``target``, or, when ``target`` is
    a ``jdbc:`` URL, to ``table`` in that database."""
    if target.startswith("jdbc:"):
        writer = df.write.format("jdbc").option("url", target).option("dbtable", table)
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.mode("append").save()
    else:
        df.write.mode("append").parquet(target)
