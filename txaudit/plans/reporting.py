"""The monthly regulatory report job and its parts.

``regulatory_report`` builds and seals one document per month, appends the
report IDs not stored yet to a report table and exports each month's
document as JSON.  Tables written by a run go to a fresh folder under the
session's shared checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from txaudit.operators import documents as dc
from txaudit.plans.common import as_of_or_default, ledger_now
from txaudit.session import materialize, path_exists, work_dir
from txaudit.sources.tables import CUSTOMERS, REPORTS, read_table


def report_build(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 months: list[str] | None = None) -> DataFrame:
    """One report document per ledger month."""
    return dc.report_build(ledger_now(spark, data_dir), read_table(spark, data_dir, CUSTOMERS),
                           as_of_or_default(as_of), months)


def report_seal(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                months: list[str] | None = None) -> DataFrame:
    """Built documents with their seal and stored JSON text."""
    return dc.report_seal(report_build(spark, data_dir, as_of, months))


def report_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed seal of every stored report."""
    return dc.report_verify(read_table(spark, data_dir, REPORTS))


def regulatory_report(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                      months: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Build, seal, store once per report ID and export; returns the rows
    appended to the report table."""
    as_of = as_of_or_default(as_of)
    out = out_dir or work_dir(spark, "regulatory_report")
    stored = read_table(spark, data_dir, REPORTS)
    sealed = dc.report_seal(report_build(spark, data_dir, as_of, months))
    table = os.path.join(out, "reportes_regulatorios")
    if path_exists(spark, table):
        # An earlier run into the same folder has stored its reports there.
        stored = stored.unionByName(spark.read.parquet(table), allowMissingColumns=True)
    appended = materialize(dc.new_reports(sealed, stored, as_of))
    appended.write.mode("append").parquet(table)
    dc.export_documents(spark.read.parquet(table), os.path.join(out, "export"))
    return appended


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each month's current stored document and read the files back."""
    out = out_dir or work_dir(spark, "report_export")
    return dc.export_documents(read_table(spark, data_dir, REPORTS), os.path.join(out, "export"))
