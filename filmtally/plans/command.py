"""The report options as a command: run some of them on a folder of tables, without a request queue."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.plans.reports import REPORTS, report_batch, stored_columns
from filmtally.plans.requests import OPTION_QUERIES
from filmtally.sources.tables import Catalogue

STORED_EMPTY = {query for query, report in REPORTS.items() if report.keeps_empty and not report.by}


def check_options(options: list[tuple[str, str]]) -> None:
    """Raises for an unknown option or one given twice."""
    unknown = sorted({o for o, _ in options} - set(OPTION_QUERIES))
    if unknown:
        raise ValueError(f"unknown options {unknown}; there are {sorted(OPTION_QUERIES)}")
    repeated = [o for o, n in Counter(o for o, _ in options).items() if n > 1]
    if repeated:
        raise ValueError(f"options given more than once: {repeated}")


def run_options(spark: SparkSession, folder: str, options: list[tuple[str, str]], output_root: str) -> DataFrame:
    """Runs (option, value) pairs on the tables of ``folder`` and stores each result as CSV in a new folder under ``output_root``.

    The tables are ``movies``, ``ratings`` and ``tags``, each a ``.csv`` bound
    by its header or a ``.parquet``.  An unknown or repeated option raises
    before anything runs; an invalid value is reported and the others still run.
    One row per pair: ``option, value, valid, rows, header``.  ``header`` has the
    column names of the stored files, or null if there are none.
    """
    check_options(options)
    rows = [(i, option, value) for i, (option, value) in enumerate(options)]
    now = F.timestamp_seconds(F.lit(int(time.time())))
    asked = spark.createDataFrame(rows, "request_id bigint, option string, value string").withColumn("submitted_at", now)
    done = {r["request_id"]: r for r in report_batch(spark, Catalogue.load(spark, folder), asked, output_root).collect()}

    report = []
    for i, option, value in rows:
        query, count = OPTION_QUERIES[option], done[i]["rows"]
        stored = done[i]["valid"] and (count > 0 or query in STORED_EMPTY)
        report.append((option, value, done[i]["valid"], count, ",".join(stored_columns(query)) if stored else None))
    return spark.createDataFrame(report, "option string, value string, valid boolean, rows bigint, header string")
