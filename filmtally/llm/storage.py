"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from filmtally.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read back; a lost executor costs no recomputation."""
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
