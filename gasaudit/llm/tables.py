"""Small helpers that the text operators share: free column names and written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.plans.storage import shared_root


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    It cuts the lineage, so a lost executor costs no recomputation of what
    lies behind, and later readers load only the columns they need.
    """
    path = f"{shared_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(doc_id: str, divisor: int):
    """crc32 of the id written as text, modulo ``divisor``: a stable split of documents."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(divisor))
