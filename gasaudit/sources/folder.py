"""Invoice and self-bill files as they arrive: XML documents in a folder tree."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def load_invoice_folder(spark: SparkSession, root: str) -> DataFrame:
    """The file table that every check starts from, read from the XML files below ``root``.

    ``root`` is an absolute path or a URL. A file's place below it is its ``file_path``; the first part is
    its ``folder`` (``invoices``, ``self_bills``). Names stay as they are on disk, and texts character for
    character. Files count whose name ends in ``.xml`` in any letter case, whatever they hold; Spark
    skips names that begin with a dot or an underscore. Empty files have empty content and no ``modified_at``.
    """
    below = len(re.sub(SCHEME, "", root.rstrip("/"))) + 2
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[xX][mM][lL]")
        .load(re.sub(r"([\\*?\[\]{}])", r"\\\1", root))
    )
    found = files.select("path", "modificationTime", "content")
    listed = [unquote(f) for f in files.inputFiles()]
    if len(listed) > files.select("path").count():
        found = found.unionByName(_empty_files(files, listed))
    path = F.substring(F.regexp_replace("path", SCHEME, ""), below, 1 << 20)
    parts = F.split("file_path", "/")
    return found.withColumn("file_path", path).select(
        "file_path",
        parts[0].alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )


def _empty_files(files: DataFrame, listed: list[str]) -> DataFrame:
    """The files that Spark lists but doesn't read, since they hold nothing."""
    key = F.regexp_replace("path", SCHEME, "")
    names = files.sparkSession.createDataFrame([(f,) for f in listed], "path string").withColumn("key", key)
    empty = names.join(files.select(key.alias("key")), "key", "left_anti")
    return empty.select("path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(b"").alias("content"))
