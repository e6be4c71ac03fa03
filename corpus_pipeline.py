"""From raw documents to a training mix, in stages that each read what the one before kept.

``run`` writes every stage's documents as Parquet to the cluster's shared folder and
hands the reread table to the next stage, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.llm.decontamination import find_benchmark_items
from gasaudit.llm.jobs import table
from gasaudit.llm.mixing import mix_sources
from gasaudit.llm.simhash import keep_one_of_each
from gasaudit.llm.substring_dedup import remove_repeated_passages
from gasaudit.llm.tables import free_name, written
from gasaudit.llm.toxicity import labelled_sample, reject_toxic, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labelled = labelled_sample(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return reject_toxic(docs, train_toxicity(labelled))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHashes of 3-word shingles link at 2 bits or fewer."""
    return keep_one_of_each(docs, words_per_shingle=3, radius=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words that occur elsewhere."""
    cleaned = remove_repeated_passages(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("cleaned").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumns({"text": F.col("cleaned"), "n_chars": n_chars}).select(docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark item contaminates."""
    flag = free_name(docs, "contaminated")
    return find_benchmark_items(docs, table(spark, sf_dir, "benchmark")).filter(~F.col(flag)).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: every document as many times as its source's target asks, numbered by ``copy``."""
    copies, copy = free_name(docs, "copies"), free_name(docs, "copy")
    mixed = mix_sources(docs).filter(F.col(copies) > 0)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))).alias(copy))


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
