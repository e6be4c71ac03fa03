"""Each text operator as a job over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.llm.decontamination import find_benchmark_items
from gasaudit.llm.html_text import extract_text
from gasaudit.llm.language_model import score_documents
from gasaudit.llm.mixing import mix_sources
from gasaudit.llm.near_copies import near_copies
from gasaudit.llm.simhash import near_duplicates
from gasaudit.llm.substring_dedup import remove_repeated_passages
from gasaudit.llm.suffix_dedup import remove_repeated_bytes
from gasaudit.llm.tables import crc_remainder
from gasaudit.llm.toxicity import held_out, labelled_sample, toxicity_score, train_toxicity
from gasaudit.llm.url_filters import judge_urls

#: (action, host, path): which parts of the web to take.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        (F.size("removed_spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block rule that fits each page's url best, and the verdict."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each document and the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose sets of 4-word shingles overlap by 80 %, and whether it is the one to keep."""
    found = near_copies(table(spark, tables_dir, "documents"), words_per_shingle=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose 13-word windows occur in each document, and whether it counts as contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(labelled_sample(docs, table(spark, tables_dir, "labels")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a language model of six sevenths of them."""
    held = F.coalesce(crc_remainder("doc_id", 7) == 2, F.lit(False))
    scored = score_documents(table(spark, tables_dir, "documents"), ~held)
    return scored.select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
