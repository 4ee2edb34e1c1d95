"""The corpus operators applied to whole tables with their usual settings.

Each function takes (spark, tables_dir), reads ``tables_dir/<table>.parquet`` and
returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupline.llm import (
    bpe, collocations, decontaminate, host_rules, language_model, ngram_join, quality, repeats, secrets, sharding, toxicity, url_rules,
)
from cupline.llm.storage import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.contamination(docs, benchmark)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.score(docs, labels)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of each document."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.severity(docs, labels)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it stays, given its host's record."""
    judged = host_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "soft_failed", "host", "host_verdict", "failure_rate",
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(bpe.default_vocabulary())
    return bpe.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary, digests=True)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides each page's url, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by kind and position."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under models of the other documents."""
    return language_model.score(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that are left once passages of earlier documents are removed."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), digests=True)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its slot there; shards are nearly equal in bytes."""
    dealt = sharding.assign_shards(read_table(spark, tables_dir, "documents"))
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", none)


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
