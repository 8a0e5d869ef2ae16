"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder, runs one operator over its whole
table and returns a row for each input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.bpe_lexicon import encode_corpus
from runoff.llm.content_sort import content_sort_groups
from runoff.llm.kd_tree import kd_shards
from runoff.llm.minmax_hash import near_duplicate_components
from runoff.llm.mixing import mix_sources
from runoff.llm.repeated_passages import remove_repeated
from runoff.llm.robust_outliers import quality_verdicts
from runoff.llm.secret_owners import secret_spans
from runoff.llm.segment_counts import simhash_components
from runoff.llm.shared import read_table
from runoff.llm.warc import archive_pages


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer's file in ``folder``, by default that of the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def source_weight() -> Column:
    """Weights 3, 1, 2, repeating, for sources in the order of their names."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("ordinal") % 3 + 1)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return encode_corpus(read_table(spark, folder, "documents"), tokenizer_definition(), with_ids=False)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, and the one that stays of each."""
    return content_sort_groups(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals the documents into 40 shards of near-equal bytes by source, language and length."""
    dealt = kd_shards(read_table(spark, folder, "documents"), ["source", "lang", "n_chars"], shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes, with sources weighing 3, 1, 2, repeating."""
    return mix_sources(read_table(spark, folder, "documents"), source_weight())


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it stays."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, with those that only their source has."""
    return secret_spans(read_table(spark, folder, "documents"))


def archive_and_read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it is read back from the archives written of all pages."""
    return archive_pages(read_table(spark, folder, "pages"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 over three-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), words=3, threshold=0.85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that occur more than once."""
    return remove_repeated(read_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most 4 bits."""
    return simhash_components(read_table(spark, folder, "documents"), words=4)
