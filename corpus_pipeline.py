"""Prepares a table of documents for training a language model.

Five stages: quality rules reject documents, exact and near copies are
dropped, sources are mixed to target weights, and texts are encoded to token
ids. Each stage gets all that the one before it kept, and is written and read
back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.llm.bpe_lexicon import encode_corpus
from runoff.llm.content_sort import drop_exact_copies
from runoff.llm.minmax_hash import near_duplicate_components
from runoff.llm.mixing import mix_sources
from runoff.llm.queries import source_weight, tokenizer_definition
from runoff.llm.robust_outliers import quality_verdicts
from runoff.llm.shared import Scratch, keyed_rows, read_table


#: What the stages read of a document; its other columns go through untouched.
READ = ["text", "lang", "source"]


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and lie near their language and source."""
    keyed = keyed_rows(docs, READ)
    kept = quality_verdicts(keyed, "row_key").where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal apart from white space."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 over five-word shingles."""
    keyed = keyed_rows(docs, READ)
    kept = near_duplicate_components(keyed, "row_key").where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, but with sources near their weights: documents stay, go or come twice.

    A document of which the mix takes a part stays whole if that is half or more.
    """
    keyed = keyed_rows(docs, READ)
    mix = mix_sources(keyed, source_weight(), share=1.0, id_col="row_key")
    copies = mix.select("row_key", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies"))
    repeated = keyed.join(copies.where("copies > 0"), "row_key").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_corpus(docs, tokenizer_definition())


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    scratch, docs = Scratch(spark, "pipeline"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage{number}")
        if number:
            scratch.drop(f"stage{number - 1}")
    return docs
