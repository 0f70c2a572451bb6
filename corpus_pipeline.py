"""A training corpus from raw documents: clean, deduplicate, mix and pack.

Each stage takes the session, the documents that the stage before it kept and the
folder of the input tables.  ``run`` writes what a stage returns and reads it again
for the next, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import block_naming, chosen_path, curriculum_mix, sequence_packing, toxicity
from starmart.llm.rows import read_table
from starmart.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably toxic go; the labels teach the score."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, the one with the smallest doc_id stays."""
    return block_naming.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one document stays."""
    return chosen_path.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks."""
    return curriculum_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return sequence_packing.pack(docs)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
