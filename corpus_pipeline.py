"""Prepare a corpus for training: drop toxic documents and duplicates, mix the sources, encode the texts.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept. Its result is
written as Parquet to the cluster's shared folder and read back for the next stage. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.llm import jobs
from autoledger.llm.common import documents, keep_rows, written
from autoledger.llm.exact_dedup import exact_duplicates
from autoledger.llm.near_dedup import near_duplicates
from autoledger.llm.source_mix import mixed_documents
from autoledger.llm.subword_dropout import copy_key, encode_documents
from autoledger.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    score = toxicity(jobs.toxicity_model(spark, docs, tables_dir), jobs.TOXIC_FROM)
    return docs.where(score("text")["score"] < jobs.TOXIC_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_rows(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_hash"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by 80% shared five-word shingles."""
    return keep_rows(docs, near_duplicates(docs, percent=80).where("stays").select("doc_id", "text_hash"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The subword ids of every document of the mix; its copies are split in different ways."""
    return encode_documents(docs, key=copy_key())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("subword encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
