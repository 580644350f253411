"""Runnable jobs over a folder of corpus tables. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import personal_data, vector_search
from autoledger.llm.common import documents
from autoledger.llm.decontamination import hit_words, test_overlap
from autoledger.llm.exact_dedup import exact_duplicates
from autoledger.llm.html_layout import render_pages
from autoledger.llm.lexical_search import best_documents
from autoledger.llm.near_dedup import near_duplicates
from autoledger.llm.secret_scan import find_secrets, span_text, train_ratios
from autoledger.llm.source_mix import mix_sources
from autoledger.llm.subword_dropout import encode_documents
from autoledger.llm.token_alignment import align_tokens
from autoledger.llm.toxicity import Model, toxicity, train
from autoledger.llm.training_shards import write_training_shards

TOXIC_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id; their labels are never learned."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return train(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences."""
    docs = documents(spark, tables_dir)
    score = toxicity(toxicity_model(spark, docs, tables_dir), TOXIC_FROM)
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("toxicity"))
    return scored.select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.offending"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword ids under merge-dropout."""
    return encode_documents(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a training mix takes, by target weights of the sources."""
    mixed = mix_sources(documents(spark, tables_dir))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return mixed.select(*first, *[c for c in mixed.columns if c not in first])


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component over links of 85% shared shingles."""
    return near_duplicates(documents(spark, tables_dir), percent=85)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, and all spans."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, train_ratios(docs))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.concat("known", "random")).alias("spans"),
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-length sequences in shards of one random training order, and their index."""
    return write_training_shards(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known formats, and all spans."""
    docs = documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_field(docs))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.span_text(F.col("known")), 256).alias("base_sha256"),
        personal_data.span_text(F.concat("known", "added")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and laid-out visible text of every web page."""
    return render_pages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which items."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = test_overlap(documents(spark, tables_dir), items)
    return found.select(
        "doc.doc_id",
        "found.n_words",
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
        "found.spans",
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common its pairs are."""
    digest = F.when(F.col("found.groups") == "", "").otherwise(F.sha2("found.groups", 256))
    return align_tokens(documents(spark, tables_dir)).select(
        "doc.doc_id", *[f"found.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], digest.alias("groups_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item by their terms."""
    return best_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"), k=20)
