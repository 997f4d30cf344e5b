"""Prepare a corpus for training: clean, deduplicate, mask, mix and encode documents.

Each stage takes the session, the documents that the stage before it kept, and the
folder holding the tables. ``run`` writes every stage's result to the shared checkpoint
folder, so that a stage which fails can start again from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, mixing, near_duplicates, secrets, toxicity
from postlens.llm.common import stored
from postlens.llm.jobs import vocabulary_path
from postlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below their language's toxicity threshold."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < toxicity.language_threshold(model, F.col("lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates (five-word shingles, 80%).

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, some up to three times."""
    text = F.col("text")
    sized = docs.select("doc_id", "source", mixing.word_count(text).alias("size"), mixing.text_weight(text).alias("weight"),
                        F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix_sources(sized)
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with whether they decode to the text again."""
    columns = bpe.BytePairColumns(spark, vocabulary_path())
    encoded = docs.select("doc_id", "lang", "source", "text", columns.round_trip(F.col("text")).alias("_coded"))
    same = F.col("_coded.text") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "_coded.ids", F.size("_coded.ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("source mix", mix_by_source),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
