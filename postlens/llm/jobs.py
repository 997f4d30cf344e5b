"""Runnable corpus jobs: each takes a session and the folder holding the tables.

They apply the operators of this package to whole tables with production parameters
and return compact results, such as counts and digests, that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (bpe, chat_tree, merkle, mixing, near_duplicates, page_text, phrases, quality_model, quality_rules,
                          secrets, sharding, toxicity, vector_search)
from postlens.llm.common import stored
from postlens.sources.tables import table_path

SHARDS = 40
VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _held_out(folds: int, fold: int) -> Column:
    """Documents whose labels are kept from training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    spans = F.col("_spans")
    of_kind = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
    base = secrets.span_list(of_kind(*secrets.BASE_KINDS))
    found = _table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("_spans"))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"),
                        secrets.span_list(spans).alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    columns = bpe.BytePairColumns(spark, vocabulary_path())
    encoded = _table(spark, root, "documents").select("doc_id", columns.round_trip(F.col("text"), packed=True).alias("_coded"))
    return encoded.select("doc_id", F.floor(F.octet_length("_coded.ids") / 4).alias("n_tokens"),
                          F.sha2("_coded.ids", 256).alias("ids_sha256"), F.sha2("_coded.text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, root, "documents").select("doc_id", "text"), SHARDS)
    # The checksum is taken of the text that arrived in the shard.
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document from a model that never saw the held-out labels."""
    docs = _table(spark, root, "documents")
    held_out = _held_out(4, 2)
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document from trusted documents outside the held-out part."""
    docs = _table(spark, root, "documents")
    held_out = _held_out(3, 1)
    model = quality_model.fit_quality(docs, _table(spark, root, "labels").where(~held_out & (F.col("quality") == 1)))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = _table(spark, root, "embeddings").select("vec_id", vector_search.scaled_vector(F.col("embedding")).alias("vector"))
    return vector_search.search_top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    text = F.col("text")
    sized = _table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(text).alias("size"), mixing.text_weight(text).alias("weight"))
    return mixing.mix_sources(stored(sized, "sized")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of each document and whether it passes the fixed and the adaptive rules."""
    counted = quality_rules.with_text_counts(_table(spark, root, "documents").select("doc_id", "lang", "source", "text")).drop("text")
    return quality_rules.judge(stored(counted, "counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, on three-word shingles at 85% similarity."""
    groups = near_duplicates.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", page_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def checked_rows(leaves: DataFrame) -> DataFrame:
    """Whether what was delivered for each document is what the manifest of all documents proves.

    ``leaves`` has ``doc_id``, ``lang``, the digest ``leaf`` of the document as recorded and
    ``delivered``, the digest of the document as it arrived.
    """
    proved = merkle.prove_rows(leaves, "lang", "doc_id", "leaf")
    found = proved.withColumn("folded_root", merkle.folded_root(F.col("delivered"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(_table(spark, root, "documents"), 2000)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trained text, read back from the packed form."""
    packed = chat_tree.packed_conversations(conversations)
    segments = F.col("segments")
    turn = lambda s: F.concat(chat_tree.segment_role(s), F.lit("\n"), chat_tree.segment_text(s), F.lit("\n"))
    trained = F.transform(F.filter(segments, lambda s: s["trained"]), chat_tree.segment_text)
    read = chat_tree.unpacked_conversations(packed).select(
        "conv_id", F.size(segments).cast("long").alias("n_turns"), F.array_join(F.transform(segments, turn), "").alias("_turns"),
        F.array_join(trained, "").alias("_trained"), F.aggregate("path.size", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))
    return read.select("conv_id", "n_turns", F.sha2("_turns", 256).alias("turns_sha256"), F.length("_trained").cast("long").alias("loss_chars"),
                       F.sha2("_trained", 256).alias("loss_sha256"), "formatted_chars")
