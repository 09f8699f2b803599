"""The operators applied to whole tables of a folder, with production settings.

Every function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/documents.parquet`` or
``<tables_dir>/embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.llm import (language_id, lattice_model, mixing, near_duplicates, near_fingerprints,
                        packing, partition_search, personal_data, pivot_search, ranked_search,
                        sharding, token_counts, vector_codes)
from etlkit.llm.common import Stages
from etlkit.session import read_table


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth, through learned partitions."""
    return partition_search.nearest_by_parts(
        read_table(spark, tables_dir, "embeddings"), Stages(spark, "nearest_vectors"),
        F.col("vec_id") % 50 == 0)


def token_counts_after_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document before and after its personal data gives way to labels."""
    docs = read_table(spark, tables_dir, "documents")
    spans = personal_data.without_overlap(personal_data.base_spans(F.col("text")))
    edits = F.transform(spans, lambda s: F.struct(
        s["start"], s["end"], F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("text")))
    return token_counts.count_with_edits(docs, tokenizer("byte_bpe_50k.json"), edits)


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates.similar_documents(read_table(spark, tables_dir, "documents"),
                                             Stages(spark, "near_duplicate_links"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_examples(read_table(spark, tables_dir, "documents"),
                                   tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    detector = personal_data.fit_detector(docs, Stages(spark, "personal_data_spans"))
    found = personal_data.find_spans(docs, detector)
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.spans_text("base_spans"), 256).alias("base_sha256"),
                        personal_data.spans_text("spans").alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.bucket(F.col("doc_id"), 3) == 1
    filters = language_id.learn_filters(docs.filter(~held_out))
    return language_id.identify_language(docs, filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: small sources repeated at most 1.5 times, dealt to shuffled blocks."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, Stages(spark, "source_mixture"), most_repeats=1.5).select(
        "doc_id", "source", "mix_epoch", "mix_block", "mix_weight")


def largest_vector_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector, exactly."""
    return pivot_search.largest_products(
        read_table(spark, tables_dir, "embeddings"), Stages(spark, "largest_vector_products"),
        F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, with linked documents kept together."""
    shards = sharding.shard_documents(read_table(spark, tables_dir, "documents"),
                                      Stages(spark, "document_shards"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language_id.bucket(F.col("doc_id"), 7) == 2
    return lattice_model.score_documents(docs.withColumn("held_out", held_out), ~held_out,
                                         tokenizer("piece_bpe_32k.model"),
                                         Stages(spark, "document_likelihoods"))


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in eight bytes, with the error that this costs it and its label."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"),
                                         Stages(spark, "vector_part_codes"))


def near_fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of those within three bits of one another."""
    return near_fingerprints.near_components(read_table(spark, tables_dir, "documents"),
                                             Stages(spark, "near_fingerprint_components"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"),
                                        Stages(spark, "ranked_documents"))
