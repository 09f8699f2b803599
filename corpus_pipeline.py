"""Prepare a training corpus: language, near duplicates, personal data, mixture, packing.

``STAGES`` lists the steps. Each takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. ``run`` applies them to ``<tables_dir>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.llm import language_id, mixing, near_duplicates, packing, personal_data
from etlkit.llm.common import Stages
from etlkit.llm.queries import tokenizer
from etlkit.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is found: without text, letters or a known trigram.

    Where no row names its language there is nothing to learn from: every document with a letter stays.
    """
    filters = language_id.learn_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs.withColumn("__lang", F.struct("*")), filters)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0)).select(
        "__lang.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: of those with the smallest id, any one.

    Rows are told apart by a key of their own, so ids may be NULL (they come last) or repeat.
    """
    stages = Stages(spark, "pipeline_duplicates")
    rows = stages.store(docs.withColumn("__row", F.monotonically_increasing_id()))
    classes = near_duplicates.similar_documents(rows, stages, id_col="__row").select(
        F.col("doc_id").alias("__row"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = (classes.join(rows.select("__row", "doc_id"), "__row")
             .groupBy("class_id").agg(F.min(order).alias("first")).select("first.__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put labels in place of personal data."""
    detector = personal_data.fit_detector(docs, Stages(spark, "pipeline_personal_data"))
    text = personal_data.redact(F.col("text"), F.col("spans"))
    found = personal_data.find_spans(docs, detector).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat small sources up to 1.5 times; every document stays."""
    mixed = mixing.mix_sources(docs, Stages(spark, "pipeline_mixture"), most_repeats=1.5)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mixture into training sequences of 4096 tokens."""
    return packing.pack_examples(docs, tokenizer("word_bpe_49k.json"), end_id=2, keep_words=False)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages, each written and read again, so that a failure costs one stage at most."""
    docs = read_table(spark, tables_dir, "documents")
    stages = Stages(spark, "corpus_pipeline")
    for _, stage in STAGES:
        docs = stages.store(stage(spark, docs, tables_dir))
    return docs
