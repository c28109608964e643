"""The corpus pipeline: from raw documents to token files, in five stages.

Each stage takes the documents that the one before it kept, as a table that was
written and is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus_lake.llm import curriculum, decontamination, language_filter, shingle_join, token_files
from syllabus_lake.llm.tables import corpus_table, file_order, landed


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is given or can be told, and fill in languages that are missing.

    Without a given language, a text must hold more n-grams of the one found than chance explains.
    """
    model = language_filter.fit(docs.where(~language_filter.held_out()))
    told = language_filter.identify(docs, model, docs.columns).where(F.col("lang_pred") != language_filter.UNDETERMINED)
    told = told.where("lang IS NOT NULL OR known > 0")
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    classes = shingle_join.near_copies(docs)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    found = landed(decontamination.find_items(docs, corpus_table(spark, tables_dir, "benchmark")), "benchmark-matches")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return curriculum.documents_in_training_order(docs, curriculum.mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files in the order of the given table, which is that of training, and list each document's place, length and checksum in them."""
    return token_files.token_digests(docs, file_order())


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the last one's result."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
