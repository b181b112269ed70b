"""From raw documents to packed training sequences.

``STAGES`` are applied in order, each to all documents that the stage before left.  Every stage
takes the session, the documents and the folder of the tables, and its result is written before the
next one reads it::

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm import jobs, mixing, ngram_join, packing, secret_scan
from kgframe.session import new_run_dir


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are most likely good and clean text."""
    return jobs.select_good_texts(docs, jobs.read_table(spark, root, "labels")).where("selected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    first = ngram_join.similarity_classes(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Use documents more or less often, four times at most, so that domains have their share of the words."""
    labelled = jobs.labelled_domains(jobs.read_table(spark, root, "labels"))
    model = mixing.train_domain_model(docs, labelled, "domain", len(jobs.DOMAIN_TARGETS))
    mix = mixing.mixing_rates(docs, model, list(jobs.DOMAIN_TARGETS.values()), most=4.0)[1]
    return mixing.use_at_rate(docs, model, mix).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every token in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1, spaces=False)


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return what the last one gives."""
    found = jobs.read_table(spark, root, "documents")
    for _, stage in STAGES:
        folder = new_run_dir(spark, "corpus-pipeline")
        stage(spark, found, root).write.parquet(folder)
        found = spark.read.parquet(folder)
    return found
