"""Jobs over the corpus tables; each takes the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm import (backoff_lm, filter_audit, mixing, ngram_join, packing, page_text, periodic_runs, quality,
                         records, secret_scan, sketches, topk, url_rules)
from kgframe.llm.text_arrays import prepare_workers
from kgframe.plans.common import report
from kgframe.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as binary token records, read them back and report each document's place and checksum."""
    folder = new_run_dir(spark, "token-records")
    index = records.write_token_records(read_table(spark, root, "documents"), folder,
                                        tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = records.read_token_records(records.with_global_start(index), folder)
    return found.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.crc32("tokens").alias("ids_crc32"), "shard", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into training sequences of 2048 token ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  end_id=1, spaces=False)


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 for toxic text, however well written, 1 for poor but harmless and 2 for good clean text."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def select_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade all documents by the labelled ones; those that are more likely good and clean than not are selected."""
    model = quality.train_quality_model(docs, quality_ratings(labels), n_grades=3)
    return quality.grade_documents(docs, model, wanted=2, least=0.5)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document with an ordinal model learned from the labelled ones."""
    graded = select_good_texts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return graded.select("doc_id", "expected_grade", "p_wanted", "selected")


#: Domains of the labelled documents, and the share of all tokens that each should have.
DOMAIN_TARGETS = {"poor": 0.005, "toxic": 0.01, "clean": 0.985}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document as its position in DOMAIN_TARGETS."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's soft domain membership and how often to use it so that domains meet their targets.

    The share of tokens that each domain reaches is reported beside its target.
    """
    docs = read_table(spark, root, "documents")
    model = mixing.train_domain_model(docs, labelled_domains(read_table(spark, root, "labels")), "domain",
                                      len(DOMAIN_TARGETS))
    rates, mix = mixing.mixing_rates(docs, model, list(DOMAIN_TARGETS.values()))
    report(spark, new_run_dir(spark, "mixing-report"), "domain_shares", {
        domain: {"target": target, "reached": float(share)} for (domain, target), share in zip(DOMAIN_TARGETS.items(), mix.reached)})
    return rates


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles, and each document's links."""
    return ngram_join.similarity_classes(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets of every document."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secret_scan.KINDS), F.sha2(
        listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in PAGE_RULES))))
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document.

    The edited copy has the start of the next document in the place of its own second half.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = sketches.with_next(docs, "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                  F.substring("next.text", F.lit(1), half)))
    # Sketches follow the shuffle, which then carries only texts.
    edited = edited.withColumns({"sketch": sketches.sketch("text"), "edited_sketch": sketches.sketch("edited"),
                                 "next_sketch": sketches.sketch("next.text")})
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.fingerprint("sketch").alias("fingerprint"),
        sketches.fingerprint("edited_sketch").alias("edited_fingerprint"),
        sketches.likeness("sketch", "edited_sketch").alias("near_edited"),
        sketches.likeness("sketch", "next_sketch").alias("near_next"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth one, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, "embeddings").where(sound).select("vec_id", steps.alias("vector"))
    found = topk.exact_top_k(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    learns = ~backoff_lm.held_out("doc_id")
    size = backoff_lm.training_size(docs.where(learns))
    return backoff_lm.score(docs, learns, size).select(
        "doc_id", backoff_lm.held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(size.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_steps(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes in every language, for all orders in which they could be applied."""
    failures = filter_audit.document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return filter_audit.audit_filters(failures, filter_audit.TEXT_FILTERS + "E")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: how many, the longest, and digests of all and of the text without repeats."""
    prepare_workers(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.find_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    prepare_workers(spark)
    text = page_text.main_text("html", page_text.train_page_model())
    return read_table(spark, root, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
