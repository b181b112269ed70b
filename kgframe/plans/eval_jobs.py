"""Relation-prediction evaluation of a model on the named test set.

The test set is encoded with the stored dictionaries (unknown or missing names
dropped, repeats kept).  Repeated test rows are ranked once: rows are grouped
into distinct (h, r, t) with a multiplicity ``n`` that weights every count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.random import uniform_double
from kgframe.operators import sampling, scoring
from kgframe.operators.entity_ranks import rank_entities
from kgframe.operators.ids import dense_row_numbers
from kgframe.operators.joins import broadcast_if_small
from kgframe.operators.thresholds import best_thresholds
from kgframe.plans.common import encoded_test_set, report, train_triples
from kgframe.session import new_run_dir, path_join
from kgframe.sources.tables import read_table


def stored_model(spark: SparkSession, root: str) -> scoring.Model:
    return scoring.stored_model(read_table(spark, root, "entity_vectors"),
                                read_table(spark, root, "relation_vectors"))


def weighted_test_rows(test: DataFrame) -> DataFrame:
    """Distinct (h, r, t) with their multiplicity ``n``."""
    return test.groupBy("h", "r", "t").agg(F.count(F.lit(1)).alias("n"))


def ranks(spark: SparkSession, root: str, models: Sequence[str] = ("transe",),
          model: scoring.Model | None = None) -> DataFrame:
    """(h, r, t, n, rank_<m>, pred_<m>) for the encoded test set."""
    test = weighted_test_rows(encoded_test_set(spark, root, "drop"))
    return scoring.rank_true_relations(test, model or stored_model(spark, root), models)


def hits_from_ranks(ranked: DataFrame, k: int, model: str = "transe") -> DataFrame:
    """One row: k, n_scored, hits_pct (null when nothing was scored)."""
    n = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    hits = F.coalesce(F.sum(F.when(F.col(f"rank_{model}") <= k, F.col("n")).otherwise(0)), F.lit(0))
    agg = ranked.agg(n.alias("n_scored"), hits.alias("_hits"))
    return agg.select(F.lit(k).cast("int").alias("k"), "n_scored",
                      F.when(F.col("n_scored") > 0, 100.0 * F.col("_hits") / F.col("n_scored")).alias("hits_pct"))


def score_all_relations(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate relation's TransE L1 score for each distinct encoded (h, t)."""
    pairs = encoded_test_set(spark, root, "drop").select("h", "t").distinct()
    return scoring.candidate_scores(pairs, stored_model(spark, root), "transe", "l1")


def top_relations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best candidates of each distinct (h, t), position 1..k."""
    pairs = encoded_test_set(spark, root, "drop").select("h", "t").distinct()
    return scoring.candidate_scores(pairs, stored_model(spark, root), "transe", "l1", k=k)


def hit_flags(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Per encoded test row (repeats kept): rank of the true relation and whether it is within k."""
    ranked = ranks(spark, root)
    # Expand the multiplicity back into one row per test row without a join.
    rows = ranked.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    return rows.select("h", "r", "t", F.col("rank_transe").alias("rank"),
                       (F.col("rank_transe") <= k).cast("int").alias("hit"))


def hits_at_k(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Hits@k of the stored TransE vectors, in percent."""
    return hits_from_ranks(ranks(spark, root), k)


def hits_at_k_curve(spark: SparkSession, root: str, max_k: int = 10) -> DataFrame:
    """Hits@k for k = 1..max_k from one aggregation over the ranks."""
    ranked = ranks(spark, root)
    sums = [F.coalesce(F.sum(F.when(F.col("rank_transe") <= k, F.col("n")).otherwise(0)), F.lit(0)).alias(f"h{k}")
            for k in range(1, max_k + 1)]
    agg = ranked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_n"), *sums)
    stacked = agg.select("_n", F.explode(F.array(*[F.struct(F.lit(k).cast("int").alias("k"),
                                                              F.col(f"h{k}").alias("hits"))
                                                     for k in range(1, max_k + 1)])).alias("s"))
    return stacked.select("s.k", F.when(F.col("_n") > 0, 100.0 * F.col("s.hits") / F.col("_n")).alias("hits_pct"))


def mean_rank_mrr(spark: SparkSession, root: str) -> DataFrame:
    """One row: scored test rows, mean rank and mean reciprocal rank of the true relation (null without rows)."""
    return mean_ranks(ranks(spark, root))


def mean_ranks(ranked: DataFrame, model: str = "transe") -> DataFrame:
    """Mean rank and mean reciprocal rank over ranks with multiplicity ``n``."""
    rank, n = F.col(f"rank_{model}"), F.sum("n")
    return ranked.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_scored"), (F.sum(rank * F.col("n")) / n).alias("mean_rank"),
                      (F.sum(F.col("n") / rank) / n).alias("mrr"))


def per_relation_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per true relation: test rows, Hits@1 and Hits@10 in percent."""
    ranked = ranks(spark, root)
    agg = ranked.groupBy("r").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("rank_transe") <= 1, F.col("n")).otherwise(0)).alias("_h1"),
        F.sum(F.when(F.col("rank_transe") <= 10, F.col("n")).otherwise(0)).alias("_h10"),
    )
    return agg.select("r", "n", (100.0 * F.col("_h1") / F.col("n")).alias("hits_at_1"),
                      (100.0 * F.col("_h10") / F.col("n")).alias("hits_at_10"))


def relation_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (true relation, relation ranked first)."""
    ranked = ranks(spark, root)
    return ranked.groupBy("r", F.col("pred_transe").alias("predicted")).agg(F.sum("n").alias("n"))


def hits_at_k_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Hits@1 of TransE, TransH, TransR and TransD from the stored parameter columns, in one pass."""
    models = ["transe", "transh", "transr", "transd"]
    ranked = ranks(spark, root, models)
    sums = [F.coalesce(F.sum(F.when(F.col(f"rank_{m}") == 1, F.col("n")).otherwise(0)), F.lit(0)).alias(m)
            for m in models]
    agg = ranked.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_scored"), *sums)
    stacked = agg.select("n_scored", F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("hits"))
                                                         for m in models])).alias("s"))
    return stacked.select("s.model", "n_scored",
                          F.when(F.col("n_scored") > 0, 100.0 * F.col("s.hits") / F.col("n_scored")).alias(
                              "hits_at_1"))


def entity_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The link-prediction job: how high the true head and tail of each test triple rank among all entities.

    Writes the four ranks of each test row and reports them by side, with and without other true answers in the way.
    """
    out_dir = out_dir or new_run_dir(spark, "entity_prediction")
    ranked = rank_entities(encoded_test_set(spark, root, "drop"), train_triples(spark, root), stored_model(spark, root))
    ranked.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).drop("_copy", "n").write.parquet(
        path_join(out_dir, "ranks"))
    return summarize_entity_ranks(spark.read.parquet(path_join(out_dir, "ranks")))


def summarize_entity_ranks(ranks: DataFrame) -> DataFrame:
    """Mean rank, mean reciprocal rank and hits of (rank_tail, rank_tail_filtered, rank_head, rank_head_filtered)."""
    views = [(side, filtered) for side in ("head", "tail") for filtered in (False, True)]
    each = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.lit(filtered).alias("filtered"),
                                       F.col(f"rank_{side}" + ("_filtered" if filtered else "")).alias("rank"))
                              for side, filtered in views]))
    found = ranks.select(each).groupBy("side", "filtered").agg(
        F.count("rank").alias("n_scored"), F.avg("rank").alias("mean_rank"), F.avg(1 / F.col("rank")).alias("mrr"),
        *[F.avg(F.when(F.col("rank") <= k, 100.0).otherwise(0.0)).alias(f"hits_at_{k}") for k in (1, 10)])
    every = ranks.sparkSession.createDataFrame(views, "side string, filtered boolean")
    return every.join(found, ["side", "filtered"], "left").withColumn("n_scored", F.coalesce("n_scored", F.lit(0)))


def evaluate(spark: SparkSession, root: str, model: scoring.Model, out_dir: str) -> DataFrame:
    """Encode the test set, write it as h<TAB>t<TAB>r text, rank every relation and report Hits@1."""
    flagged = encoded_test_set(spark, root, "null")
    kept = flagged.filter(~F.col("unknown")).select("h", "r", "t")
    kept.select(F.concat_ws("\t", "h", "t", "r").alias("value")).write.text(path_join(out_dir, "test2id"))
    n_test = read_table(spark, root, "test_names").count()
    encoded = spark.read.schema("value string").text(path_join(out_dir, "test2id"))
    parts = F.split("value", "\t")
    test = encoded.select(parts.getItem(0).cast("long").alias("h"), parts.getItem(2).cast("long").alias("r"),
                          parts.getItem(1).cast("long").alias("t"))
    n_scored = test.count()
    report(spark, out_dir, "evaluate_relation_prediction", {"test_rows": n_test, "dropped_rows": n_test - n_scored})
    ranked = scoring.rank_true_relations(weighted_test_rows(test), model, ["transe"])
    hits = hits_from_ranks(ranked, 1)
    return hits.select(F.lit(n_test).cast("long").alias("n_test"), "n_scored",
                       F.col("hits_pct").alias("hits_at_1"))


def evaluate_relation_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The evaluation job over the stored model."""
    out_dir = out_dir or new_run_dir(spark, "evaluate_relation_prediction")
    return evaluate(spark, root, stored_model(spark, root), out_dir)


def true_and_false_triples(test: DataFrame, known: DataFrame, entities: DataFrame, seed: int) -> DataFrame:
    """Each numbered (row_no, h, r, t) as it is, and with its head or tail replaced so that it is not in ``known``.

    ``entities`` has the ``id`` of each possible replacement.  If the side drawn first has none, the other one is
    replaced; rows without any replacement give no triples.
    """
    places = dense_row_numbers(entities.select("id").distinct(), [], ["id"], "place").checkpoint()
    n = places.count()
    rows = test.select(F.lit(0).cast("long").alias("step"), F.col("row_no").alias("sample_id"), "h", "r", "t").checkpoint()
    tail_first = uniform_double(seed, "side", "sample_id") < 0.5
    taken = {side: sampling.known_pairs(known, side).join(places.withColumnRenamed("id", "x"), "x").select(
        "anchor", "r", F.col("place").alias("x")).checkpoint() for side in (sampling.TAIL, sampling.HEAD)}

    def replaced(chosen: DataFrame, side: str) -> DataFrame:
        new, kept = ("neg_t", "neg_h") if side == sampling.TAIL else ("neg_h", "neg_t")
        drawn = sampling.corrupt(chosen, taken[side], n, seed, side).withColumnRenamed(new, "place")
        return drawn.join(places.withColumnRenamed("id", new), "place").select("sample_id", "h", "r", "t", kept, new)

    first = replaced(rows.where(tail_first), sampling.TAIL).unionByName(replaced(rows.where(~tail_first), sampling.HEAD)).checkpoint()
    left = rows.join(first, "sample_id", "left_anti").checkpoint()
    pairs = first
    if not left.isEmpty():
        pairs = first.unionByName(replaced(left.where(~tail_first), sampling.TAIL)).unionByName(
            replaced(left.where(tail_first), sampling.HEAD))
    tuning = uniform_double(seed, "tuning", "h", "r", "t") < 0.5
    both = F.array(F.struct(F.lit(True).alias("is_true"), F.col("h"), F.col("r"), F.col("t")),
                   F.struct(F.lit(False).alias("is_true"), F.col("neg_h").alias("h"), F.col("r"), F.col("neg_t").alias("t")))
    return pairs.select(F.col("sample_id").alias("row_no"), tuning.alias("tuning"), F.inline(both))


def triple_classification(spark: SparkSession, root: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """The triple-classification job: tell true test triples from false ones by a score threshold for each relation.

    Half of the distinct test triples, with their false ones, set the thresholds.  The share judged rightly among the others is
    written below the run folder: ``accuracy`` for each relation, and a report over all.
    """
    out_dir = out_dir or new_run_dir(spark, "triple_classification")
    model = stored_model(spark, root)
    test = encoded_test_set(spark, root, "drop").select("h", "r", "t").checkpoint()
    known = train_triples(spark, root).select("h", "r", "t").unionByName(test)
    ids = model.entities.select("id")
    stored = test.join(ids.withColumnRenamed("id", "h"), "h", "left_semi").join(ids.withColumnRenamed("id", "t"), "t", "left_semi").join(
        model.relations.select(F.col("id").alias("r")), "r", "left_semi")
    rows = true_and_false_triples(dense_row_numbers(stored, [], ["h", "r", "t"], "row_no"), known, ids, seed)
    scored = scoring.score_triples(rows, model, keep=("row_no", "is_true", "tuning")).checkpoint()
    tuning = scored.where("tuning")
    of_relation = best_thresholds(tuning, "r")
    of_all = best_thresholds(tuning.withColumn("all", F.lit(0)), "all").first()
    judged = scored.join(broadcast_if_small(of_relation.checkpoint()), "r", "left").withColumn(
        "threshold", F.coalesce("threshold", F.lit(of_all.threshold if of_all else -1.0)))
    judged = judged.withColumn("judged_true", F.col("score") <= F.col("threshold")).select(
        "row_no", "is_true", "tuning", "h", "r", "t", "score", "threshold", "judged_true")
    judged.write.parquet(path_join(out_dir, "judged"))
    judged = spark.read.schema(judged.schema).parquet(path_join(out_dir, "judged"))
    right = F.count_if(F.col("judged_true") == F.col("is_true"))
    accuracy = judged.where("NOT tuning").groupBy("r").agg(F.count(F.lit(1)).alias("n"), right.alias("n_right")).withColumn(
        "accuracy", F.col("n_right") / F.col("n"))
    accuracy.write.parquet(path_join(out_dir, "accuracy"))
    n, n_right = spark.read.parquet(path_join(out_dir, "accuracy")).agg(F.sum("n"), F.sum("n_right")).first()
    report(spark, out_dir, "triple_classification", {"triples": n or 0, "accuracy": n_right / n if n else None})
    return judged



# DuckDB SQL stating the same results, for relation prediction with the stored TransE vectors (L1).
RANKS_CTE = r"""
dict_lines AS (
  SELECT 'entity' AS kind, regexp_replace(value, '\r$', '') AS v FROM entity_lines
  UNION ALL SELECT 'relation' AS kind, regexp_replace(value, '\r$', '') AS v FROM relation_lines),
dict AS (
  SELECT kind, regexp_extract(v, '^(.*?)([\t ]+)(-?[0-9]+)$', 1) AS term,
         regexp_extract(v, '^(.*?)([\t ]+)(-?[0-9]+)$', 3)::BIGINT AS id
  FROM dict_lines WHERE NOT regexp_matches(v, '^\s*[0-9]+\s*$') AND regexp_matches(v, '^(.*?)([\t ]+)(-?[0-9]+)$')),
ent AS (SELECT term, min(id) AS id FROM dict WHERE kind = 'entity' GROUP BY term),
rel AS (SELECT term, min(id) AS id FROM dict WHERE kind = 'relation' GROUP BY term),
test AS (
  SELECT eh.id AS h, rl.id AS r, et.id AS t
  FROM test_names
  JOIN ent eh ON eh.term = regexp_replace(test_names.head, '\r$', '')
  JOIN ent et ON et.term = regexp_replace(test_names.tail, '\r$', '')
  JOIN rel rl ON rl.term = regexp_replace(test_names.relation, '\r$', '')),
pairs AS (SELECT DISTINCT h, t FROM test),
scored AS (
  SELECT pairs.h, pairs.t, c.relation_id AS cand,
         list_sum(list_transform(range(1, len(hv.vec) + 1),
                  lambda i: abs(hv.vec[i]::DOUBLE + c.vec[i]::DOUBLE - tv.vec[i]::DOUBLE))) AS score
  FROM pairs
  JOIN entity_vectors hv ON hv.entity_id = pairs.h
  JOIN entity_vectors tv ON tv.entity_id = pairs.t
  CROSS JOIN relation_vectors c),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY h, t ORDER BY score, cand) AS position FROM scored),
rows AS (
  SELECT test.h, test.r, test.t, o.position AS rank,
         (SELECT cand FROM ordered f WHERE f.h = test.h AND f.t = test.t AND f.position = 1) AS predicted
  FROM test JOIN ordered o ON o.h = test.h AND o.t = test.t AND o.cand = test.r)
"""

HITS_AT_K_SQL = "WITH " + RANKS_CTE + """
SELECT 1 AS k, count(*)::BIGINT AS n_scored,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rank <= 1) / count(*) END AS hits_pct
FROM rows
"""

HIT_FLAGS_SQL = "WITH " + RANKS_CTE + """
SELECT h, r, t, rank::BIGINT AS rank, (CASE WHEN rank <= 1 THEN 1 ELSE 0 END)::INTEGER AS hit FROM rows
"""

HITS_AT_K_CURVE_SQL = "WITH " + RANKS_CTE + """
SELECT k::INTEGER AS k,
       CASE WHEN (SELECT count(*) FROM rows) > 0
            THEN 100.0 * (SELECT count(*) FROM rows WHERE rank <= k) / (SELECT count(*) FROM rows) END AS hits_pct
FROM range(1, 11) AS ks(k)
"""

PER_RELATION_HITS_SQL = "WITH " + RANKS_CTE + """
SELECT r, count(*)::BIGINT AS n, 100.0 * count(*) FILTER (WHERE rank <= 1) / count(*) AS hits_at_1,
       100.0 * count(*) FILTER (WHERE rank <= 10) / count(*) AS hits_at_10
FROM rows GROUP BY r
"""

RELATION_CONFUSION_SQL = "WITH " + RANKS_CTE + """
SELECT r, predicted, count(*)::BIGINT AS n FROM rows GROUP BY r, predicted
"""

TOP_RELATIONS_SQL = "WITH " + RANKS_CTE + """
SELECT h, t, position::INTEGER AS position, cand, score FROM ordered WHERE position <= 10
"""

SCORE_ALL_RELATIONS_SQL = "WITH " + RANKS_CTE + "SELECT h, t, cand, score FROM scored"
