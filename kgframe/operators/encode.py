"""Dictionaries and id encoding of triples.

Entities and relations have separate id spaces, each numbered 0..n-1 in UTF-8
byte order of the term (Spark compares strings byte-wise), per language.
Numbering never routes a whole dictionary through one task: see
``kgframe.operators.ids``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.operators import rdf
from kgframe.operators.ids import dense_row_numbers
from kgframe.operators.joins import broadcast_if_small

ENTITY = "entity"
RELATION = "relation"


def build_dictionaries(triples: DataFrame, by: Sequence[str] = ("lang",)) -> DataFrame:
    """Entity and relation dictionaries per ``by`` group: (*by, kind, term, id).

    Entities are the distinct IRIs seen as subject or object of any statement
    (statements with a literal object included); relations are the distinct
    predicates.  The result is checkpointed inside the numbering step, so it
    is computed once however often it is joined.
    """
    by = list(by)
    terms = rdf.dictionary_terms(triples, by)
    return dense_row_numbers(terms, [*by, "kind"], ["term"], "id").select(*by, "kind", "term", "id")


def encode_triples(triples: DataFrame, dictionaries: DataFrame, by: Sequence[str] = ("lang",),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Replace s, p, o of IRI-to-IRI triples with ids; repeats kept.

    Three inner equi-joins.  The relation dictionary is broadcast when its size
    check passes; the entity dictionary joins by shuffle unless adaptive
    execution sees it is small, and adaptive skew handling splits the partition
    of a hot object (a class IRI shared by a tenth of all statements).
    """
    by = list(by)
    resources = rdf.resource_triples(triples).select(*by, *keep, "s", "p", "o")
    ents = dictionaries.filter(F.col("kind") == ENTITY)
    rels = broadcast_if_small(dictionaries.filter(F.col("kind") == RELATION).select(*by, F.col("term").alias("p"),
                                                                                    F.col("id").alias("r")))
    heads = ents.select(*by, F.col("term").alias("s"), F.col("id").alias("h"))
    tails = ents.select(*by, F.col("term").alias("o"), F.col("id").alias("t"))
    out = resources.join(rels, [*by, "p"]).join(heads, [*by, "s"]).join(tails, [*by, "o"])
    return out.select(*by, *keep, "h", "r", "t")


ON_UNKNOWN = ("drop", "null", "zero", "fail")


def unique_lookup(table: DataFrame, key: str, value: str) -> DataFrame:
    """Make a lookup table one-to-one on ``key``: a repeated key keeps its smallest value.

    Without this a dictionary with a repeated term would duplicate every row
    that looks the term up.
    """
    return table.groupBy(key).agg(F.min(value).alias(value))


def encode_held_out(named: DataFrame, entities: DataFrame, relations: DataFrame,
                    on_unknown: str = "drop") -> DataFrame:
    """Encode (head, tail, relation) names to (h, r, t) with existing dictionaries.

    ``entities`` and ``relations`` are (term, id).  Lookups are left joins, so
    a null or unknown name yields a null id first; ``on_unknown`` then drops the
    row, keeps the null, substitutes 0, or fails the job.  Output carries a
    boolean ``unknown`` column marking rows that had a null or unknown name.
    """
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}")
    ent = unique_lookup(entities, "term", "id")
    rel = broadcast_if_small(unique_lookup(relations, "term", "id").select(F.col("term").alias("relation"),
                                                                         F.col("id").alias("r")))
    looked = (
        named.join(rel, "relation", "left")
        .join(ent.select(F.col("term").alias("head"), F.col("id").alias("h")), "head", "left")
        .join(ent.select(F.col("term").alias("tail"), F.col("id").alias("t")), "tail", "left")
    )
    unknown = F.col("h").isNull() | F.col("r").isNull() | F.col("t").isNull()
    looked = looked.withColumn("unknown", unknown)
    if on_unknown == "drop":
        return looked.filter(~F.col("unknown")).select("h", "r", "t", "unknown")
    if on_unknown == "zero":
        return looked.select(F.coalesce("h", F.lit(0)).cast("long").alias("h"),
                             F.coalesce("r", F.lit(0)).cast("long").alias("r"),
                             F.coalesce("t", F.lit(0)).cast("long").alias("t"), "unknown")
    if on_unknown == "fail":
        # The check lives inside an output column so that column pruning keeps it.
        message = F.concat(F.lit("unknown or missing name in test row: "),
                           F.concat_ws(" | ", F.coalesce("head", F.lit("<null>")), F.coalesce("tail", F.lit("<null>")),
                                       F.coalesce("relation", F.lit("<null>"))))
        looked = looked.withColumn("h", F.when(F.col("unknown"), F.raise_error(message)).otherwise(F.col("h")))
    return looked.select("h", "r", "t", "unknown")


def decode_triples(ids: DataFrame, entities: DataFrame, relations: DataFrame) -> DataFrame:
    """Turn (h, r, t) back into (head, relation, tail) names; a missing id gives null."""
    ent = unique_lookup(entities, "id", "term")
    rel = broadcast_if_small(unique_lookup(relations, "id", "term").select(F.col("id").alias("r"),
                                                                         F.col("term").alias("relation")))
    out = (
        ids.join(rel, "r", "left")
        .join(ent.select(F.col("id").alias("h"), F.col("term").alias("head")), "h", "left")
        .join(ent.select(F.col("id").alias("t"), F.col("term").alias("tail")), "t", "left")
    )
    return out.select("head", "relation", "tail")
