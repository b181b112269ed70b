"""Scoring triples and ranking candidate relations with a stored or trained model.

Data layout.  A model is two tables: ``entities`` (id, vec[, transfer]) and
``relations`` (id, vec[, normal, transfer, matrix]), vectors as arrays.
Entity tables grow with the graph, so entity vectors reach the triples through
Spark joins (broadcast only when adaptive execution measures them small).
Relation tables are bounded by the number of relations; they are shipped to
the executors as NumPy arrays after a size check, in as many blocks as the
check requires, and the kernels in ``kgframe.functions.vectors`` gather from
them.  Ranking every relation for a test pair therefore never materializes the
(pair x candidate) rows unless a query asks for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgframe.functions import vectors as V
from kgframe.session import ensure_workers_import

# Bytes of relation parameters one block may hold on every executor.
RELATION_BLOCK_BYTES = 256 << 20


@dataclass
class Model:
    """Parameter tables of a translation model."""

    entities: DataFrame
    relations: DataFrame


def stored_model(entity_vectors: DataFrame, relation_vectors: DataFrame) -> Model:
    """Model from the landed ``entity_vectors`` / ``relation_vectors`` tables, widened to double."""
    dbl = T.ArrayType(T.DoubleType())
    ents = entity_vectors.select(F.col("entity_id").alias("id"), F.col("vec").cast(dbl).alias("vec"),
                                 F.col("transfer").cast(dbl).alias("transfer"))
    rels = relation_vectors.select(F.col("relation_id").alias("id"), F.col("vec").cast(dbl).alias("vec"),
                                   F.col("normal").cast(dbl).alias("normal"),
                                   F.col("transfer").cast(dbl).alias("transfer"),
                                   F.col("matrix").cast(dbl).alias("matrix"))
    return Model(ents, rels)


def _entity_columns(models: Sequence[str]) -> list[str]:
    cols: list[str] = []
    for m in models:
        for c in V.ENTITY_COLUMNS[m]:
            if c not in cols:
                cols.append(c)
    return cols


def _relation_columns(models: Sequence[str]) -> list[str]:
    cols: list[str] = []
    for m in models:
        for c in V.RELATION_COLUMNS[m]:
            if c not in cols:
                cols.append(c)
    return cols


def attach_entities(rows: DataFrame, entities: DataFrame, columns: Sequence[str] = ("vec",),
                    ends: Sequence[str] = ("h", "t"), broadcast: bool = False) -> DataFrame:
    """Join entity vectors onto rows: ``<end>_<column>`` for each end; rows with a missing entity are dropped.

    ``broadcast`` is for callers that know the entity table is small (its row
    count and widths are fixed, as in a training loop); otherwise adaptive
    execution picks the join from runtime sizes.
    """
    out = rows
    for end in ends:
        side = entities.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])
        out = out.join(F.broadcast(side) if broadcast else side, end)
    return out


# ---------------------------------------------------------------- relation blocks


def relation_blocks(relations: DataFrame, columns: Sequence[str], max_bytes: int | None = None, known_rows: int | None = None,
                    known_widths: dict[str, int] | None = None, single: bool = False) -> list:
    """Broadcast the relation parameters in blocks of at most ``max_bytes`` (``RELATION_BLOCK_BYTES``).

    The table's size is checked first (rows times summed widths); a table that
    fits is one block.  Each block holds sorted ids and one (n, width) array per
    column.  A caller that knows the row count (a training loop, whose
    relation table never changes size) passes ``known_rows``; the widths are
    then read from one row instead of a scan.  With ``single``, a table of more than
    one block is not fetched at all, and the list is empty: the caller joins it.
    """
    spark = relations.sparkSession
    ensure_workers_import(spark)
    cols = list(columns)
    if known_rows is not None and known_widths is not None:
        widths = {c: known_widths[c] for c in cols}
        widths["_n"] = known_rows
    elif known_rows is not None:
        first = relations.select(*[F.size(c).alias(c) for c in cols]).first()
        widths = {c: (first[c] if first else 0) for c in cols}
        widths["_n"] = known_rows
    else:
        widths = relations.select(*[F.max(F.size(c)).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    n = widths["_n"]
    row_bytes = 8 * (1 + sum(widths[c] or 0 for c in cols))
    per_block = max(1, (max_bytes or RELATION_BLOCK_BYTES) // row_bytes)
    n_blocks = max(1, -(-n // per_block))
    if single and n_blocks > 1:
        return []
    keyed = relations.select("id", *cols)
    if n_blocks > 1:
        keyed = keyed.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    blocks = []
    for b in range(n_blocks):
        part = keyed if n_blocks == 1 else keyed.filter(F.col("_block") == b).drop("_block")
        table = part.toArrow()
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        arrays = {"ids": table.column("id").to_numpy()[order]}
        for c in cols:
            arrays[c] = V.to_matrix(table.column(c))[order] if table.num_rows else np.zeros((0, widths[c] or 0))
        blocks.append(spark.sparkContext.broadcast(arrays))
    return blocks


def _model_params(arrays: dict, model: str, idx=None) -> dict:
    """Relation arrays for ``model`` shaped (1, C, W) (all candidates) or (B, 1, W) (gathered by ``idx``)."""
    out = {}
    for c in V.RELATION_COLUMNS[model]:
        a = arrays[c] if idx is None else arrays[c][idx]
        if c == "matrix":
            width = arrays["vec"].shape[1]
            a = a.reshape(a.shape[0], width, width)
        out[c] = a[None] if idx is None else a[:, None]
    return out


def _col(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


# ---------------------------------------------------------------- per-row scores


def score_triples(triples: DataFrame, model: Model, kind: str = "transe", norm: str = "l1",
                  project_relation: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``score`` to every (h, r, t) row that has all of its vectors; repeats kept.

    ``keep`` names extra columns carried through.  Output: h, r, t, *keep, score.
    """
    if kind not in V.MODELS or norm not in V.NORMS:
        raise ValueError("unknown model or norm")
    ecols = list(V.ENTITY_COLUMNS[kind])
    rcols = list(V.RELATION_COLUMNS[kind])
    blocks = relation_blocks(model.relations, rcols, single=True)
    rows = attach_entities(triples.select("h", "r", "t", *keep), model.entities, ecols)
    if not blocks:
        rel = model.relations.select(F.col("id").alias("r"), *[F.col(c).alias(f"r_{c}") for c in rcols])
        rows = rows.join(rel, "r")
    out_schema = T.StructType([*[rows.schema[c] for c in ("h", "r", "t", *keep)],
                               T.StructField("score", T.DoubleType())])
    single = blocks[0] if blocks else None
    keep = list(keep)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = single.value if single is not None else None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            h = V.to_matrix(_col(batch, "h_vec"))
            t = V.to_matrix(_col(batch, "t_vec"))
            width = h.shape[1]
            hp = V.to_matrix(_col(batch, "h_transfer"), width)[:, None] if kind == "transd" else None
            tp = V.to_matrix(_col(batch, "t_transfer"), width)[:, None] if kind == "transd" else None
            r = _col(batch, "r").to_numpy(zero_copy_only=False)
            if arrays is not None:
                ids = arrays["ids"]
                pos = np.searchsorted(ids, r)
                found = (pos < len(ids)) & (ids[np.minimum(pos, len(ids) - 1)] == r) if len(ids) else np.zeros(
                    len(r), bool)
                params = _model_params(arrays, kind, np.where(found, pos, 0))
            else:
                found = np.ones(len(r), bool)
                params = {}
                for c in rcols:
                    a = V.to_matrix(_col(batch, f"r_{c}"))
                    if c == "matrix":
                        a = a.reshape(len(r), width, width)
                    params[c] = a[:, None]
            s = V.scores(kind, h[:, None], t[:, None], params, hp, tp, norm, project_relation)[:, 0]
            s = np.where(np.isnan(s), None, s)
            cols = [_col(batch, c) for c in ("h", "r", "t", *keep)]
            out = pa.RecordBatch.from_arrays([*cols, pa.array(s, type=pa.float64())],
                                             names=["h", "r", "t", *keep, "score"])
            yield out.filter(pa.array(found))

    return rows.mapInArrow(kernel, out_schema)


# ---------------------------------------------------------------- ranking over all candidates


def _lookup(ids: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(ids):
        return np.zeros(len(r), np.int64), np.zeros(len(r), bool)
    pos = np.searchsorted(ids, r)
    safe = np.minimum(pos, len(ids) - 1)
    return safe, ids[safe] == r


def rank_true_relations(test: DataFrame, model: Model, models: Sequence[str] = ("transe",), norm: str = "l1",
                        project_relation: bool = True) -> DataFrame:
    """Rank the true relation of each (h, r, t[, n]) row among all relations, per model.

    The rank is 1 + the candidates with a lower score + those with an equal
    score and a smaller id; ``pred_<model>`` is the rank-1 candidate.  Rows
    whose h, t or r has no vector are dropped.  Output: h, r, t, n,
    rank_<model>, pred_<model> for each model.
    """
    models = list(models)
    if "n" not in test.columns:
        test = test.withColumn("n", F.lit(1).cast("long"))
    rows = attach_entities(test.select("h", "r", "t", "n"), model.entities, _entity_columns(models))
    blocks = relation_blocks(model.relations, _relation_columns(models))
    if len(blocks) > 1:
        truth = {m: score_triples(test.select("h", "r", "t", "n"), model, m, norm, project_relation, keep=["n"])
                 for m in models}
        return _rank_in_blocks(rows, truth, blocks, models, norm, project_relation)
    bc = blocks[0]
    fields = [T.StructField(c, T.LongType()) for c in ("h", "r", "t", "n")]
    for m in models:
        fields += [T.StructField(f"rank_{m}", T.LongType()), T.StructField(f"pred_{m}", T.LongType())]
    schema = T.StructType(fields)
    fields_names = [f.name for f in fields if f.name.startswith(("rank_", "pred_"))]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = bc.value
        ids = arrays["ids"]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            r = _col(batch, "r").to_numpy(zero_copy_only=False)
            pos, found = _lookup(ids, r)
            cols = {c: _col(batch, c).to_numpy(zero_copy_only=False) for c in ("h", "r", "t", "n")}
            h_all = V.to_matrix(_col(batch, "h_vec"))
            t_all = V.to_matrix(_col(batch, "t_vec"))
            width = h_all.shape[1]
            step = V.chunk_rows(len(r), len(ids), width * (width if "transr" in models else 1))
            out = {c: [] for c in fields_names}
            for lo in range(0, len(r), step):
                sl = slice(lo, lo + step)
                h, t = h_all[sl][:, None], t_all[sl][:, None]
                for m in models:
                    hp = tp = None
                    if m == "transd":
                        hp = V.to_matrix(_col(batch, "h_transfer"), width)[sl][:, None]
                        tp = V.to_matrix(_col(batch, "t_transfer"), width)[sl][:, None]
                    s = V.scores(m, h, t, _model_params(arrays, m), hp, tp, norm, project_relation)
                    s = np.where(np.isnan(s), np.inf, s)
                    p = pos[sl]
                    true = s[np.arange(len(p)), p][:, None]
                    cand = np.arange(len(ids))[None, :]
                    lower = (s < true) | ((s == true) & (cand < p[:, None]))
                    out[f"rank_{m}"].append(1 + lower.sum(axis=1))
                    best = np.lexsort((np.broadcast_to(ids, s.shape), s), axis=1)[:, 0]
                    out[f"pred_{m}"].append(ids[best])
            arrays_out = [pa.array(cols[c]) for c in ("h", "r", "t", "n")]
            for m in models:
                arrays_out.append(pa.array(np.concatenate(out[f"rank_{m}"]).astype(np.int64)))
                arrays_out.append(pa.array(np.concatenate(out[f"pred_{m}"]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(arrays_out, schema=pa.schema(
                [(f.name, pa.int64()) for f in fields])).filter(pa.array(found))

    return rows.mapInArrow(kernel, schema)


def _rank_in_blocks(rows: DataFrame, truth: dict, blocks: list, models: list, norm: str,
                    project_relation: bool) -> DataFrame:
    """Ranking when the relation table needs several broadcast blocks.

    The true score of each row comes from a join-based per-row score; every
    block then counts its candidates that beat it and reports its best
    candidate, and the partial results are summed per row.
    """
    key = ["h", "r", "t", "n"]
    base = rows
    for m in models:
        base = base.join(truth[m].select(*key, F.col("score").alias(f"true_{m}")).dropDuplicates(key), key)
    fields = [T.StructField(c, T.LongType()) for c in key]
    for m in models:
        fields += [T.StructField(f"lower_{m}", T.LongType()), T.StructField(f"best_{m}", T.DoubleType()),
                   T.StructField(f"pred_{m}", T.LongType())]
    schema = T.StructType(fields)
    partials = []
    for bc in blocks:
        def kernel(batches, bc=bc):
            arrays = bc.value
            ids = arrays["ids"]
            for batch in batches:
                if batch.num_rows == 0 or not len(ids):
                    continue
                r = _col(batch, "r").to_numpy(zero_copy_only=False)
                h = V.to_matrix(_col(batch, "h_vec"))[:, None]
                t = V.to_matrix(_col(batch, "t_vec"))[:, None]
                width = h.shape[2]
                out = [_col(batch, c) for c in key]
                for m in models:
                    hp = tp = None
                    if m == "transd":
                        hp = V.to_matrix(_col(batch, "h_transfer"), width)[:, None]
                        tp = V.to_matrix(_col(batch, "t_transfer"), width)[:, None]
                    s = V.scores(m, h, t, _model_params(arrays, m), hp, tp, norm, project_relation)
                    s = np.where(np.isnan(s), np.inf, s)
                    true = _col(batch, f"true_{m}").to_numpy(zero_copy_only=False).astype(float)[:, None]
                    true = np.where(np.isnan(true), np.inf, true)  # as in the candidates' scores
                    lower = (s < true) | ((s == true) & (ids[None, :] < r[:, None]))
                    best = np.lexsort((np.broadcast_to(ids, s.shape), s), axis=1)[:, 0]
                    out += [pa.array(lower.sum(axis=1).astype(np.int64)), pa.array(s[np.arange(len(r)), best]),
                            pa.array(ids[best].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(out, schema=pa.schema(
                    [(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.float64()) for f in fields]))
        partials.append(base.mapInArrow(kernel, schema))
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    aggs = []
    for m in models:
        aggs += [(1 + F.sum(f"lower_{m}")).alias(f"rank_{m}"),
                 F.min_by(f"pred_{m}", F.struct(f"best_{m}", f"pred_{m}")).alias(f"pred_{m}")]
    # Callers pass distinct (h, r, t) rows with their multiplicity n, so the key is unique.
    return union.groupBy(*key).agg(*aggs)


def candidate_scores(pairs: DataFrame, model: Model, kind: str = "transe", norm: str = "l1",
                     k: int | None = None, project_relation: bool = True) -> DataFrame:
    """Score every relation for each (h, t) row, or keep the ``k`` best.

    Candidates are ordered by ascending score, ties by smaller id.  Output:
    h, t, cand, score (and ``position`` 1..k when ``k`` is given).  With
    several relation blocks, each block's best ``k`` are merged by a window
    over the (pair, candidate) rows of at most k times the block count.
    """
    rows = attach_entities(pairs.select("h", "t"), model.entities, list(V.ENTITY_COLUMNS[kind]))
    blocks = relation_blocks(model.relations, list(V.RELATION_COLUMNS[kind]))
    fields = [T.StructField("h", T.LongType()), T.StructField("t", T.LongType())]
    if k is not None:
        fields.append(T.StructField("position", T.IntegerType()))
    fields += [T.StructField("cand", T.LongType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType(fields)
    arrow_schema = pa.schema([(f.name, pa.int32() if f.name == "position" else (
        pa.float64() if f.name == "score" else pa.int64())) for f in fields])

    def make_kernel(bc):
        def kernel(batches):
            arrays = bc.value
            ids = arrays["ids"]
            c = len(ids)
            for batch in batches:
                if batch.num_rows == 0 or c == 0:
                    continue
                hs = _col(batch, "h").to_numpy(zero_copy_only=False)
                ts = _col(batch, "t").to_numpy(zero_copy_only=False)
                h_all = V.to_matrix(_col(batch, "h_vec"))
                t_all = V.to_matrix(_col(batch, "t_vec"))
                width = h_all.shape[1]
                step = V.chunk_rows(len(hs), c, width * (width if kind == "transr" else 1))
                for lo in range(0, len(hs), step):
                    sl = slice(lo, lo + step)
                    hp = tp = None
                    if kind == "transd":
                        hp = V.to_matrix(_col(batch, "h_transfer"), width)[sl][:, None]
                        tp = V.to_matrix(_col(batch, "t_transfer"), width)[sl][:, None]
                    s = V.scores(kind, h_all[sl][:, None], t_all[sl][:, None], _model_params(arrays, kind), hp, tp,
                                 norm, project_relation)
                    b = s.shape[0]
                    if k is None:
                        cand = np.broadcast_to(ids, s.shape)
                        cols = [np.repeat(hs[sl], c), np.repeat(ts[sl], c), cand.reshape(-1), s.reshape(-1)]
                    else:
                        kk = min(k, c)
                        order = np.lexsort((np.broadcast_to(ids, s.shape), s), axis=1)[:, :kk]
                        top = np.take_along_axis(s, order, axis=1)
                        cols = [np.repeat(hs[sl], kk), np.repeat(ts[sl], kk),
                                np.tile(np.arange(1, kk + 1, dtype=np.int32), b), ids[order].reshape(-1),
                                top.reshape(-1)]
                    arrs = [pa.array(x) for x in cols]
                    arrs[-1] = pa.array(np.where(np.isnan(cols[-1]), None, cols[-1]), type=pa.float64())
                    yield pa.RecordBatch.from_arrays(arrs, schema=arrow_schema)
        return kernel

    parts = [rows.mapInArrow(make_kernel(bc), schema) for bc in blocks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if k is not None and len(parts) > 1:
        from pyspark.sql import Window
        w = Window.partitionBy("h", "t").orderBy(F.col("score").asc_nulls_last(), "cand")
        out = out.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return out.select(*[f.name for f in fields])
