"""NumPy kernels for translation-model scores, applied to Arrow record batches.

Spark's array lambdas (``zip_with``, ``aggregate``) run outside whole-stage
code generation and were measured about 2.4x slower than NumPy over Arrow for
64-wide L1 distances, so vector arithmetic runs in ``mapInArrow`` tasks.
Spark still partitions, joins and shuffles the rows; a kernel only sees one
record batch at a time.

A score is a distance: lower is better.  For each model a residual ``x`` is
built in the order the formula is written, and the score is a left fold of
``|x_i|`` (``l1``) or ``x_i * x_i`` (``l2sq``) from 0.0 in index order, so
the result does not depend on NumPy's blocked summation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MODELS = ("transe", "transh", "transr", "transd")
NORMS = ("l1", "l2sq")

# Entity and relation columns each model reads.
ENTITY_COLUMNS = {"transe": ("vec",), "transh": ("vec",), "transr": ("vec",), "transd": ("vec", "transfer")}
RELATION_COLUMNS = {"transe": ("vec",), "transh": ("vec", "normal"), "transr": ("vec", "matrix"),
                    "transd": ("vec", "transfer")}


def to_matrix(arr: pa.Array | pa.ChunkedArray, width: int | None = None, dtype: type = np.float64) -> np.ndarray:
    """A list column of equal-length numeric lists as a (rows, width) matrix, of float64 by default."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], type=arr.type)
    n = len(arr)
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    if n == 0:
        return np.zeros((0, width or 0), dtype)
    if width is None:
        if values.size % n:
            raise ValueError("vectors in one column have different lengths")
        width = values.size // n
    if values.size != n * width:
        raise ValueError(f"expected {n} vectors of width {width}, got {values.size} values")
    return values.reshape(n, width)


def from_matrix(mat: np.ndarray) -> pa.Array:
    """A (rows, width) matrix as an Arrow list column of its type."""
    n, width = mat.shape
    offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(mat).reshape(-1)))


def fold_norm(x: np.ndarray, norm: str = "l1") -> np.ndarray:
    """Left fold over the last axis: sum |x| or sum x*x, accumulated in index order from 0."""
    acc = np.zeros(x.shape[:-1])
    if norm == "l1":
        for i in range(x.shape[-1]):
            acc += np.abs(x[..., i])
    elif norm == "l2sq":
        for i in range(x.shape[-1]):
            acc += x[..., i] * x[..., i]
    else:
        raise ValueError(f"norm must be one of {NORMS}")
    return acc


def unit(w: np.ndarray) -> np.ndarray:
    """w / length(w); a zero-length normal gives NaN, which surfaces as a null score."""
    length = np.sqrt(np.sum(w * w, axis=-1, keepdims=True))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(length > 0, w / np.where(length > 0, length, 1.0), np.nan)


def residual(model: str, h: np.ndarray, t: np.ndarray, rel: dict[str, np.ndarray],
             hp: np.ndarray | None = None, tp: np.ndarray | None = None, project_relation: bool = True) -> np.ndarray:
    """Residual ``x`` with broadcasting.

    ``h``, ``t`` (and ``hp``, ``tp``) have shape (B, 1, W); relation arrays have
    shape (B or 1, C, W) (``matrix``: (B or 1, C, W, W), row-major rows).  The
    result has shape (B, C, W).
    """
    r = rel["vec"]
    if model == "transe":
        return (h + r) - t
    if model == "transh":
        n = unit(rel["normal"])
        hn = np.sum(h * n, axis=-1, keepdims=True)
        tn = np.sum(t * n, axis=-1, keepdims=True)
        return ((h - hn * n) + r) - (t - tn * n)
    if model == "transr":
        m = rel["matrix"]
        if m.shape[0] == 1:
            # Shared candidates: one matrix product of every row with every stacked matrix.
            c, w = m.shape[1], m.shape[2]
            stacked = m[0].reshape(c * w, w)
            mh = (h[:, 0, :] @ stacked.T).reshape(h.shape[0], c, w)
            mt = (t[:, 0, :] @ stacked.T).reshape(t.shape[0], c, w)
            mr = np.einsum("cij,cj->ci", m[0], r[0])[None] if project_relation else None
        else:
            mh = np.einsum("bcij,bcj->bci", m, np.broadcast_to(h, m.shape[:-1]))
            mt = np.einsum("bcij,bcj->bci", m, np.broadcast_to(t, m.shape[:-1]))
            mr = np.einsum("bcij,bcj->bci", m, np.broadcast_to(r, m.shape[:-1])) if project_relation else None
        if project_relation:
            return (mh + mr) - mt
        return (mh + r) - mt
    if model == "transd":
        rp = rel["transfer"]
        ah = np.sum(h * hp, axis=-1, keepdims=True)
        at = np.sum(t * tp, axis=-1, keepdims=True)
        return ((h + ah * rp) + r) - (t + at * rp)
    raise ValueError(f"model must be one of {MODELS}")


def scores(model: str, h, t, rel, hp=None, tp=None, norm: str = "l1", project_relation: bool = True) -> np.ndarray:
    """(B, C) scores."""
    return fold_norm(residual(model, h, t, rel, hp, tp, project_relation), norm)


def matrix_param(values: np.ndarray, width: int) -> np.ndarray:
    """Flat row-major matrices (C, W*W) reshaped to (C, W, W)."""
    return values.reshape(values.shape[0], width, width)


def chunk_rows(n_rows: int, n_cands: int, width: int, budget: int = 1 << 22) -> int:
    """Rows per chunk so that a (rows, candidates, width) block stays near ``budget`` doubles."""
    return max(1, budget // max(1, n_cands * width))
