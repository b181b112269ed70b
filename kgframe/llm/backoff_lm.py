"""Score texts with an n-gram language model run as a weighted automaton.

Every word and every pair of words that the training texts hold is a state.  A state has an arc for each word
that was seen after it, with that word's log probability.  All other words take its failure arc to the state of the
shorter n-gram, which costs the share of probability that is left for them.  The root has an arc for every word.
A text is read from left to right: each word adds the weights of the arcs it takes and leads to the next state.

The counts behind the weights grow with the corpus, so no place holds them all.  Texts lie in blocks, and keys of n-grams
belong to parts.  Each block sends every part the n-grams that it has, with their counts in training texts.  A part
adds them up and answers the same blocks.  A block then builds the states and arcs that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import hashed_words, mix, prepare_workers, text_parts

END = 1  # the hash of the end of a text
_KEY_BITS = np.uint64(0xFFFFFFFFFFFFF000)
_ODD = np.random.default_rng(8).integers(0, 1 << 63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STRETCH = 256
_MOST_WORDS = 4 << 20


class TrainingSize(NamedTuple):
    tokens: int
    distinct: int


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each text followed by its end, and the tokens of each."""
    found = hashed_words(texts, lower=True)
    counts = found.counts + 1
    return np.insert(found.hashes.view(np.int64), np.cumsum(found.counts), END), counts


def ngram_keys(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """52-bit keys, in high bits, of the word, the pair and the triple that end at each token, and how many tokens of its text precede it.

    The keys are one array of three rows; 0 stands for an n-gram that would begin before its text.
    """
    before = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = np.zeros((3, len(tokens)), dtype=np.uint64)
    words = tokens.view(np.uint64)
    keys[0] = mix(words * _ODD[0])
    for k in (1, 2):
        keys[k, 1:] = mix(keys[k - 1, :-1] * _ODD[k] + words[1:])
        keys[k, before < k] = 0
    return keys & _KEY_BITS, before


def _text_keys(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram keys, preceding tokens and sizes of a column, for little text at a time."""
    column = texts.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    for first, rows in text_parts(column):
        tokens, sizes = token_hashes(column.slice(first, rows))
        yield *ngram_keys(tokens, sizes), sizes


def _pack(values: np.ndarray) -> bytes:
    """Compress sorted keys, or counts, byte by byte, as their high bytes hardly change."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar, kind: type = np.uint64) -> np.ndarray:
    data = packed.as_buffer()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _cuts(keys: np.ndarray, parts: int) -> list[int]:
    """Where each part begins in sorted keys, and their end."""
    edges = np.array([(p << 64) // parts for p in range(parts)], dtype=np.uint64)
    return [*np.searchsorted(keys, edges).tolist(), len(keys)]


class Automaton(NamedTuple):
    """The arcs of a block by the number of the n-gram that they complete; a state has the number of its own n-gram.

    ``seen`` tells which n-grams the training texts hold, ``arc`` has the log10 probability of the last word of an n-gram after those
    before it, and ``fail`` the weight of the failure arc of the n-gram's state.
    """

    seen: np.ndarray
    arc: np.ndarray
    fail: np.ndarray


def build_automaton(ngrams: np.ndarray, before: np.ndarray, counts: np.ndarray, rest: int) -> Automaton:
    """States and arcs for the n-grams of some texts.

    ``ngrams`` numbers the word, pair and triple that end at each token, ``before`` is how many tokens precede it in its text, and
    ``counts`` has the count of each n-gram.  A state seen n times leaves ``(n + 1) ** -0.25`` to its failure arc, about
    as often as a word after it is new.
    """
    fail = (counts + 1.0) ** -0.25
    chance = np.zeros(len(counts))
    chance[ngrams[0]] = ((counts + 1) / rest)[ngrams[0]]
    for k in (1, 2):
        at = np.flatnonzero(before >= k)
        example = np.zeros(len(counts), np.int32)
        example[ngrams[k, at]] = at  # any token that completes the n-gram
        number = np.flatnonzero(example)
        state, shorter = ngrams[k - 1, example[number] - 1], ngrams[k - 1, example[number]]
        chance[number] = fail[state] * chance[shorter] + (1 - fail[state]) * counts[number] / np.maximum(counts[state], 1)
    with np.errstate(divide="ignore"):
        return Automaton(counts > 0, np.log10(chance), np.log10(fail))


def walk(automaton: Automaton, ngrams: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The log10 probability of each token, read from left to right with the state that the tokens before it led to.

    All texts are read at once.  Long texts are read in stretches side by side, as two words are enough to know the state.
    """
    seen, arc, fail = automaton
    n = len(before)
    found = np.zeros(n)
    starts = np.flatnonzero(before % _STRETCH == 0)
    sizes = np.diff(starts, append=n)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]

    def reached(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and number of the longest n-gram with a state that ends at these tokens."""
        pair, word = (before[at] > 0) & seen[ngrams[1, at]], seen[ngrams[0, at]]
        return np.where(pair, 2, np.where(word, 1, 0)), np.where(pair, ngrams[1, at], ngrams[0, at])

    length, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    inner = np.flatnonzero(before[starts] > 0)
    length[inner], state[inner] = reached(starts[inner] - 1)
    for step in range(int(sizes.max(initial=0))):
        active = int(np.searchsorted(-sizes, -step, side="left"))  # stretches are longest first
        at, length, state = starts[:active] + step, length[:active], state[:active]
        weight = np.zeros(active)
        for k in (2, 1):
            here = np.flatnonzero(length == k)
            known = seen[ngrams[k, at[here]]]
            failed = here[~known]
            weight[failed] += fail[state[failed]]
            length[failed] = k - 1
            state[failed] = ngrams[0, at[failed] - 1]
        found[at] = weight + arc[ngrams[length, at]]
        length, state = reached(at)
    return found


def training_size(docs: DataFrame, text_col: str = "text") -> TrainingSize:
    """How many tokens the texts have, and how many distinct ones; each text ends with a token."""
    spark = docs.sparkSession
    prepare_workers(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(words: np.ndarray, tokens: int) -> pa.RecordBatch:
        keys = np.unique(mix(words.view(np.uint64) * _ODD[0]) & _KEY_BITS)
        cuts = _cuts(keys, parts)
        return pa.record_batch({"part": np.arange(parts, dtype=np.int32), "tokens": np.array([tokens] + [0] * (parts - 1)),
                                "keys": pa.array([_pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words = 0, [np.zeros(0, np.int64)]
        for batch in batches:
            found, _ = token_hashes(batch.column(0))
            tokens += len(found)
            words.append(pd.unique(found))
            if sum(map(len, words)) > _MOST_WORDS:
                words = [pd.unique(np.concatenate(words))]
                if len(words[0]) > _MOST_WORDS // 2:
                    yield packed(words[0], 0)
                    words = [words[0][:0]]
        yield packed(np.concatenate(words), tokens)

    def count(part: pa.Table) -> pa.Table:
        return pa.table({"tokens": [sum(part["tokens"].to_pylist())], "n": [len(np.unique(np.concatenate([_unpack(k) for k in part["keys"]])))]})

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(gather, "part int, tokens long, keys binary")
    sizes = found.groupBy("part").applyInArrow(count, "tokens long, n long")
    return TrainingSize(*sizes.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "n"))).first())


def score(docs: DataFrame, learns: Column, size: TrainingSize | None = None, id_col: str = "doc_id", text_col: str = "text",
          block_chars: int = 8 << 20, part_chars: int = 12 << 20) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every document, by a model of those where ``learns`` is true.

    ``n_known`` counts the tokens that training has seen.  ``base_score`` is the log10 probability by
    word counts alone, ``score`` that of the whole model.  A null or empty text has its end alone.
    Rows that repeat an id are scored each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    learns = F.coalesce(learns, F.lit(False))
    tokens, distinct = size or training_size(docs.where(learns), text_col)
    rest = tokens + distinct + 1
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks, parts = 1 + chars // block_chars, 1 + chars // part_chars
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), learns.alias("learns"),
                       F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"))

    def count(block: pa.Table) -> pa.Table:
        learned = block["learns"].to_numpy().astype(np.uint64)
        # Keys leave their lowest bit free, which tells here if an n-gram stands in a training text.
        every, row = [], 0
        for keys, _, sizes in _text_keys(block["text"]):
            every.append((keys | np.repeat(learned[row:row + len(sizes)], sizes)).ravel())
            row += len(sizes)
        keys = np.concatenate(every)
        keys.sort()
        n = keys & np.uint64(1)
        keys &= _KEY_BITS
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, n = keys[first], np.add.reduceat(n, first).astype(np.int64)
        cuts = _cuts(keys, parts)
        return pa.table({"block": np.full(parts, block["block"][0].as_py()), "part": np.arange(parts, dtype=np.int32),
                         "keys": pa.array([_pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                         "n": pa.array([_pack(n[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def add_up(part: pa.Table) -> pa.Table:
        keys = [_unpack(k) for k in part["keys"]]
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.concatenate([_unpack(k, np.int64) for k in part["n"]])
        total = np.bincount(places, weights=n).astype(np.int64)[places] if len(n) else n
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({"block": part["block"], "part": part["part"],
                         "n": pa.array([_pack(total[b - len(k):b]) for k, b in zip(keys, ends.tolist())], pa.binary())})

    def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        read = list(_text_keys(texts["text"]))
        ngrams, before, sizes = (np.concatenate([r[k] for r in read], axis=-1) for k in range(3))
        del read
        shape = ngrams.shape
        ngrams = np.unique(ngrams.ravel(), return_inverse=True)[1].astype(np.int32).reshape(shape)
        counts = np.concatenate([_unpack(k, np.int64) for k in answers.sort_by("part")["n"]])
        begins, words = np.cumsum(sizes) - sizes, counts[ngrams[0]]
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": sizes, "n_known": np.add.reduceat((words > 0).astype(np.int64), begins),
                         "base_score": np.add.reduceat(np.log10((words + 1) / rest), begins),
                         "score": np.add.reduceat(walk(build_automaton(ngrams, before, counts, rest), ngrams, before), begins)})

    counted = rows.groupBy("block").applyInArrow(count, "block long, part int, keys binary, n binary")
    answers = counted.groupBy("part").applyInArrow(add_up, "block long, part int, n binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column | str, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, falls in one of the folds."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % folds == fold
