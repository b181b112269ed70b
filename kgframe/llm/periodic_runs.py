"""Find stretches of text that repeat the same words over and over, as generated text does when it gets stuck.

A run is a stretch of words with a smallest period, which no neighbouring word extends.  Every run
has a root: a Lyndon word, one that is smaller than all of its own endings, which is the longest such word from where it
starts, by the order of words or by the reverse order.  So each word gives two candidates.  A candidate is
extended to both sides by longest common extensions, and is a run if its root fits in twice.

Common extensions come from two suffix trees, one of the words and one of the words in reverse.  A walk around
a tree passes its leaves in order, and the shallowest node between two leaves is where their
suffixes part.  A table of minima over the walk answers that for any two leaves at once.

Trees are built only for words that can lie in a run: all short n-grams there come again at the distance of the period.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kgframe.llm.text_arrays import expand, find_words, hash_spans, mix, text_bytes, text_parts

_ODD = np.uint64(0xD1342543DE82EF95)


def suffix_tree(tokens: list[int]) -> tuple[array, array, dict[int, int], int]:
    """Ukkonen's suffix tree of tokens whose last is unlike all others.

    Where the label of each node's edge starts and ends (-1: at the end of the tokens, as for all leaves), and nodes by
    ``parent * base + first token``, with that base.  Node 0 is the root; leaves are numbered in the order of their suffixes.
    """
    base = max(tokens) + 1
    start, end, link, child = array("q", [0]), array("q", [0]), array("q", [0]), {}
    node = edge = length = waiting = 0
    for i, token in enumerate(tokens):
        waiting += 1
        split = 0  # the inner node made last, which still needs its suffix link
        while waiting:
            if not length:
                edge = i
            key = node * base + tokens[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i), end.append(-1), link.append(0)
                if split:
                    link[split] = node
                    split = 0
            else:
                size = (end[below] if end[below] >= 0 else i + 1) - start[below]
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                at = start[below] + length
                if tokens[at] == token:
                    length += 1
                    if split:
                        link[split] = node
                    break
                inner = child[key] = len(start)
                start.append(start[below]), end.append(at), link.append(0)
                child[inner * base + token] = inner + 1
                start.append(i), end.append(-1), link.append(0)
                child[inner * base + tokens[at]] = below
                start[below] = at
                if split:
                    link[split] = inner
                split = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, child, base


class CommonExtensions:
    """How far the suffixes at any two positions agree, and the ``rank`` of each suffix among all."""

    def __init__(self, tokens: np.ndarray):
        """``tokens`` are positive numbers."""
        n = len(tokens) + 1
        start, end, child, base = suffix_tree([*tokens.tolist(), 0])
        keys = np.fromiter(child.keys(), np.int64, len(child))
        nodes = np.fromiter(child.values(), np.int64, len(child))
        del child
        keys, nodes = keys[np.argsort(keys)], nodes[np.argsort(keys)]  # by parent, then by first token
        parents = keys // base
        first_child = np.searchsorted(parents, np.arange(len(start) + 1)).tolist()
        starts, ends, nodes = start.tolist(), end.tolist(), nodes.tolist()
        leaves = np.cumsum(np.asarray(end) == -1) - 1
        walk, meets, depth = np.zeros(n, np.int64), np.zeros(n, np.int32), [0] * len(starts)
        shallow, seen, stack = 0, 0, [(0, 0)]
        while stack:
            node, above = stack.pop()
            shallow = min(shallow, above)
            if ends[node] < 0:
                walk[seen], meets[seen] = leaves[node], shallow
                seen, shallow = seen + 1, n
                continue
            below = depth[node] = above + ends[node] - starts[node]
            stack += [(k, below) for k in reversed(nodes[first_child[node]:first_child[node + 1]])]
        self.rank = np.empty(n, np.int64)
        self.rank[walk] = np.arange(n)
        self._lows = [meets]  # level k has the minimum of 2 ** k neighbouring entries
        width = 1
        while 2 * width <= n:
            last = self._lows[-1]
            self._lows.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths of suffixes ``a`` and ``b``, which must differ; the position after the last token has an empty suffix."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            table = self._lows[k]
            found[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found, np.int64)


def all_runs(tokens: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in which its period fits at least twice, in order."""
    n = len(tokens)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    ahead = CommonExtensions(tokens)
    ranks = ahead.rank[:n]
    starts = np.tile(np.arange(n), 2)
    ends = np.concatenate([_next_smaller(ranks.tolist()), _next_smaller((-ranks).tolist())])
    starts, ends = starts[ends < n], ends[ends < n]
    after = ahead(starts, ends)
    del ahead
    back = CommonExtensions(tokens[::-1])
    before = back(n - starts, n - ends)
    period, length = ends - starts, ends - starts + before + after
    whole = length >= 2 * period
    found = np.unique(np.stack([starts - before, period, length], axis=1)[whole], axis=0)
    return found[:, [0, 2, 1]]


def repeated_gram(least_words: int, least_periods: int) -> int:
    """The longest n-grams that all come again in a run, at the distance of its period."""
    return 1 + min(max(least_words, least_periods * q) - 2 * q for q in range(1, least_words + 1))


def _stretches(words: np.ndarray, counts: np.ndarray, gram: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of the stretches that can hold a run; ``counts`` has the words of each text."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    hashes = mix(owner)
    for k in range(gram):
        hashes[:len(words) - k] = mix(hashes[:len(words) - k] * _ODD + words[k:])
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    at = np.flatnonzero(left >= gram)
    at = at[np.argsort(hashes[at], kind="stable")]
    same = hashes[at[1:]] == hashes[at[:-1]]
    gap = np.diff(at)[same]
    near = np.full(len(words) + 1, len(words), np.int64)  # the distance to the nearest n-gram that is the same
    near[at[:-1][same]] = gap
    near[at[1:][same]] = np.minimum(near[at[1:][same]], gap)
    again = np.flatnonzero(near[:-1] < len(words))
    if not len(again):
        return again, again
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > gram) | (owner[again[1:]] != owner[again[:-1]])
    first = np.flatnonzero(new)
    begins, ends = again[first], again[np.append(first[1:], len(again)) - 1] + gram
    fits = periods * np.minimum.reduceat(near[again], first) <= ends - begins
    return begins[fits], (ends - begins)[fits]


def runs_of_texts(texts: pa.Array, least_words: int = 6, least_periods: int = 4) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of every text, and the text that is left when each run keeps its first period alone.

    A run has at least ``least_words`` words and ``least_periods`` (2 or more) of its periods.
    """
    gram = repeated_gram(least_words, least_periods)
    runs, kept = [np.zeros((0, 3), np.int64)] * len(texts), [b""] * len(texts)
    for first, rows in text_parts(texts):
        raw, offsets = text_bytes(texts.slice(first, rows))
        starts, ends, counts = find_words(raw, offsets)
        words, before, data = hash_spans(raw, starts, ends), np.cumsum(counts) - counts, raw.tobytes()
        begins, sizes = _stretches(words, counts, gram, least_periods)
        owner = np.searchsorted(before + counts, begins, side="right")
        for i in range(rows):
            low, high = np.searchsorted(owner, [i, i + 1])
            if low == high:
                kept[first + i] = b" ".join(data[offsets[i]:offsets[i + 1]].split())
                continue
            # The stretches of a text are one string, with a word of its own after each.
            at = expand(begins[low:high], sizes[low:high] + 1)
            cuts = np.cumsum(sizes[low:high] + 1) - 1
            at[cuts] = -1
            tokens = np.unique(words[at], return_inverse=True)[1] + 1
            tokens[cuts] = tokens.max() + 1 + np.arange(len(cuts))
            found = all_runs(tokens)
            found = found[found[:, 1] >= np.maximum(least_words, least_periods * found[:, 2])]
            found[:, 0] = at[found[:, 0]] - before[i]
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            inside = np.zeros(counts[i] + 1, np.int64)
            np.add.at(inside, found[:, 0] + found[:, 2], 1)
            np.add.at(inside, found[:, 0] + found[:, 1], -1)
            stays = before[i] + np.flatnonzero(np.cumsum(inside)[:-1] == 0)
            runs[first + i] = found
            kept[first + i] = b" ".join([data[a:b] for a, b in zip(starts[stays].tolist(), ends[stays].tolist())])
    return runs, kept


def find_runs(text: Column | str, least_words: int = 6, least_periods: int = 4) -> Column:
    """A struct with ``runs`` and ``collapsed`` for every text.

    ``runs`` are ``start`` (number of a word, from 0), ``length`` and ``period``, by start and then period.  ``collapsed`` is the words
    of the text joined by one space, without those that repeat a run's first period.  A null text is an empty one and has no runs.
    Memory follows the words of one text that can lie in runs, with some 400 bytes for each.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def judge(texts: pa.Array) -> pa.Array:
        runs, kept = runs_of_texts(texts, least_words, least_periods)
        every = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(every[:, k].copy()) for k in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), structs),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return judge(text)
