"""Token ids of whole text columns with a tokenizer file of the ``tokenizers`` library.

Byte-pair encoding works inside pieces that never reach across the end of a
word, so a text's ids are those of its words in a row.  A worker encodes every
different word once and copies the ids to all places where the word stands.
Texts with rare white space or special tokens, for which that does not hold,
are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kgframe.llm.text_arrays import expand, find_words, hash_spans, text_bytes

#: White space and separators other than the six ASCII characters that end a word.
RARE_SPACE = r"\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

#: A worker forgets the words that it has encoded when it knows more than this many.
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """A tokenizer that remembers the ids of the words it has encoded."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the only parallelism
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if not special:
            raise ValueError(f"{path} has no special token to set words apart with")
        self.mark, self.mark_id = special[0], self.tokenizer.token_to_id(special[0])
        self.encode_whole = "|".join([f"[{RARE_SPACE}]", *map(re.escape, special)])
        self._forget()

    def _forget(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begin, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row and the number of ids of each.  A special token splits its text first of
        all, so pieces joined by one are encoded as if each stood alone."""
        joined = [self.mark.join(pieces[i:i + 256]) + self.mark for i in range(0, len(pieces), 256)]
        found = [np.zeros(0, np.uint32)]
        for i in range(0, len(joined), 64):
            found += [np.array(e.ids, dtype=np.uint32)
                      for e in self.tokenizer.encode_batch_fast(joined[i:i + 64], add_special_tokens=False)]
        ids = np.concatenate(found)
        marks = ids == self.mark_id
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def look_up(self, keys: np.ndarray, text_of) -> np.ndarray:
        """The rows of ``begin`` and ``lengths`` for distinct word hashes; ``text_of(i)`` gives words i as text."""
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            ids, lengths = self._encode(text_of(new))
            rows = len(self.lengths) + np.arange(len(new))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.rows = merged[order], np.concatenate([self.rows, rows])[order]
            at = np.searchsorted(self.keys, keys)
        return self.rows[at]

    def encode_column(self, column: pa.Array, end_id: int | None = None,
                      spaces: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text.

        ``end_id`` is appended to each text.  ``spaces=False`` is for tokenizers that drop white
        space.  A null or empty text has no ids but the end.
        """
        raw, offsets = text_bytes(column)
        n = len(offsets) - 1
        if n == 0:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        whole = pc.fill_null(pc.match_substring_regex(column, self.encode_whole), False)
        whole = whole.to_numpy(zero_copy_only=False)
        starts, ends, counts = find_words(raw, offsets)
        if spaces:
            starts, ends, counts = _with_spaces(offsets, ends, counts)
        owner = np.repeat(np.arange(n), counts)
        if whole.any():
            keep = ~whole[owner]
            starts, ends, owner = starts[keep], ends[keep], owner[keep]

        codes, distinct = pd.factorize(hash_spans(raw, starts, ends))
        sample = np.empty(len(distinct), dtype=np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        data = raw.tobytes()

        def text_of(i: np.ndarray) -> list[str]:
            return [data[s:e].decode() for s, e in zip(starts[sample[i]].tolist(), ends[sample[i]].tolist())]

        rows = self.look_up(distinct, text_of)[codes]
        begin, lengths = self.begin[rows], self.lengths[rows]
        ids = self.ids[expand(begin, lengths)]
        per_text = np.bincount(owner, weights=lengths, minlength=n).astype(np.int64)
        if whole.any() or end_id is not None:
            own = [self.tokenizer.encode(data[offsets[i]:offsets[i + 1]].decode(), add_special_tokens=False).ids
                   for i in np.flatnonzero(whole).tolist()]
            ids, per_text = _put_in(ids, per_text, np.flatnonzero(whole), own, end_id)
        return ids, per_text


def _with_spaces(offsets: np.ndarray, ends: np.ndarray, counts: np.ndarray):
    """Words with the white space before them; what follows a text's last word is a piece of its own."""
    some = counts > 0
    first = np.cumsum(counts) - counts
    starts = np.zeros_like(ends)
    starts[1:] = ends[:-1]
    starts[first[some]] = offsets[:-1][some]
    last = offsets[:-1].copy()
    last[some] = ends[(first + counts - 1)[some]]
    tails = np.flatnonzero(last < offsets[1:])
    at = (first + counts)[tails]
    counts = counts.copy()
    counts[tails] += 1
    return np.insert(starts, at, last[tails]), np.insert(ends, at, offsets[1:][tails]), counts


def _put_in(ids: np.ndarray, counts: np.ndarray, rows: np.ndarray, own: list, end_id: int | None):
    """Give ``rows``, which have no ids yet, their ``own``, and every text its end."""
    total = counts.copy()
    total[rows] = [len(x) for x in own]
    total += end_id is not None
    out = np.empty(int(total.sum()), dtype=np.uint32)
    begin = np.cumsum(total) - total
    out[expand(begin, counts)] = ids
    for i, x in zip(rows.tolist(), own):
        out[begin[i]:begin[i] + len(x)] = x
    if end_id is not None:
        out[begin + total - 1] = end_id
    return out, total


@functools.lru_cache(maxsize=4)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each Python process."""
    return WordEncoder(path)
