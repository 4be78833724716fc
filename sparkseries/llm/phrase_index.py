"""A word-level FM-index of one shard of texts that lists all its phrases up to a fixed length.

Suffixes are sorted by their first ``DEPTH`` words only, which is enough for
phrases of that length.  The suffixes that start with a phrase then lie in one interval, and
the word before each of them (the Burrows-Wheeler transform) says how the phrase goes
on to the left.  ``PhraseIndex`` extends all intervals together, one word at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sparkseries.llm.text import text_bytes

DEPTH = 4
WORD_BITS = 31

_BYTES = np.arange(256)
# A phrase never goes beyond . , ; : ! ? or a line end (U+000A to U+000D); spaces and tabs separate words.
PIECE_ENDS = np.isin(_BYTES, [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D])
WORD_GAPS = PIECE_ENDS | np.isin(_BYTES, [0x20, 0x09])
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of ``texts`` with A to Z lower-cased, and the texts as word numbers from 1, with a 0 around each piece."""
    data, offsets = text_bytes(texts)
    data = _FOLDED[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WORD_GAPS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    places = np.append(0, np.cumsum(ends - starts))
    letters = data[inside[1:-1]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
    cuts = np.sort(np.concatenate([np.flatnonzero(PIECE_ENDS[data]), offsets]))
    piece = np.searchsorted(cuts, starts, side="right")
    new = np.ones(len(starts), np.int64)
    new[1:] = piece[1:] != piece[:-1]
    text = np.zeros(len(starts) + int(new.sum()) + 1, np.int32)
    text[np.arange(len(starts)) + np.cumsum(new)] = words.indices.to_numpy() + 1
    return words.dictionary.cast(pa.string()), text


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` sorted by the ``DEPTH`` words that start there."""
    rank, width = text.astype(np.int64), 1
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[:-width] = rank[width:]
        pair = rank * (int(rank.max(initial=0)) + 1) + behind
        width *= 2
        if width >= DEPTH:
            return np.argsort(pair).astype(np.int32)
        rank = np.unique(pair, return_inverse=True)[1]


def pack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that stand for each row of up to four word numbers; 0 for a missing word."""
    full = np.zeros((len(words), DEPTH), np.int64)
    full[:, : words.shape[1]] = words
    return full[:, 0] << WORD_BITS | full[:, 1], full[:, 2] << WORD_BITS | full[:, 3]


class PhraseIndex:
    """``names[i]`` is the number that word ``i`` of ``text`` has in all shards; word 0 ends a piece."""

    def __init__(self, text: np.ndarray, names: np.ndarray, order: np.ndarray):
        self.text, self.names, self.order = text, names, order
        self.row_of = np.empty(len(order), np.int32)
        self.row_of[order] = np.arange(len(order), dtype=np.int32)

    def phrases(self, size: int, frequent: list[Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed words and count of each phrase of ``size`` words whose shorter parts may all be frequent.

        ``frequent[i]`` judges packed phrases of ``i + 2`` words.
        """
        first = self.text[self.order]
        rows = np.flatnonzero(first)
        owner = first[rows]  # rows of one interval have one owner and lie together
        for length in range(2, size + 1):
            before = self.order[rows] - 1  # a 0 stands before the first word
            some = self.text[before] > 0
            moved = np.zeros(len(self.order), np.int32)
            moved[self.row_of[before[some]]] = owner[some]
            rows = np.flatnonzero(moved)
            behind, word = moved[rows], first[rows]
            new = np.ones(len(rows), bool)
            new[1:] = (behind[1:] != behind[:-1]) | (word[1:] != word[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(rows)))
            words = self.names[self.text[self.order[rows[starts]][:, None] + np.arange(length)]]
            keep = np.ones(len(starts), bool)
            if length > 2:  # the last words were judged before; now the first ones, which this phrase extends to the right
                keep = frequent[length - 3](*pack(words[:, :-1]))
            if length == size:
                return *pack(words[keep]), counts[keep]
            keep &= frequent[length - 2](*pack(words))
            owner = np.repeat(np.where(keep, np.arange(1, len(starts) + 1), 0), counts).astype(np.int32)
            rows, owner = rows[owner > 0], owner[owner > 0]
        raise ValueError("phrases have two words or more")
