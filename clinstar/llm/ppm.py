"""Byte contexts with escape estimation and symbol exclusion, under frozen counts.

A text is coded word by word: the bytes of a word, then a space that ends it.
Contexts reach back to the space before the word. The longest context that has
been seen predicts the next byte; a byte new to it costs an escape to the next
shorter context, where the bytes of the longer one are left out, since they
can no longer follow. Escapes get as much weight as the context has different
bytes. Beyond the empty context all bytes left are equally likely.
"""

from __future__ import annotations

import numpy as np

SPACE = 32


def pack(words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``order`` bytes before it, and each word's first index.

    A byte and its context are packed into one integer, the coded byte lowest.
    Places before the word's start are 0, so the start counts as a context of
    full length.
    """
    gap = bytes(order - 1) + b" "
    data = np.frombuffer(gap + b"".join(w + b" " + gap for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat((np.arange(len(words)) + 1) * order, sizes)
    grams = np.zeros(len(places), np.uint64)
    for back in range(order, -1, -1):
        grams = (grams << np.uint64(8)) | data[places - back]
    return grams, firsts


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it does."""
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class ByteContexts:
    """A context tree of fixed order, stored as one sorted table per context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        """``grams`` as made by ``pack``, with how often each was seen."""
        self.order = order
        seen = counts > 0
        grams, counts = _sum_by(grams[seen], counts[seen].astype(np.float64))
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = [None] * (order + 1)
        self.contexts: list[tuple[np.ndarray, ...]] = [None] * (order + 1)
        for length in range(order, -1, -1):
            grams, counts = _sum_by(grams & np.uint64((1 << (8 * length + 8)) - 1), counts)
            self.pairs[length] = grams, counts
        for length, (grams, counts) in enumerate(self.pairs):
            keys, totals = _sum_by(grams >> np.uint64(8), counts)
            _, symbols = _sum_by(grams >> np.uint64(8), np.ones(len(grams)))
            # Occurrences, in the next shorter context, of the bytes seen here.
            shorter = _sum_by(grams >> np.uint64(8), self.counts_of(grams, length - 1))[1] if length else totals
            self.contexts[length] = keys, totals, symbols, shorter

    def counts_of(self, grams: np.ndarray, length: int) -> np.ndarray:
        """How often the coded byte was seen after the last ``length`` bytes."""
        table, counts = self.pairs[length]
        at, known = _find(table, grams & np.uint64((1 << (8 * length + 8)) - 1))
        return np.where(known, counts[at], 0.0) if len(table) else np.zeros(len(grams))

    def log_probability(
        self, grams: np.ndarray, left_out: np.ndarray | None = None, left_out_symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Natural logarithm of each coded byte's probability in its context.

        A longer context outside this tree may have been escaped from already:
        ``left_out_symbols`` different bytes with ``left_out`` occurrences in
        this tree's longest context are then excluded.
        """
        result = np.zeros(len(grams))
        rest = np.arange(len(grams))
        gone = np.zeros(len(grams)) if left_out is None else left_out
        gone_symbols = np.zeros(len(grams)) if left_out_symbols is None else left_out_symbols
        for length in range(self.order, -1, -1):
            keys, totals, symbols, shorter = self.contexts[length]
            if not len(keys):
                continue
            own = grams[rest]
            at, seen = _find(keys, (own >> np.uint64(8)) & np.uint64((1 << (8 * length)) - 1))
            total = np.where(seen, totals[at] - gone, 0.0)
            new = np.where(seen, symbols[at] - gone_symbols, 0.0)
            count = self.counts_of(own, length)
            # With every byte of the context excluded nothing is left to escape from.
            weight = np.where(new > 0, total + new, 1.0)
            part = np.where(count > 0, count, np.where(new > 0, new, 1.0)) / weight
            result[rest] += np.log(part)
            escaped = count == 0
            gone = np.where(seen, shorter[at], gone)[escaped]
            gone_symbols = np.where(seen, symbols[at], gone_symbols)[escaped]
            rest = rest[escaped]
        result[rest] -= np.log(np.maximum(256 - gone_symbols, 1.0))
        return result


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number
