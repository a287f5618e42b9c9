"""Log probability of whole texts under byte-context models of the corpus.

Each language of the training texts has a variable-order context tree over
bytes. A byte is predicted from the whole word so far; a byte never seen there
costs an escape to the last two bytes, then to one, none, and equal chances
(see ``ppm``). All words of the training documents count. A text's probability
is the mean over the trees, weighted by their share of training documents, so
a text need not say which language it is in.

The trees grow with the vocabulary, so they are never gathered in one place:
the distinct words are sorted over all tasks and each task reads the contexts
off its own stretch. Only the contexts of the first and last word of each
stretch can reach into a neighbour, and those are summed over tasks. Texts are
coded in runs of several million words. Each run asks for its distinct words
only, so what is shuffled is far smaller than the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.ppm import ByteContexts, WordNumbers, pack
from clinstar.llm.storage import staged

MAX_TREES = 8
"""Most context trees. Languages beyond the most frequent ones share the last."""

SHORT_ORDER = 2
"""Bytes of the contexts that are counted for the whole corpus at once (at most 256**3 counts a tree)."""

DEPTH = 24
"""Longest context taken from the start of a word."""

NEW_BYTE = 0.02
"""Share of a context's different bytes that counts towards its escape, beside those seen once."""

RUN_WORDS = 4_000_000

STRETCH_WORDS = 100_000
"""Distinct words that one task sorts and scores at a time; sets how many tasks share the vocabulary."""

SMOOTHING = 0.1

_END = b""
_WORD_ROWS = 100_000
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_CONTEXT_SCHEMA = "tree int, context binary, last_byte int, symbols binary, counts binary, tasks int"


class Totals(NamedTuple):
    """Tokens and distinct tokens of the training documents, and each tree's share of the documents."""

    tokens: int
    distinct: int
    shares: list[float]


def _squeeze(numbers: np.ndarray) -> bytes:
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zlib.compress(planes.tobytes(), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _with_trees(docs: DataFrame) -> tuple[DataFrame, list[float]]:
    """``docs`` with the number of the tree that learns from each row, and the trees' shares of training rows."""
    training = docs.where(~F.col("held_out")).groupBy("lang").agg(F.count("*").alias("n"))
    total = training.agg(F.sum("n")).first()[0] or 0
    common = training.where("lang is not null").orderBy(F.desc("n"), "lang").limit(MAX_TREES - 1).collect()
    shares = [r.n / total for r in common]
    tree = F.lit(len(common))
    for number, row in enumerate(common):
        tree = F.when(F.col("lang") == row.lang, number).otherwise(tree)
    if not common or sum(r.n for r in common) < total:
        shares.append(max(1 - sum(shares), 0.0))
    return docs.withColumn("tree", F.when(~F.col("held_out"), tree)), shares


def _numbered_runs(docs: DataFrame, trees: int) -> DataFrame:
    """Two kinds of rows: documents as word numbers, and each run's words with their counts by tree."""
    fields = {"run": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "numbers": pa.binary()}
    fields |= {"number": pa.int32(), "word": pa.binary()} | {f"seen{t}": pa.int64() for t in range(trees)}
    schema = "run long, doc_id long, held_out boolean, numbers binary, number int, word binary"
    schema += "".join(f", seen{t} long" for t in range(trees))

    def batch(size: int, columns: dict[str, list]) -> pa.RecordBatch:
        arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in fields.items()]
        return pa.RecordBatch.from_arrays(arrays, list(fields))

    def words_of_run(run: int, numbers: WordNumbers, training: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        seen = [np.bincount(np.concatenate([*ids, np.zeros(0, np.int64)]), minlength=len(words)) for ids in training]
        for start in range(0, len(words), _WORD_ROWS):
            part = words[start : start + _WORD_ROWS]
            columns = {"run": np.full(len(part), run), "number": np.arange(start, start + len(part)), "word": part}
            columns |= {f"seen{t}": counts[start : start + len(part)] for t, counts in enumerate(seen)}
            yield batch(len(part), columns)

    def run_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 24
        numbers, training, size = WordNumbers(), [[] for _ in range(trees)], 0
        for rows in batches:
            out: dict[str, list] = {"run": [], "doc_id": [], "held_out": [], "numbers": []}
            for doc_id, text, held_out, tree in zip(*(rows[c].to_pylist() for c in ("doc_id", "text", "held_out", "tree"))):
                words = (text or "").encode("utf-8", "replace").lower().split()
                words.append(_END)
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                if tree is not None:
                    training[tree].append(ids)
                for name, value in zip(out, (run, doc_id, held_out, _squeeze(ids))):
                    out[name].append(value)
                size += len(words)
            yield batch(len(out["run"]), out)
            if size > RUN_WORDS:
                yield from words_of_run(run, numbers, training)
                run, numbers, training, size = run + 1, WordNumbers(), [[] for _ in range(trees)], 0
        yield from words_of_run(run, numbers, training)

    return docs.select("doc_id", "text", "held_out", "tree").mapInArrow(run_of, schema)


class _Stretch:
    """A task's sorted distinct words and their contexts from the word's start."""

    def __init__(self, words: list[bytes], counts: list[np.ndarray]):
        """``counts``: how often each word was seen, by tree."""
        self.words, self.counts = words, counts
        size = len(words)
        padded = b"".join((w + b" ")[:DEPTH].ljust(DEPTH, b" ") for w in words)
        self.cells = np.frombuffer(padded, np.uint8).reshape(size, DEPTH)
        differs = self.cells[1:] != self.cells[:-1]
        self.shared = np.concatenate([[-1], np.where(differs.any(axis=1), differs.argmax(axis=1), DEPTH)])
        # A word's end is its last cell; longer words are cut.
        self.coded = np.minimum(np.fromiter(map(len, words), np.int64, size) + 1, DEPTH)

    def starts(self, depth: int) -> np.ndarray:
        """First word of every group that shares its first ``depth`` cells."""
        return np.flatnonzero(self.shared < depth)

    def edges(self) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
        """(tree, context, next bytes, counts) for all contexts of the first and the last word.

        A context without counts is given too: its words here were never
        learned, but a neighbouring task may have learned from it.
        """
        for depth in range(DEPTH):
            outer, inner = self.starts(depth), self.starts(depth + 1)
            ends = {(0, int(outer[1]) if len(outer) > 1 else len(self.words)), (int(outer[-1]), len(self.words))}
            for tree, counts in enumerate(self.counts):
                seen = np.add.reduceat(counts, inner)
                for first, last in ends:
                    coded = (inner >= first) & (inner < last) & (self.coded[inner] > depth)
                    if coded.any():
                        here = coded & (seen > 0)
                        yield tree, self.cells[first, :depth].tobytes(), self.cells[inner[here], depth].astype(np.int64), seen[here]

    def log_probabilities(self, edges: list[dict[bytes, dict[int, int]]], shorts: list[ByteContexts]) -> np.ndarray:
        """Natural log probability of every word (rows) under each tree (columns).

        ``edges`` has, by tree, the counts by next byte of the contexts that go
        on in other tasks, summed over all tasks.
        """
        size = len(self.words)
        grams, firsts = pack(self.words, SHORT_ORDER)
        result = np.zeros((size, len(shorts)))
        for depth in range(DEPTH):
            outer, inner = self.starts(depth), self.starts(depth + 1)
            coded = self.coded[inner] > depth
            if not coded.any():
                break
            group = np.searchsorted(outer, inner, "right") - 1
            gram = grams[np.minimum(firsts[inner] + depth, len(grams) - 1)]
            repeats = np.diff(np.append(inner, size))
            for tree, short in enumerate(shorts):
                seen = np.where(coded, np.add.reduceat(self.counts[tree], inner), 0).astype(np.float64)
                in_short = np.where(seen > 0, short.counts_of(gram, SHORT_ORDER), 0.0)
                total = np.bincount(group, seen, len(outer))
                symbols = np.bincount(group, seen > 0, len(outer))
                once = np.bincount(group, seen == 1, len(outer))
                left_out = np.bincount(group, in_short, len(outer))
                for place in {0, len(outer) - 1}:
                    following = edges[tree].get(self.cells[outer[place], :depth].tobytes())
                    members = np.flatnonzero((group == place) & coded)
                    if not following or not len(members):
                        continue
                    seen[members] = [following.get(int(b), 0) for b in self.cells[inner[members], depth]]
                    total[place], symbols[place] = sum(following.values()), len(following)
                    once[place] = list(following.values()).count(1)
                    context = gram[members[0]] & ~np.uint64(255)
                    left_out[place] = short.counts_of(context | np.fromiter(following, np.uint64, len(following)), SHORT_ORDER).sum()
                part = np.zeros(len(inner))
                escape = np.maximum(once + NEW_BYTE * symbols, NEW_BYTE)
                hit, missed = coded & (seen > 0), coded & (seen == 0)
                part[hit] = np.log(seen[hit] / (total + escape)[group[hit]])
                at = group[missed]
                # A context that was never seen needs no escape.
                part[missed] = np.where(total[at] > 0, np.log(escape[at] / (total + escape)[at]), 0.0)
                part[missed] += short.log_probability(gram[missed], left_out[at], symbols[at])
                result[:, tree] += np.repeat(part, repeats)
        for i in np.flatnonzero(np.fromiter(map(len, self.words), np.int64, size) + 1 > DEPTH):
            rest = grams[firsts[i] + DEPTH : firsts[i] + len(self.words[i]) + 1]
            result[i] += [short.log_probability(rest).sum() for short in shorts]
        return result


def _stretch_of(batches: Iterator[pa.RecordBatch]) -> _Stretch | None:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return None
    table = pa.Table.from_batches(rows)
    return _Stretch(table["word"].to_pylist(), [table[c].to_numpy() for c in table.column_names if c.startswith("seen")])


def _context_row(tree: int, context: bytes | None, last_byte: int | None, symbols: np.ndarray, counts: np.ndarray, tasks: int) -> pa.Table:
    row = (tree, context, last_byte, symbols.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), tasks)
    types = (pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int32())
    return pa.table([pa.array([v], t) for v, t in zip(row, types)], ["tree", "context", "last_byte", "symbols", "counts", "tasks"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A stretch's counts in short contexts, by their last byte, and in the long contexts at its ends."""
    stretch = _stretch_of(batches)
    if stretch is None:
        return
    rows = [_context_row(tree, context, None, symbols, counts, 1) for tree, context, symbols, counts in stretch.edges()]
    grams, firsts = pack(stretch.words, SHORT_ORDER)
    sizes = np.diff(np.append(firsts, len(grams)))
    for tree, counts in enumerate(stretch.counts):
        # Short contexts predict words that are new, so each different word counts once.
        keys, seen = np.unique(grams[np.repeat(counts > 0, sizes)], return_counts=True)
        last = (keys >> np.uint64(8)) & np.uint64(255)
        rows += [_context_row(tree, None, int(b), keys[last == b], seen[last == b], 1) for b in np.unique(last)]
    if rows:
        yield from pa.concat_tables(rows).combine_chunks().to_batches()


def _merge_contexts(rows: pa.Table) -> pa.Table:
    symbols = np.frombuffer(b"".join(rows["symbols"].to_pylist()), "<i8")
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i8")
    keys, where = np.unique(symbols, return_inverse=True)
    tree, context, last_byte = (rows[c][0].as_py() for c in ("tree", "context", "last_byte"))
    return _context_row(tree, context, last_byte, keys, np.bincount(where, counts, len(keys)), rows.num_rows)


def _score_words(vocabulary: DataFrame, stretches: int, trees: int) -> DataFrame:
    """``word``, ``seen`` and ``log_p0``, ... (one for each tree) for every distinct word.

    The sorted words are dealt over ``stretches`` tasks; the scores do not
    depend on how many.
    """
    ordered = vocabulary.repartitionByRange(stretches, "word").sortWithinPartitions("word").checkpoint()
    found = ordered.mapInArrow(_contexts, _CONTEXT_SCHEMA)
    merged = found.groupBy("tree", "context", "last_byte").applyInArrow(_merge_contexts, _CONTEXT_SCHEMA)
    edges: list[dict[bytes, dict[int, int]]] = [{} for _ in range(trees)]
    short: list[list[tuple[np.ndarray, np.ndarray]]] = [[(np.zeros(0, "<i8"), np.zeros(0, "<i8"))] for _ in range(trees)]
    for row in merged.where("context is null or tasks > 1").toLocalIterator():
        symbols, counts = np.frombuffer(row.symbols, "<i8"), np.frombuffer(row.counts, "<i8")
        if row.context is None:
            short[row.tree].append((symbols, counts))
        else:
            edges[row.tree][bytes(row.context)] = dict(zip(symbols.tolist(), counts.tolist()))
    contexts = [
        ByteContexts(np.concatenate([s for s, _ in rows]).astype(np.uint64), np.concatenate([c for _, c in rows]), SHORT_ORDER)
        for rows in short
    ]
    names = [f"log_p{t}" for t in range(trees)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = _stretch_of(batches)
        if stretch is not None:
            found = stretch.log_probabilities(edges, contexts).astype(np.float32)
            columns = [pa.array(stretch.words, pa.binary()), pa.array(sum(stretch.counts)), *(pa.array(c) for c in found.T)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "seen", *names])

    return ordered.mapInArrow(score, "word binary, seen long" + "".join(f", {n} float" for n in names))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model of the training texts.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; the model learns
    from rows whose ``held_out`` is not true and scores all rows. ``lang``, if
    given, sorts the training rows into trees (null: a tree of its own) and is
    not used for scoring. A text is the sequence of its words (A-Z
    lower-cased, split at ASCII white space) and one end; null texts have only
    the end. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the same texts under smoothed word frequencies) and
    ``score``. Without training texts every byte is equally likely.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("held_out"), F.lit(False)).alias("held_out"),
        lang.alias("lang"),
    )
    docs, shares = _with_trees(docs)
    runs = staged(_numbered_runs(docs, len(shares)), "numbered-runs")
    words = runs.where("word is not null")
    counts = [f"seen{t}" for t in range(len(shares))]
    vocabulary = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in counts))
    distinct = words.agg(F.approx_count_distinct("word")).first()[0]
    scored = staged(_score_words(vocabulary, distinct // STRETCH_WORDS + 1, len(shares)), "word-scores")
    tokens, distinct = scored.agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first()
    asked = words.select(F.col("run").alias("of_run"), "number", "word")
    return _score_runs(runs, asked.join(scored, "word").drop("word"), Totals(tokens or 0, distinct or 0, shares))


def _score_runs(runs: DataFrame, words: DataFrame, totals: Totals) -> DataFrame:
    def score(texts: pa.Table, scores: pa.Table) -> pa.Table:
        order = np.argsort(scores["number"].to_numpy())
        seen = scores["seen"].to_numpy()[order]
        log_p = np.stack([scores[f"log_p{t}"].to_numpy()[order] for t in range(len(totals.shares))], axis=1)
        base = np.log10((seen + SMOOTHING) / (totals.tokens + SMOOTHING * (totals.distinct + 1)))
        weights = np.log(np.maximum(totals.shares, 1e-12))
        rows = []
        for data in texts["numbers"]:
            ids = _unsqueeze(data.as_py())
            by_tree = log_p[ids].sum(axis=0, dtype=np.float64) + weights
            score = np.logaddexp.reduce(by_tree) / np.log(10)
            rows.append((len(ids), int((seen[ids] > 0).sum()), float(base[ids].sum()), float(score)))
        n_tokens, n_known, base_score, result = zip(*rows) if rows else [()] * 4
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "train_tokens": pa.array([totals.tokens] * len(rows), pa.int64()),
                "base_score": pa.array(base_score, pa.float64()),
                "score": pa.array(result, pa.float64()),
            }
        )

    texts = runs.where("numbers is not null").select("run", "doc_id", "held_out", "numbers")
    return texts.groupBy("run").cogroup(words.groupBy("of_run")).applyInArrow(score, _SCORE_SCHEMA)
