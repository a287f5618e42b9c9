"""Licences of files, from notices in their texts or from the nearest licence file above them.

Statements are compared with licence notices by the cosine of sparse TF-IDF
vectors, and licences without a heading are told apart by their whole texts.
An SPDX identifier says outright which licence a file has and comes first. A
file without a notice inherits the licence of the nearest directory
that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.license_templates import NOTICES, TEXTS
from clinstar.llm.storage import join_by_size, staged

MIN_SIMILARITY = 0.8
MIN_TEXT_SIMILARITY = 0.9
"""Smallest cosine of a passage and a whole licence text."""

LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
"""Names of files whose licence covers their directory and all below it."""

_ANCHOR = re.compile(r"licen[cs]e|permission|redistribut|public domain|creative commons|\bcc0\b|\bcc by\b", re.I)
_TERM = re.compile(r"[a-z]+[0-9]*(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")


_SPDX = re.compile(r"SPDX-License-Identifier:(.*)", re.I)
_SPDX_PART = re.compile(r"\s*([()]|[a-z0-9][\w.+:-]*)", re.I)
_OPERATORS = ("AND", "OR", "WITH")
_CHOICE = re.compile(r",?\s+or\s+(?:under\s+)?(?:the\s+)?", re.I)
_ADDRESS = re.compile(r"<[^>]*>|\(?https?://[^\s)]*\)?|,?\s*\(?at your option\)?", re.I)

_OPENING_TERMS = 5
"""First terms of a whole licence text, by which its place in a file is found."""


def _terms(text: str) -> Counter:
    return Counter(_TERM.findall(text.lower()))


def spdx_expression(text: str, names: dict[str, str]) -> str | None:
    """The licence that a file's SPDX identifiers state; several identifiers all apply.

    ``names`` gives the usual spelling of identifiers in lower case. What
    follows an expression on its line, such as the end of a comment, is ignored.
    """
    stated = []
    for line in _SPDX.findall(text):
        parts, at, operand = [], 0, True
        while part := _SPDX_PART.match(line, at):
            word, at = part[1], part.end()
            if (word.upper() in _OPERATORS or word == ")") == operand:
                break
            if word not in "()":
                word = word.upper() if not operand else names.get(word.lower(), word)
                operand = not operand
            parts.append(word)
        while parts and parts[-1] in (*_OPERATORS, "("):
            parts.pop()
        if parts:
            stated.append(" ".join(parts).replace("( ", "(").replace(" )", ")"))
    stated = list(dict.fromkeys(stated))
    return " AND ".join(f"({s})" if " OR " in s and len(stated) > 1 else s for s in stated) or None


class NoticeIndex:
    """TF-IDF vectors of notices, stored by term."""

    def __init__(self, notices: dict[str, tuple[str, ...]]):
        texts = [(name, _terms(t)) for name, variants in sorted(notices.items()) for t in variants]
        spread = Counter(term for _, terms in texts for term in terms)
        self.weights = {term: 1 + math.log(len(texts) / n) for term, n in spread.items()}
        self.rare = 1 + math.log(max(len(texts), 1))
        self.names = [name for name, _ in texts]
        self.spellings = {name.lower(): name for name in self.names}
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, terms) in enumerate(texts):
            for term, weight in self._vector(terms).items():
                self.postings[term].append((i, weight))
        self.texts = {}
        for name, text in TEXTS.items():
            terms = _TERM.findall(text.lower())
            self.texts[name] = terms[:_OPENING_TERMS], len(terms), self._vector(Counter(terms))
        self.first_terms = {opening[0] for opening, _, _ in self.texts.values()}

    def _vector(self, terms: Counter) -> dict[str, float]:
        raw = {t: (1 + math.log(n)) * self.weights.get(t, self.rare) for t, n in terms.items()}
        norm = math.sqrt(sum(w * w for w in raw.values())) or 1.0
        return {t: w / norm for t, w in raw.items()}

    def closest(self, text: str) -> tuple[float, str | None]:
        """Highest cosine and its licence; ties go to the first in alphabetical order."""
        scores: dict[int, float] = defaultdict(float)
        for term, weight in self._vector(_terms(text)).items():
            for i, other in self.postings.get(term, ()):
                scores[i] += weight * other
        if not scores:
            return 0.0, None
        best = min(scores, key=lambda i: (-round(scores[i], 12), self.names[i]))
        return scores[best], self.names[best]

    def whole_text(self, text: str) -> tuple[float, str | None]:
        """The first passage that is a whole licence text, however it is wrapped or commented."""
        terms = _TERM.findall(text.lower())
        for start in range(len(terms)):
            if terms[start] in self.first_terms:
                best: tuple[float, str | None] = (0.0, None)
                for name, (opening, length, vector) in self.texts.items():
                    if terms[start : start + _OPENING_TERMS] == opening:
                        passage = self._vector(Counter(terms[start : start + length]))
                        score = sum(weight * vector.get(term, 0.0) for term, weight in passage.items())
                        best = max(best, (score, name), key=lambda found: found[0])
                if best[0] >= MIN_TEXT_SIMILARITY:
                    return best
        return 0.0, None

    def choice(self, statement: str) -> tuple[float, str | None]:
        """The licences among which a statement lets one choose, as ``A OR B``."""
        first, *others = _CHOICE.split(_ADDRESS.sub(" ", statement).strip())
        wordings = ([f"Licensed under the {other}", f"Released under the {other}"] for other in others)
        found = [self.closest(first), *(max(map(self.closest, both), key=lambda found: found[0]) for both in wordings)]
        names = list(dict.fromkeys(name for _, name in found))
        score = min(score for score, _ in found)
        return (score, " OR ".join(names)) if len(names) > 1 and score >= MIN_SIMILARITY else (0.0, None)

    def find(self, text: str | None) -> tuple[float, str | None]:
        """The licence of a file: its SPDX identifier, its best statement, or the whole text that the statement opens.

        A statement is a line, a sentence or a paragraph that speaks of licensing.
        """
        best: tuple[float, str | None] = (0.0, None)
        if not text or not _ANCHOR.search(text):
            return best
        if stated := spdx_expression(text, self.spellings):
            return 1.0, stated
        for paragraph in re.split(r"\n[\W_]*\n", text):
            if _ANCHOR.search(paragraph):
                lines = [line for line in paragraph.split("\n") if _ANCHOR.search(line)]
                sentences = [s for s in re.split(r"(?<=[.;:])\s+", paragraph) if _ANCHOR.search(s)]
                for statement in dict.fromkeys([*lines, *sentences, paragraph]):
                    if _CHOICE.search(statement) and (chosen := self.choice(" ".join(statement.split())))[1]:
                        return chosen
                    best = max(best, self.closest(statement), key=lambda found: found[0])
        if best[0] < MIN_SIMILARITY or best[1] in self.texts:
            whole = self.whole_text(text)
            return whole if whole[1] else best
        return best


def find_notices(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``file_id``, ``path``, ``license`` and ``similarity`` of every file; null and 0 without a notice."""
    index = NoticeIndex(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.find(t.as_py()) for t in batch["text"]]
            found = [(s, name) if s >= min_similarity else (0.0, None) for s, name in found]
            yield pa.RecordBatch.from_arrays(
                [batch["file_id"], batch["path"], pa.array([f[1] for f in found], pa.string()), pa.array([f[0] for f in found], pa.float64())],
                ["file_id", "path", "license", "similarity"],
            )

    files = files.select(
        F.col("file_id").cast("long"), F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text")
    )
    return files.mapInArrow(run, "file_id long, path string, license string, similarity double")


def scan_licenses(files: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The licence of every file and where it comes from.

    ``files`` needs ``file_id``, ``path`` (directories separated by ``/``) and
    ``text``; other columns are ignored. Returns one row per input row:
    ``file_id``, ``path``, ``license``, ``similarity``, ``found_in`` (the
    directory of the licence file for inherited licences) and ``basis``:
    ``notice``, ``inherited`` or ``none``. If a directory has several licence
    files with a licence, the first path counts. Files without a path cannot
    inherit; null and empty texts have no notice.
    """
    found = staged(find_notices(files, notices, min_similarity), "license-notices")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    covering = (
        found.where(name.rlike(LICENSE_FILE) & F.col("license").isNotNull())
        .groupBy(folder.alias("above"))
        .agg(F.min_by(F.struct("license", "similarity"), F.struct("path", "license")).alias("given"))
    )
    covering = staged(covering, "license-folders")
    folders = found.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = folders.select(
        "folder",
        F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"),
    ).distinct()
    nearest = (
        join_by_size(ancestors, covering, ["above"], "inner")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    files = found.withColumn("folder", F.when(F.col("path").isNotNull(), folder))
    joined = join_by_size(files, staged(nearest, "nearest-licenses"), ["folder"], "left")
    own, inherited = F.col("license").isNotNull(), F.col("nearest").isNotNull()
    return joined.select(
        "file_id",
        "path",
        F.coalesce("license", "nearest.given.license").alias("license"),
        F.when(own, F.col("similarity")).otherwise(F.coalesce("nearest.given.similarity", F.lit(0.0))).alias("similarity"),
        F.when(~own, F.col("nearest.above")).alias("found_in"),
        F.when(own, "notice").when(inherited, "inherited").otherwise("none").alias("basis"),
    )
