"""Quality rules on documents: repetition within a text and boilerplate lines across a host.

A line that stands in many different documents of one host is a menu, a notice
or a signature rather than content. Such lines are removed, and a document of
which too little is left is rejected. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.llm.storage import join_by_size, staged

MIN_WORDS = 10
"""Fewest words of a document, before and after boilerplate is removed."""

MAX_REPEATED = 0.2
"""Largest share of words in windows that a document repeats."""

WINDOW_WORDS = 5
LINE_MIN_DOCS = 10
LINE_MAX_SHARE = 0.02
"""A line is boilerplate in more than this share, and this number, of a host's documents."""

MIN_LEFT = 0.2
"""Smallest share of words that must be left without boilerplate."""

_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def _line_hash(line: Column) -> Column:
    """Hash of a line without case, digits and surrounding white space."""
    return F.xxhash64(F.btrim(F.lower(F.regexp_replace(line, r"[0-9]+", "0"))))


def _repeat_words(words: Column, spots: Column) -> Column:
    """Words covered by windows whose (hash, start) stands beside an equal hash in sorted ``spots``."""
    size = F.size(spots)
    repeated = F.filter(
        spots,
        lambda s, i: ((i > 0) & (F.get(spots, i - 1)["hash"] == s["hash"]))
        | ((i < size - 1) & (F.get(spots, i + 1)["hash"] == s["hash"])),
    )
    starts = F.array_sort(F.transform(repeated, lambda s: s["start"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda sofar, start: F.struct(
            start.alias("last"), (sofar["words"] + F.least(F.lit(WINDOW_WORDS), start - sofar["last"])).alias("words")
        ),
        lambda sofar: sofar["words"],
    )
    return F.when(spots.isNull(), 0).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repeats of every whole text, and its lines as hashes.

    Lines are compared without case, digits and surrounding white space.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string").alias("host"),
        text.alias("text"),
        F.btrim(text, F.lit(" \t\n\x0b\x0c\r")).alias("trimmed"),
    ).select(
        "doc_id",
        "host",
        "text",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", _SPACES)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    windows = F.when(
        F.size("words") > WINDOW_WORDS,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))),
    )
    hashed = split.select("*", windows.alias("windows"))
    spots = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
    )
    return hashed.select("*", spots.alias("spots")).select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words"), F.col("spots")).cast("long").alias("n_repeat_words"),
        F.transform(
            "lines",
            lambda line: F.struct(
                _line_hash(line).alias("hash"),
                F.regexp_count(line, F.lit(_WORD)).alias("words"),
            ),
        ).alias("lines"),
    )


def boilerplate_lines(measured: DataFrame) -> DataFrame:
    """``host`` and ``hash`` of the lines that too many different documents of a host share.

    Copies of one text count as one document, so a text that was delivered
    many times does not turn into boilerplate.
    """
    lines = measured.select("host", "text_hash", F.explode("lines.hash").alias("hash"))
    sharing = lines.groupBy("host", "hash").agg(F.countDistinct("text_hash").alias("docs")).where(F.col("docs") > LINE_MIN_DOCS)
    sizes = measured.groupBy("host").agg(F.countDistinct("text_hash").alias("host_docs"))
    common = sharing.join(sizes, sharing["host"].eqNullSafe(sizes["host"])).where(F.col("docs") > LINE_MAX_SHARE * F.col("host_docs"))
    return common.select(F.coalesce(sharing["host"], F.lit("")).alias("host"), "hash")


def _judged(docs: DataFrame) -> DataFrame:
    """Measures, verdict and the hashes of the boilerplate lines of every document."""
    measured = staged(measure(docs).withColumn("row", F.monotonically_increasing_id()), "measured-documents")
    common = staged(boilerplate_lines(measured), "boilerplate-lines")
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), F.explode("lines").alias("line")).select(
        "row", "host", "line.hash", "line.words"
    )
    removed = (
        join_by_size(lines, common, ["host", "hash"], "inner")
        .groupBy("row")
        .agg(F.sum("words").alias("n_boilerplate_words"), F.collect_set("hash").alias("boilerplate"))
    )
    left = F.col("n_words") - F.col("n_boilerplate_words")
    judged = measured.drop("lines").join(removed, "row", "left").fillna(0, ["n_boilerplate_words"])
    judged = judged.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words")),
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= MIN_LEFT * F.col("n_words"))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host; null and
    empty count as one host); other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words or too
    many repeated ones), ``n_boilerplate_words`` and ``kept``. Null and empty
    texts have no words and fail.
    """
    return _judged(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_words",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, their ``text`` without boilerplate lines.

    All other lines and columns stay as they are. Rows without a ``doc_id``
    go; rows that share one are judged each by its own text.
    """
    host = F.coalesce(F.col("host"), F.lit(""))
    keys = ["doc_id", "host", "text_hash"]
    good = _judged(docs).where("kept").select("doc_id", host.alias("host"), "text_hash", "boilerplate").dropDuplicates(keys)
    text = F.col("text").cast("string")
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
    )
    lines = F.split("document.text", "\n")
    content = F.filter(lines, lambda line: ~F.array_contains("boilerplate", _line_hash(line)))
    cleaned = F.when(F.col("boilerplate").isNull(), F.col("document.text")).otherwise(F.array_join(content, "\n"))
    return rows.join(good, keys).select(
        *(cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns)
    )
