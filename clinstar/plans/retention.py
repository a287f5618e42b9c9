"""Removal of warehouse builds that nobody needs any more.

The current build, the one before it and builds that a reader has open are
kept. Readers note in a shared log which build they open, so a build is safe
from a refresh in any session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import append_log, finished_builds, read_log, remove_build
from clinstar.plans.warehouse import published_build, published_builds, read_star

_READER_COLUMNS = "reader string, build string, opened boolean"


class BuildReader:
    """Keeps the current build of a warehouse open, whatever is published later, until closed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.name = spark, root, uuid.uuid4().hex
        self.build = published_build(spark, root)
        while self.build:
            self._note(True)
            # A build that is still current after the note cannot have been up for removal before it.
            latest = published_build(spark, root)
            if latest == self.build:
                break
            self._note(False)
            self.build = latest
        if self.build is None:
            raise FileNotFoundError(f"no build has been published under {root}")
        self.tables = read_star(spark, self.build)

    def _note(self, opened: bool) -> None:
        append_log(self.spark, f"{self.root}/_readers", _READER_COLUMNS, self.name, self.build, opened)

    def close(self) -> None:
        self._note(False)

    def __enter__(self) -> BuildReader:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()


def _open_builds(spark: SparkSession, root: str) -> set[str]:
    notes = {(r.reader, r.build, r.opened) for r in read_log(spark, f"{root}/_readers", _READER_COLUMNS)}
    return {build for reader, build, opened in notes if opened and (reader, build, False) not in notes}


def remove_unneeded_builds(spark: SparkSession, root: str) -> None:
    """Delete builds under ``root`` that are neither current, nor the one before, nor open in a reader.

    With a build go the intermediate tables and sorted copies that were stored
    for it, and refreshes that stopped before they published anything. Only
    what this run has made is deleted: an application that refreshes the
    warehouse again and again cleans up after itself, but not after others.
    """
    published = published_builds(spark, root)
    needed = {*published[-2:], *_open_builds(spark, root)}
    for build in finished_builds(root):
        if build not in needed:
            append_log(spark, f"{root}/_removed", "build string", build)
            remove_build(spark, build)


def build_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per published build: its number, state and the rows its fact still gives.

    States are ``current``, ``previous``, ``in use`` (kept only for a reader),
    ``removed``, and ``unneeded`` for a build that the next removal would take.
    """
    published, opened = published_builds(spark, root), _open_builds(spark, root)
    removed = {r.build for r in read_log(spark, f"{root}/_removed", "build string")}
    states = {b: "removed" if b in removed else "in use" if b in opened else "unneeded" for b in published}
    states |= dict(zip(reversed(published), ("current", "previous")))
    rows = [
        (number, states[b], None if b in removed else spark.read.parquet(f"{b}/fact_encounter").count())
        for number, b in enumerate(published, 1)
    ]
    return spark.createDataFrame(rows, "build int, state string, fact_rows long").orderBy(F.col("build"))
