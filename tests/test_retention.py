from __future__ import annotations

import os

import pytest

from clinstar.functions.workspace import new_path, shared_root
from clinstar.plans import retention
from clinstar.plans.warehouse import PublishBlocked, full_refresh
from tests.test_loads_and_reports import src  # small made-up sources


def folders(path: str) -> set[str]:
    return {f for f in os.listdir(path) if not f.startswith((".", "_"))}


def test_only_needed_builds_stay(spark, src):
    root = new_path(spark, "warehouse")
    with pytest.raises(FileNotFoundError):
        retention.BuildReader(spark, root)
    kept_for_others = new_path(spark, "not-of-a-build")
    src["patients"].write.parquet(kept_for_others)
    staged_before = folders(shared_root(spark))

    def refresh(encounters: int) -> str:
        part = {**src, "encounters": src["encounters"].where(f"encounter_id <= {encounters}")}
        return full_refresh(spark, part, root)[0]

    def states() -> list[tuple]:
        return [tuple(r) for r in retention.build_states(spark, root).collect()]

    first = refresh(1)
    # The warehouse has a folder beside those staged for the build.
    staged_for_one = len(folders(shared_root(spark))) - len(staged_before) - 1
    reader = retention.BuildReader(spark, root)
    found = reader.tables["fact_encounter"].collect()
    builds = [first, refresh(2), refresh(3)]
    # A refresh that is blocked leaves a build that was never published.
    unknown = src["providers"].selectExpr("provider_id", "cast(null as string) first_name", "last_name", "specialty_id", "department_id")
    with pytest.raises(PublishBlocked):
        full_refresh(spark, {**src, "providers": unknown}, root)
    assert len(folders(root)) == 4
    retention.remove_unneeded_builds(spark, root)
    assert states() == [(1, "in use", 1), (2, "previous", 2), (3, "current", 3)]
    assert folders(root) == {os.path.basename(b) for b in builds}

    builds.append(refresh(4))
    for _ in range(2):
        retention.remove_unneeded_builds(spark, root)
        assert states() == [(1, "in use", 1), (2, "removed", None), (3, "previous", 3), (4, "current", 4)]
    assert reader.tables["fact_encounter"].collect() == found
    reader.close()
    retention.remove_unneeded_builds(spark, root)
    assert states()[0] == (1, "removed", None)
    assert folders(root) == {os.path.basename(b) for b in builds[2:]}
    refresh(4), refresh(4)
    retention.remove_unneeded_builds(spark, root)
    left = folders(shared_root(spark))
    assert left >= staged_before and len(left) == len(staged_before) + 1 + 2 * staged_for_one
    assert spark.read.parquet(kept_for_others).count() == 2
