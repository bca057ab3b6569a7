"""Publishing while other jobs publish too."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from pathoflow.sources import curated


def values(spark, root, name):
    return {r["v"] for r in curated.read_published(spark, root, name).collect()}


def table(spark, value):
    return spark.range(3).select(F.lit(value).alias("v"))


def test_jobs_that_commit_at_once_all_succeed(spark, tmp_path, monkeypatch):
    root, jobs = str(tmp_path), 4
    together, take = Barrier(jobs), curated._take_name
    first_try = set()

    def take_at_once(spark, written, name):
        job = written.split("run=")[1].split("-")[0]
        if job not in first_try:
            first_try.add(job)
            together.wait(60)
        return take(spark, written, name)

    monkeypatch.setattr(curated, "_take_name", take_at_once)
    with ThreadPoolExecutor(jobs) as pool:
        done = [pool.submit(curated.publish, spark, {f"own_{i}": table(spark, i), "left": table(spark, i),
                                                     "right": table(spark, i)}, root) for i in range(jobs)]
        assert [sorted(tuple(r) for r in d.result().collect()) for d in done] == [
            [("left", 3), (f"own_{i}", 3), ("right", 3)] for i in range(jobs)]
    assert all(values(spark, root, f"own_{i}") == {i} for i in range(jobs))
    # Tables that several jobs wrote come from one of them, never from a mix.
    assert values(spark, root, "left") == values(spark, root, "right") and len(values(spark, root, "left")) == 1


def test_only_one_of_many_takes_a_name(spark, tmp_path):
    jobs, rounds = 8, 100
    together = Barrier(jobs)

    def take(job, turn):
        written = tmp_path / f"{turn}" / f"_job{job}"
        written.mkdir(parents=True)
        (written / "record").write_text(f"{job}")
        together.wait(60)
        return curated._take_name(spark, str(written), str(tmp_path / f"{turn}" / "name"))

    with ThreadPoolExecutor(jobs) as pool:
        for turn in range(rounds):
            taken = list(pool.map(take, range(jobs), [turn] * jobs))
            assert taken.count(True) == 1
            assert (tmp_path / f"{turn}" / "name" / "record").read_text() == f"{taken.index(True)}"


def test_a_result_on_an_outdated_table_is_kept_but_not_published(spark, tmp_path):
    root = str(tmp_path)
    curated.publish(spark, {"a": table(spark, 1)}, root, builds_on={"a": None})
    seen = curated.versions(spark, root)
    curated.publish(spark, {"b": table(spark, 2)}, root, builds_on={"b": None})
    curated.publish(spark, {"a": table(spark, 3)}, root, builds_on={"a": seen["a"]})
    with pytest.raises(curated.PublishConflict) as conflict:
        curated.publish(spark, {"a": table(spark, 4)}, root, builds_on={"a": seen["a"]})
    assert values(spark, root, "a") == {3}
    curated.commit(spark, ["a"], root, conflict.value.run_id)
    assert values(spark, root, "a") == {4} and values(spark, root, "b") == {2}


def test_a_failed_table_leaves_the_published_set(spark, tmp_path):
    root = str(tmp_path)
    curated.publish(spark, {"a": table(spark, 1), "b": table(spark, 1)}, root)
    with pytest.raises(Exception, match="made to fail"):
        curated.publish(spark, {"a": table(spark, 2), "b": table(spark, 2).where(
            F.raise_error(F.lit("made to fail")).isNull())}, root)
    assert values(spark, root, "a") == values(spark, root, "b") == {1}
