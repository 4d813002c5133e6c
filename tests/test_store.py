"""Versioned stored tables: readers see whole versions only, and nothing is overwritten."""

from __future__ import annotations

import os

from tessera.sources.store import (
    current_text_path,
    current_version,
    publish_table,
    publish_tables,
    publish_text,
    read_table,
    scratch_path,
    version_path,
)


def test_newest_committed_version_wins(spark):
    root = scratch_path(spark, "table")
    assert read_table(spark, root) is None
    publish_table(spark, spark.createDataFrame([(1,)], "x INT"), root)
    publish_table(spark, spark.createDataFrame([(2,), (3,)], "x INT"), root)
    assert sorted(r.x for r in read_table(spark, root).collect()) == [2, 3]
    assert current_version(spark, root) == 2


def test_uncommitted_version_is_skipped_and_kept(spark):
    root = scratch_path(spark, "table")
    publish_table(spark, spark.createDataFrame([(1,)], "x INT"), root)
    # A version a stopped run left without its commit marker.
    spark.createDataFrame([(9,)], "x INT").write.parquet(f"{version_path(root, 2)}/data")
    assert [r.x for r in read_table(spark, root).collect()] == [1]
    publish_table(spark, spark.createDataFrame([(5,)], "x INT"), root)
    assert [r.x for r in read_table(spark, root).collect()] == [5]
    assert current_version(spark, root) == 3
    assert os.path.isdir(f"{version_path(root, 2)}/data".removeprefix("file:"))


def test_tables_of_one_version_appear_together(spark):
    root = scratch_path(spark, "pair")
    publish_tables(spark, {"a": spark.createDataFrame([(1,)], "x INT"), "b": spark.createDataFrame([(2,)], "y INT")}, root)
    assert read_table(spark, root, "a").first().x == 1 and read_table(spark, root, "b").first().y == 2


def test_text_output_is_replaced_for_readers(spark):
    root = scratch_path(spark, "text")
    publish_text(spark, spark.createDataFrame([("old",)], "value STRING"), root)
    first = current_text_path(spark, root)
    publish_text(spark, spark.createDataFrame([("new",)], "value STRING"), root)
    assert [r.value for r in spark.read.text(current_text_path(spark, root)).collect()] == ["new"]
    assert [r.value for r in spark.read.text(first).collect()] == ["old"]
