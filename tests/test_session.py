"""Tables that cut lineage, and their removal."""

import os

import pytest

from itemflow.session import checkpoint_dir, cut_lineage, scratch_tables


def tables(spark) -> set[str]:
    folder = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "itemflow-tables")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_scratch_tables_go_and_results_stay(spark):
    before = tables(spark)
    with scratch_tables(spark) as keep:
        numbers = cut_lineage(spark.range(10))
        with scratch_tables(spark) as keep_inner:
            doubled = keep_inner(cut_lineage(numbers.selectExpr("id * 2 as id")))
        assert len(tables(spark) - before) == 2
        result = keep(doubled.where("id > 10"))
    assert sorted(r["id"] for r in result.collect()) == [12, 14, 16, 18]
    assert len(tables(spark) - before) == 1
    cut_lineage(numbers.sparkSession.range(1))
    assert len(tables(spark) - before) == 2


def test_scratch_tables_go_after_an_error(spark):
    before = tables(spark)
    with pytest.raises(ValueError, match="made up"), scratch_tables(spark):
        cut_lineage(spark.range(1))
        raise ValueError("made up")
    assert tables(spark) == before


def test_a_shuffled_frame_can_be_used_again_after_its_table_was_written(spark):
    counts = spark.range(100).selectExpr("id % 7 as k").groupBy("k").count()
    first = {tuple(r) for r in counts.collect()}
    assert {tuple(r) for r in cut_lineage(counts).collect()} == first
    assert {tuple(r) for r in counts.collect()} == first
