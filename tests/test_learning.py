"""Names learned from history, and the accuracy of catalog matches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from itemflow.operators.history import learn_clues, name_by_clues
from itemflow.operators.neighbours import nearest_entry
from itemflow.plans import learning


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accuracy_equals_reference_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(learning.catalog_match_accuracy(spark, d), duck(d, learning.CATALOG_MATCH_ACCURACY_SQL))


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_nearest_entry_of_another_group(spark, limit):
    rows = spark.createDataFrame([(1, "a", [0.0, 0.0]), (2, "a", [0.0, 1.0]), (3, "b", [0.0, 3.0])],
                                 "entry_id long, name string, embedding array<float>")
    def nearest(rows):
        found = nearest_entry(rows.withColumnRenamed("entry_id", "id"), rows, ["id"], broadcast_limit_bytes=limit,
                              candidate_block_rows=2, other_than="name")
        return sorted(tuple(r) for r in found.collect())
    assert nearest(rows) == [(1, 3, 9.0), (2, 3, 4.0), (3, 2, 4.0)]
    assert nearest(rows.where("name = 'a'")) == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_names_of_held_out_strings(spark, folder):
    d, cutoff = data_dir(folder), dt.datetime(2026, 7, 1)
    items = spark.read.parquet(f"{d}/invoice_items.parquet").toPandas()
    past = set(items[items.INGESTION_TIME < cutoff].RAW_ITEM_DESCRIPTION)
    first = items.sort_values("ID").drop_duplicates("RAW_ITEM_DESCRIPTION").set_index("RAW_ITEM_DESCRIPTION")
    got = {r.raw_item: r.predicted_name for r in learning.name_from_history(spark, d).collect()}
    assert got.keys() == set(items.RAW_ITEM_DESCRIPTION) - past
    true = {raw: first.PROCESSED_ITEM_DESCRIPTION[raw] for raw in got}
    counted = [raw for raw, name in true.items() if name not in ("", raw)]
    named = [raw for raw in counted if got[raw] is not None]
    assert len(named) >= 0.5 * len(counted)
    assert sum(got[raw].lower() == true[raw].lower() for raw in named) >= 0.9 * len(named)


def test_clues_of_made_up_rows(spark):
    past = [("steel bolt m8", "Bolt M8"), ("steel bolt m8", "BOLT M8"), ("bolt m8 zinc", "Bolt M8"), ("bolt m5 steel", "Bolt M5"),
            ("bolt m5 zinc", "Bolt M5"), ("tape", "tape"), ("glue", ""), ("", "Nothing")]
    clues = learn_clues(spark.createDataFrame(past, "raw_item string, processed_item string"))
    new = spark.createDataFrame([("zinc  BOLT m8",), ("bolt m5",), ("bolt",), ("tape",), ("glue",), ("bolt m5",)], "raw_item string")
    got = {r.raw_item: r.predicted_name for r in name_by_clues(new, clues).collect()}
    assert got == {"zinc  BOLT m8": "Bolt M8", "bolt m5": "Bolt M5", "bolt": None, "tape": None, "glue": None}
    assert name_by_clues(new, clues.limit(0)).where(F.col("predicted_name").isNotNull()).isEmpty()
