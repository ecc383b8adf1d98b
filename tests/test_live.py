"""The intake with readers and models plugged in, on made-up invoices."""

import os

import pytest
from pyspark.sql import functions as F

from itemflow import backends
from itemflow.operators import documents
from itemflow.operators.embeddings import embed_items
from itemflow.operators.matching import split_known_unknown
from itemflow.plans.intake import process_invoice_batch, run_intake_batch


def counting(counter, factory):
    def build():
        model = factory()

        def ask(request):
            counter.add(1)
            return model(request)
        return ask
    return build


def test_each_file_is_read_once_by_its_reader(spark):
    pdfs, images = (spark.sparkContext.accumulator(0) for _ in range(2))
    files = [(f"file:/in/{i}.pdf", bytearray(b"PDF\nITEM: bolt")) for i in range(5)]
    files += [("file:/in/scan.pdf", bytearray(b"IMG\nITEM: nut")), ("file:/in/broken.pdf", bytearray(b"?"))]
    files += [(f"file:/in/{i}.png", bytearray(b"IMG\nITEM: tape")) for i in range(4)]
    monitored = documents.filter_monitored_files(spark.createDataFrame(files, "path string, content binary"))
    read = documents.extract_text(monitored, counting(pdfs, backends.TaggedPdfReader),
                                  counting(images, backends.TaggedImageReader))
    got = {os.path.basename(r.path): (r.text, r.text_method) for r in read.collect()}
    assert got["0.pdf"] == ("ITEM: bolt", "pdf_text") and got["0.png"] == ("ITEM: tape", "ocr")
    assert got["scan.pdf"] == ("ITEM: nut", "ocr") and got["broken.pdf"] == ("", "failed")
    assert (pdfs.value, images.value) == (7, 6)
    assert [r.path for r in documents.pdf_read_errors(monitored).collect()] == ["file:/in/scan.pdf", "file:/in/broken.pdf"]


def test_strings_are_embedded_in_parallel(spark):
    strings = spark.range(40).select(F.concat(F.lit("item "), "id").alias("raw_item"))
    found = embed_items(strings.unionByName(strings), backends.HashingEmbedder, parallel_requests=5)
    assert found.rdd.getNumPartitions() == 5
    assert found.select("raw_item").distinct().count() == found.count() == 40


def test_known_and_unknown_items(spark):
    vectors = spark.createDataFrame([("bolt", [1.0, 0.0]), ("nut", [0.0, 1.0])], "item_text string, embedding array<float>")
    catalog = spark.createDataFrame([(7, "Bolt", [1.0, 0.0])], "entry_id long, processed_item_name string, embedding array<float>")
    items = spark.createDataFrame([("a", 0, "bolt"), ("a", 1, "nut"), ("b", 0, "bolt")], "path string, item_pos int, raw_item string")
    got = {(r.path, r.item_pos): (r.entry_id, r.processed_item, r.embedding)
           for r in split_known_unknown(items, vectors, catalog).collect()}
    assert got == {("a", 0): (7, "Bolt", None), ("b", 0): (7, "Bolt", None), ("a", 1): (None, None, [0.0, 1.0])}


@pytest.mark.parametrize("content", ["PDF\nno items", "broken"])
def test_a_batch_of_unusable_files_changes_no_table(spark, scratch_dir, content):
    files = spark.sql("select 'file:/in/a.pdf' path, timestamp'2026-05-01' modificationTime").withColumn(
        "length", F.lit(9).cast("long")).withColumn("content", F.lit(content).cast("binary"))
    files.write.parquet(os.path.join(scratch_dir, "landing_files.parquet"))
    spark.createDataFrame([], "item_text string, model string, embedding array<float>, embedded_at timestamp").write.parquet(
        os.path.join(scratch_dir, "item_vectors.parquet"))
    spark.createDataFrame([], "call_id long, file_path string, kind string, request string, reply string, error string").write.parquet(
        os.path.join(scratch_dir, "model_replies.parquet"))
    state = os.path.join(scratch_dir, "state")
    assert process_invoice_batch(spark, scratch_dir, state_dir=state).count() == 0
    assert not os.path.exists(state)
    result, _ = run_intake_batch(spark, scratch_dir, files, 0, state)
    assert result.written == {"catalog": 0, "invoice_items": 0, "metrics": 1}
