"""File naming, routing and text rules on small hand-built rows (all content made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from itemflow import schemas
from itemflow.functions import paths, text
from itemflow.operators import documents

T0 = dt.datetime(2026, 1, 1)


def files_frame(spark, rows):
    return spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in rows], schemas.LANDING_FILES)


def test_local_path_and_base_name(spark):
    df = spark.createDataFrame([("file:/a/x.pdf",), ("file:///a/x.pdf",), ("/a/x.pdf",), ("s3://b/c d%+#.png",)],
                               "path string")
    out = documents.identify_files(df, dt.datetime(2026, 2, 1)).orderBy("path").collect()
    got = {r.path: (r.file_path, r.file_name) for r in out}
    assert got["file:/a/x.pdf"] == ("/a/x.pdf", "x.pdf")
    assert got["file:///a/x.pdf"] == ("/a/x.pdf", "x.pdf")
    assert got["/a/x.pdf"] == ("/a/x.pdf", "x.pdf")
    assert got["s3://b/c d%+#.png"] == ("s3://b/c d%+#.png", "c d%+#.png")
    assert {r.ingestion_time for r in out} == {dt.datetime(2026, 2, 1)}


def test_extension_rule(spark):
    kept = ["a.PDF", "a.tar.pdf", ".a.pdf", "x.Png", "a..pdf"]
    dropped = [".pdf", "..pdf", "a.", "a.pdf.tmp", "a.txt", "noext", "d.x/a"]
    df = spark.createDataFrame([(n,) for n in kept + dropped], "name string")
    ext = paths.extension(paths.base_name(F.col("name")))
    got = {r.name: r.e for r in df.select("name", ext.alias("e")).collect()}
    for n in kept:
        assert got[n] == "pdf" or got[n] == "png", n
    for n in dropped:
        assert got[n] not in ("pdf", "jpg", "jpeg", "png"), n


def test_stem(spark):
    df = spark.createDataFrame([("INV1.pdf",), ("INV1 (1).PDF",), ("noext",), (".hidden.pdf",), ("a.",)], "n string")
    got = {r.n: r.s for r in df.select("n", paths.stem(F.col("n")).alias("s")).collect()}
    assert got == {"INV1.pdf": "INV1", "INV1 (1).PDF": "INV1 (1)", "noext": "noext", ".hidden.pdf": ".hidden",
                   "a.": "a"}


def test_visibility(spark):
    rows = [("file:/l/a.pdf", b"PDF\nx"), ("file:/l/.a.pdf", b"PDF\nx"), ("file:/l/_a.pdf", b"PDF\nx"),
            ("file:/l/e.pdf", b"")]
    out = documents.scan_invoice_files(files_frame(spark, rows)).collect()
    assert [r.path for r in out] == ["file:/l/a.pdf"]


def test_assemble_pages_example(spark):
    df = spark.createDataFrame([(["a ", "", None, " ", "b\n"],), ([" ", "\t\n"],)], "pages array<string>")
    got = [r.t for r in df.select(documents.assemble_pages(F.col("pages")).alias("t")).collect()]
    assert got == ["a \n \nb", None]


def test_strip_matches_python(spark):
    samples = [" \x1c a b \xa0\n", " x　", "\x1fy\x1e", "inner  space", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(text.strip_outer(F.col("s")).alias("t")).collect()]
    assert got == [s.strip() for s in samples]


def test_routing_and_fallback(spark):
    rows = [
        ("file:/l/a.pdf", b"PDF\nINVOICE 1\fITEM: bolt\nITEM:  nut \f"),   # text layer
        ("file:/l/b.pdf", b"IMG\nINVOICE 2\nITEM: tape"),                   # misnamed image rescued
        ("file:/l/c.jpg", b"IMG\n  \n"),                                     # blank image
        ("file:/l/d.png", b"\xff\xfe garbage"),                             # not UTF-8
        ("file:/l/e.pdf", b"PDF\n \f\t"),                                    # whitespace-only pages
        ("file:/l/f.jpeg", b"PDF\nITEM: x"),                                 # wrong tag for an image
    ]
    monitored = documents.filter_monitored_files(documents.scan_invoice_files(files_frame(spark, rows)))
    got = {r.path: (r.text, r.text_method) for r in documents.extract_text(monitored).collect()}
    assert got["file:/l/a.pdf"] == ("INVOICE 1\nITEM: bolt\nITEM:  nut", "pdf_text")
    assert got["file:/l/b.pdf"] == ("INVOICE 2\nITEM: tape", "ocr")
    assert got["file:/l/c.jpg"] == ("", "failed")
    assert got["file:/l/d.png"] == ("", "failed")
    assert got["file:/l/e.pdf"] == ("", "failed")
    assert got["file:/l/f.jpeg"] == ("", "failed")
    pages = documents.extract_pdf_pages(monitored).collect()
    assert sorted((r.path, r.page_no) for r in pages) == [
        ("file:/l/a.pdf", 1), ("file:/l/a.pdf", 2), ("file:/l/a.pdf", 3), ("file:/l/e.pdf", 1), ("file:/l/e.pdf", 2)]


def test_item_lines_keep_text_exactly(spark):
    df = spark.createDataFrame([("p", "INVOICE 1\nITEM:  a \t\nITEM:b\nitem: c\nITEM: café\nITEM: a \t\n  qty 1")],
                               "path string, text string")
    got = [(r.item_pos, r.raw_item) for r in documents.extract_items(df).orderBy("item_pos").collect()]
    assert got == [(0, " a \t"), (1, "café"), (2, "a \t")]


def test_pluggable_readers_agree_with_builtin(spark):
    from itemflow.backends import TaggedImageReader, TaggedPdfReader

    rows = [("file:/l/a.pdf", b"PDF\nA\fITEM: x"), ("file:/l/b.pdf", b"IMG\n y "), ("file:/l/c.png", b"IMG\nz"),
            ("file:/l/d.png", b"BAD")]
    monitored = documents.filter_monitored_files(files_frame(spark, rows))
    builtin = {r.path: (r.text, r.text_method) for r in documents.extract_text(monitored).collect()}
    plugged = {r.path: (r.text, r.text_method) for r in
               documents.extract_text(monitored, TaggedPdfReader, TaggedImageReader).collect()}
    assert builtin == plugged


def test_wide_gaps_inside_a_text_do_not_slow_stripping(spark):
    wide = "a" + " " * 400_000 + "b"
    texts = [f" \x1f{wide}\n\x1c ", " \n" * 200_000, "", None, "\U0001F600 "]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    stripped = dict(rows.select("n", text.strip_outer(F.col("t"))).collect())
    assert stripped == {n: t and t.strip() for n, t in enumerate(texts)}
