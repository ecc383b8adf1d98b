"""Landing files to text and item lines.

Routing follows the intake: PDF files are read through their text layer first and fall back to
image reading (which rescues images saved under a ``.pdf`` name); image files are read as images;
everything else fails. File bytes are dropped as soon as the text exists.

The built-in readers understand the tagged payloads of the capture system (``PDF`` then pages split
by form feed, ``IMG`` then recognised text) and run as JVM expressions. A real PDF or OCR library
plugs in through ``pdf_reader`` / ``image_reader`` factories and then runs in ``mapInPandas``,
one reader per task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow import backends, config
from itemflow.functions import paths, text
from itemflow.session import ship_package

PdfReader = Callable[[bytes], list]
ImageReader = Callable[[bytes], str]


def scan_invoice_files(files: DataFrame) -> DataFrame:
    """Files a folder source lists: names not starting with '.' or '_', more than zero bytes."""
    return files.where(paths.is_visible(F.col("path"), F.col("length"))).select(
        "path", "modificationTime", "length", "content")


def ingestion_time(batch_time: datetime | None):
    """The batch's clock reading as it stands, whatever the time zones of process and session."""
    if batch_time is None:
        return F.localtimestamp()
    return F.lit(batch_time.isoformat(sep=" ")).cast("timestamp_ntz")


def identify_files(files: DataFrame, batch_time: datetime | None = None) -> DataFrame:
    """Local path, base name and one ingestion time (naive clock) per file of the batch."""
    ingestion = ingestion_time(batch_time)
    file_path = paths.local_path(F.col("path"))
    return files.select("path", file_path.alias("file_path"),
                        paths.base_name(file_path).alias("file_name"),
                        ingestion.alias("ingestion_time"))


def with_extension(files: DataFrame) -> DataFrame:
    return files.withColumn("extension", paths.extension(paths.base_name(F.col("path"))))


def filter_monitored_files(files: DataFrame, extensions=config.MONITORED_EXTENSIONS) -> DataFrame:
    """Files whose last extension, lower-cased, is monitored; adds ``extension``."""
    return with_extension(files).where(F.col("extension").isin(list(extensions)))


def _tagged_pdf_pages(content):
    body = text.tagged_body(text.utf8_text(content), "PDF")
    return F.split(body, "\f", -1)


def _tagged_image_text(content):
    body = text.tagged_body(text.utf8_text(content), "IMG")
    return text.blank_to_null(text.strip_outer(body))


def read_pdf_pages(files: DataFrame, pdf_reader: Callable[[], PdfReader] | None = None) -> DataFrame:
    """Pages of each PDF file as ``pages array<string>`` plus ``pdf_error``.

    A failure on any page leaves ``pages`` null for the whole file: no partial text.
    """
    if pdf_reader is None:
        pages = _tagged_pdf_pages(F.col("content"))
        return files.withColumn("pages", pages).withColumn(
            "pdf_error", F.when(F.col("pages").isNull(), F.lit("unreadable pdf payload")))
    ship_package(files.sparkSession)
    schema = T.StructType(files.schema.fields + [
        T.StructField("pages", T.ArrayType(T.StringType())), T.StructField("pdf_error", T.StringType())])

    def run(batches):
        reader = pdf_reader()
        for pdf in batches:
            pages, errors = [], []
            for blob in pdf["content"]:
                try:
                    pages.append(list(reader(bytes(blob))))
                    errors.append(None)
                except Exception as exc:  # one bad file must not fail the batch
                    pages.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(pages=pages, pdf_error=errors)

    return files.mapInPandas(run, schema)


def read_image_text(files: DataFrame, image_reader: Callable[[], ImageReader] | None = None,
                    out: str = "image_text") -> DataFrame:
    """Stripped text an image reader returns per file; null when blank or unreadable."""
    if image_reader is None:
        return files.withColumn(out, _tagged_image_text(F.col("content")))
    ship_package(files.sparkSession)
    schema = T.StructType(files.schema.fields + [T.StructField(out + "_raw", T.StringType())])

    def run(batches):
        reader = image_reader()
        for pdf in batches:
            values = []
            for blob in pdf["content"]:
                try:
                    values.append(reader(bytes(blob)))
                except Exception:  # an unreadable image gives no text
                    values.append(None)
            yield pdf.assign(**{out + "_raw": values})

    read = files.mapInPandas(run, schema)
    return read.withColumn(out, text.blank_to_null(text.strip_outer(F.col(out + "_raw")))).drop(out + "_raw")


def assemble_pages(pages):
    """Non-empty pages joined by line feed, stripped at both ends; blank gives null."""
    kept = F.filter(pages, lambda p: p.isNotNull() & (p != ""))
    return text.blank_to_null(text.strip_outer(F.array_join(kept, "\n")))


def extract_pdf_pages(monitored: DataFrame, pdf_reader=None) -> DataFrame:
    """One row per page of each readable PDF: path, page_no from 1, page_text exactly."""
    pdfs = monitored.where(F.col("extension").isin(list(config.PDF_EXTENSIONS)))
    read = read_pdf_pages(pdfs.select("path", "content"), pdf_reader)
    return read.where(F.col("pages").isNotNull()).select(
        "path", F.posexplode("pages").alias("page_no", "page_text")).select(
        "path", (F.col("page_no") + 1).cast("int").alias("page_no"), "page_text")


def pdf_read_errors(monitored: DataFrame, pdf_reader=None) -> DataFrame:
    """PDF files that could not be read, with the reader's error."""
    pdfs = monitored.where(F.col("extension").isin(list(config.PDF_EXTENSIONS)))
    read = read_pdf_pages(pdfs.select("path", "content"), pdf_reader)
    return read.where(F.col("pages").isNull()).select("path", "pdf_error")


def assembled_pdf_text(monitored: DataFrame, pdf_reader=None) -> DataFrame:
    """One row per readable PDF: path and its assembled text (null when blank)."""
    pdfs = monitored.where(F.col("extension").isin(list(config.PDF_EXTENSIONS)))
    read = read_pdf_pages(pdfs.select("path", "content"), pdf_reader)
    return read.where(F.col("pages").isNotNull()).select("path", assemble_pages(F.col("pages")).alias("text"))


def ocr_images(monitored: DataFrame, image_reader=None) -> DataFrame:
    """One row per image file: path and text (null when unreadable or blank)."""
    images = monitored.where(F.col("extension").isin(list(config.IMAGE_EXTENSIONS)))
    return read_image_text(images.select("path", "content"), image_reader, out="text").select("path", "text")


def _read_documents(files: DataFrame, pdf_reader: Callable[[], PdfReader],
                    image_reader: Callable[[], ImageReader]) -> DataFrame:
    """Replace ``content`` by ``pages``, ``pdf_error`` and ``raw_image_text``, in one pass over the bytes.

    The PDF reader gets each PDF once, the image reader each image and each PDF without text.
    """
    ship_package(files.sparkSession)
    kept = [f for f in files.schema.fields if f.name != "content"]
    schema = T.StructType(kept + [T.StructField("pages", T.ArrayType(T.StringType())),
                                  T.StructField("pdf_error", T.StringType()),
                                  T.StructField("raw_image_text", T.StringType())])

    def run(batches):
        read_pdf, read_image = pdf_reader(), image_reader()
        for pdf in batches:
            found = []
            for extension, blob in zip(pdf["extension"], pdf["content"], strict=True):
                pages = error = image = None
                if extension in config.PDF_EXTENSIONS:
                    try:
                        pages = list(read_pdf(bytes(blob)))
                    except Exception as exc:  # one bad file must not fail the batch
                        error = f"{type(exc).__name__}: {exc}"
                wanted = extension in config.PDF_EXTENSIONS + config.IMAGE_EXTENSIONS
                if wanted and not any(page and page.strip() for page in pages or ()):
                    try:
                        image = read_image(bytes(blob))
                    except Exception:  # an unreadable image gives no text
                        pass
                found.append((pages, error, image))
            pages, errors, images = zip(*found, strict=True) if found else ((), (), ())
            yield pdf.drop(columns="content").assign(pages=pages, pdf_error=errors, raw_image_text=images)

    return files.mapInPandas(run, schema)


def extract_text(monitored: DataFrame, pdf_reader=None, image_reader=None) -> DataFrame:
    """Route each monitored file to ``text`` (never null) and ``text_method``.

    Keeps every other input column except ``content``, which is dropped once text exists. Where only one
    reader is given, the other is that of tagged payloads.
    """
    is_pdf = F.col("extension").isin(list(config.PDF_EXTENSIONS))
    is_image = F.col("extension").isin(list(config.IMAGE_EXTENSIONS))
    if pdf_reader is None and image_reader is None:
        read = read_pdf_pages(monitored).withColumn("image_text", F.when(
            is_pdf | is_image, _tagged_image_text(F.col("content"))))
    else:
        read = _read_documents(monitored, pdf_reader or backends.TaggedPdfReader,
                               image_reader or backends.TaggedImageReader)
        read = read.withColumn("image_text", text.blank_to_null(text.strip_outer(F.col("raw_image_text"))))
    read = read.withColumn("pdf_text", F.when(is_pdf, assemble_pages(F.col("pages"))))
    method = (F.when(F.col("pdf_text").isNotNull(), F.lit(config.TEXT_PDF))
              .when(F.col("image_text").isNotNull(), F.lit(config.TEXT_OCR))
              .otherwise(F.lit(config.TEXT_FAILED)))
    result = read.withColumn("text_method", method).withColumn(
        "text", F.coalesce("pdf_text", "image_text", F.lit("")))
    result = result.withColumn("text_error", F.when(
        F.col("text_method") == config.TEXT_FAILED,
        F.coalesce(F.when(is_pdf, F.col("pdf_error")), F.lit("no readable text"))))
    return result.drop("content", "pages", "pdf_error", "pdf_text", "image_text", "raw_image_text")


def extract_items(texts: DataFrame) -> DataFrame:
    """One row per 'ITEM: ' line of each non-empty text: path, item_pos from 0, raw_item.

    Works inside each row with higher-order functions, so it needs no shuffle.
    """
    with_text = texts.where(F.col("text") != "")
    return with_text.select("path", F.posexplode(text.item_lines(F.col("text"))).alias("item_pos", "raw_item")).select(
        "path", F.col("item_pos").cast("int"), "raw_item")
