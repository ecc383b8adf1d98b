"""What the invoices charge: spending by vendor and standard item, and prices that rose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.functions import text
from itemflow.operators import resolution
from itemflow.plans.common import Tables
from itemflow.plans.intake import recorded_names
from itemflow.plans.pipeline import prepare_batch
from itemflow.session import cut_lineage
from itemflow.sources.store import load_catalog
from itemflow.sources.tables import table_path


def billed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines of usable files with their standard names: path, item_pos, vendor, item, date, quantity and price.

    Of files with identical bytes only the first counts, so that invoices uploaded again are not billed twice.
    A missing or invalid vendor, date, quantity or price is null.
    """
    t = Tables(spark, tables_dir)
    prepared = prepare_batch(t.landing_files, t.item_vectors)
    resolved, _ = resolution.resolve_in_arrival_order(
        prepared.occurrences, prepared.cached, load_catalog(spark, table_path(tables_dir, "catalog_entries")),
        recorded_names(t.model_replies))
    usable = prepared.status.where("status = 'ok'").select("path")
    first = (prepared.scanned.select("path", "modificationTime", F.sha2("content", 256).alias("digest"))
             .join(usable, "path").groupBy("digest").agg(F.min(F.struct("modificationTime", "path")).alias("first")))
    day = text.header_value(F.col("text"), "Date")
    lines = prepared.texts.join(first.select("first.path"), "path").select(
        "path", text.header_value(F.col("text"), "Vendor").alias("vendor"),
        F.when(day.rlike(r"^\d{4}-\d\d-\d\d\z"), day.try_cast("date")).alias("date"),
        F.posexplode(text.billed_items(F.col("text"))).alias("item_pos", "billed"))
    names = resolved.select("path", "item_pos", F.col("processed_item").alias("item"))
    return lines.join(names, ["path", "item_pos"]).select("path", "item_pos", "vendor", "item", "date", "billed.*")


def spend_by_vendor_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and money per vendor, standard item and month; lines without a price add nothing to the sums."""
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    amount = F.col("quantity").cast("decimal(19,0)") * F.col("price")
    return billed_lines(spark, tables_dir).groupBy("vendor", "item", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum(F.when(priced, F.col("quantity"))), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(priced, amount)), F.lit(0)).cast("decimal(38,2)").alias("amount"))


def price_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines billed above the highest price of the last earlier day on which the vendor billed the same item."""
    lines = cut_lineage(billed_lines(spark, tables_dir).dropna(subset=["vendor", "date", "quantity", "price"]))
    days = lines.groupBy("vendor", "item", "date").agg(F.max("price").alias("highest"))
    earlier = Window.partitionBy("vendor", "item").orderBy("date")
    days = days.select("vendor", "item", "date", F.lag("date").over(earlier).alias("previous_date"),
                       F.lag("highest").over(earlier).alias("previous_price"))
    # Stored, so that Spark can split the lines of a frequent item.
    rises = lines.join(cut_lineage(days.dropna()), ["vendor", "item", "date"]).where("price > previous_price")
    money = "decimal(38,2)"
    extra = F.col("quantity").cast("decimal(19,0)") * (F.col("price") - F.col("previous_price"))
    return rises.select(
        "path", F.col("item_pos").cast("int").alias("item_pos"), "vendor", "item", F.col("date").alias("invoice_date"),
        "quantity", F.col("price").cast(money).alias("unit_price"), "previous_date",
        F.col("previous_price").cast(money).alias("previous_price"), extra.cast(money).alias("extra_cost"))
