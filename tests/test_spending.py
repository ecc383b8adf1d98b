"""Spending and price reports against plain Python over the decoded invoices."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

import serial_model
from conftest import data_dir
from itemflow.functions import text
from itemflow.plans import spending


def plain_lines(d):
    """(path, item_pos, vendor, item, date, quantity, price) of every line that counts."""
    ref, _, _ = serial_model.run(d)
    files = serial_model.load(d, "landing_files").set_index("path")
    first = {}
    for path in ref.path.unique():
        key = bytes(files.content[path])
        first[key] = min(first.get(key, (files.modificationTime[path], path)), (files.modificationTime[path], path))
    kept, found = {p for _, p in first.values()}, []
    for path, rows in ref.groupby("path"):
        if path not in kept:
            continue
        lines = serial_model.extract_text(path, files.content[path])[0].split("\n")
        vendor = next((x[8:] for x in lines if x.startswith("Vendor: ")), None)
        day = next((x[6:] for x in lines if x.startswith("Date: ")), "")
        try:
            day = dt.datetime.strptime(day, "%Y-%m-%d").date() if len(day) == 10 else None
        except ValueError:
            day = None
        after = [n for x, n in zip(lines, [*lines[1:], ""], strict=True) if x.startswith("ITEM: ")]
        for pos, name in zip(rows.item_pos, rows.processed, strict=True):
            m = re.fullmatch(r" +qty (\d+) x (\d+\.\d\d) EUR", after[pos])
            found.append((path, pos, vendor, name, day, int(m[1]) if m else None, Decimal(m[2]) if m else None))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spending_and_price_rises(spark, folder):
    d = data_dir(folder)
    lines = plain_lines(d)
    sums = defaultdict(lambda: [0, 0, Decimal(0)])
    prices = defaultdict(dict)
    for _, _, vendor, item, day, quantity, price in lines:
        total = sums[vendor, item, day and day.replace(day=1)]
        total[0] += 1
        if price is not None:
            total[1] += quantity
            total[2] += quantity * price
            if vendor is not None and day:
                prices[vendor, item][day] = max(price, prices[vendor, item].get(day, price))
    got = spending.spend_by_vendor_item(spark, d)
    assert dict(got.dtypes)["amount"] == "decimal(38,2)"
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == dict(sums)

    rises = []
    for path, pos, vendor, item, day, quantity, price in lines:
        before = max((x for x in prices.get((vendor, item), ()) if day and x < day), default=None)
        if price is not None and before and price > prices[vendor, item][before]:
            old = prices[vendor, item][before]
            rises.append((path, pos, vendor, item, day, quantity, price, before, old, quantity * (price - old)))
    assert rises
    assert sorted(map(tuple, spending.price_rises(spark, d).collect())) == sorted(rises)


def test_lines_that_are_no_prices(spark):
    # Made-up invoice lines: a missing price, one decimal, a huge quantity, an item without a following line.
    body = "ITEM: a\n  qty 2 x 3.50 EUR\nITEM: b\nITEM: c\n  qty 2 x 3.5 EUR\nITEM: d\n qty 99999999999999999999 x 1.00 EUR\nITEM: e"
    row = spark.createDataFrame([(body,)], "text string").select(
        text.billed_items("text").alias("billed"), text.header_value("text", "Vendor").alias("vendor")).first()
    assert [tuple(b) for b in row.billed] == [(2, Decimal("3.50")), (None, None), (None, None), (None, Decimal("1.00")), (None, None)]
    assert row.vendor is None


def test_what_a_very_long_invoice_bills(spark):
    """Time grows with the lines of an invoice, not with their square."""
    lines = "INVOICE 1\n" + "".join(f"ITEM: bolt {n}\n  qty {n} x 0.10 EUR\n" for n in range(30_000)) + "ITEM: last"
    texts = spark.createDataFrame([(0, lines), (1, None), (2, ""), (3, "ITEM: a\nITEM: b\n  qty 2 x 1.50 EUR")], "n int, text string")
    billed = dict(texts.select("n", text.billed_items("text")).collect())
    assert [tuple(b) for b in billed[0]] == [(n, Decimal("0.10")) for n in range(30_000)] + [(None, None)]
    assert (billed[1], billed[2]) == (None, []) and [tuple(b) for b in billed[3]] == [(None, None), (2, Decimal("1.50"))]
