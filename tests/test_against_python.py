"""Document, reply and cache jobs against straightforward Python versions of their rules."""

import collections

import numpy as np
import pytest

import serial_model as sm
from conftest import data_dir
from itemflow.plans import files, vectors

SFS = ["sf0.001", "odd"]


def scanned(d):
    lf = sm.load(d, "landing_files")
    keep = [r for r in lf.itertuples(index=False)
            if not sm.base_name(r.path).startswith((".", "_")) and r.length > 0]
    return keep


@pytest.mark.parametrize("sf", SFS)
def test_extract_text_and_items(spark, sf):
    d = data_dir(sf)
    want_text, want_items = {}, {}
    for r in scanned(d):
        if sm.extension(sm.base_name(r.path)) in sm.MONITORED:
            t, m = sm.extract_text(r.path, r.content)
            want_text[r.path] = (t, m)
            if t:
                for i, it in enumerate(sm.items_of(t)):
                    want_items[(r.path, i)] = it
    got_text = {r.path: (r.text, r.text_method) for r in files.extract_text(spark, d).collect()}
    assert got_text == want_text
    got_items = {(r.path, r.item_pos): r.raw_item for r in files.extract_items(spark, d).collect()}
    assert got_items == want_items


@pytest.mark.parametrize("sf", SFS)
def test_pdf_pages_and_images(spark, sf):
    d = data_dir(sf)
    want_pages, want_assembled, want_ocr = {}, {}, {}
    for r in scanned(d):
        ext = sm.extension(sm.base_name(r.path))
        if ext == "pdf":
            t = sm.decode(r.content)
            if t is not None and t.startswith("PDF\n"):
                for i, p in enumerate(t[4:].split("\f"), start=1):
                    want_pages[(r.path, i)] = p
                want_assembled[r.path] = sm.pdf_text(r.content)[0]
        elif ext in ("jpg", "jpeg", "png"):
            want_ocr[r.path] = sm.image_text(r.content)
    assert {(r.path, r.page_no): r.page_text for r in files.extract_pdf_pages(spark, d).collect()} == want_pages
    assert {r.path: r.text for r in files.assemble_pages(spark, d).collect()} == want_assembled
    assert {r.path: r.text for r in files.ocr_images(spark, d).collect()} == want_ocr


@pytest.mark.parametrize("sf", SFS)
def test_embedding_cache_audit(spark, sf):
    d = data_dir(sf)
    iv = sm.load(d, "item_vectors")
    got = {r.model: r.asDict() for r in vectors.embedding_cache_audit(spark, d).collect()}
    for model, g in iv.groupby("model"):
        lengths = collections.Counter(len(e) for e in g.embedding if e is not None)
        dim = max(lengths.items(), key=lambda kv: (kv[1], kv[0]))[0]
        rows = [(t, None if e is None else tuple(np.asarray(e, dtype=np.float32).tolist()), at)
                for t, e, at in zip(g.item_text, g.embedding, g.embedded_at)]
        per_text = collections.defaultdict(set)
        for t, e, _ in rows:
            if e is not None:
                per_text[t].add(e)
        not_unit = sum(1 for e in g.embedding if e is not None
                       and not abs(np.sqrt(np.sum(np.asarray(e, dtype=np.float64) ** 2)) - 1) <= 0.001)
        want = dict(model=model, n_rows=len(g), n_texts=g.item_text.nunique(), n_null=int(g.embedding.isna().sum()),
                    dimension=dim, n_bad_dimension=sum(n for k, n in lengths.items() if k != dim),
                    n_not_unit=not_unit, n_repeats=len(rows) - len(set(rows)),
                    n_conflicts=sum(1 for v in per_text.values() if len(v) >= 2))
        assert got[model] == want, model


@pytest.mark.parametrize("sf", SFS)
def test_missing_and_vendor_items(spark, sf):
    d = data_dir(sf)
    vec = sm.cached_vectors(sm.load(d, "item_vectors"))
    occ = []
    for r in scanned(d):
        if sm.extension(sm.base_name(r.path)) in sm.MONITORED:
            t, _ = sm.extract_text(r.path, r.content)
            occ += [(r.path, it) for it in (sm.items_of(t) if t else [])]
    missing = collections.defaultdict(lambda: [set(), 0])
    for p, it in occ:
        if it not in vec:
            missing[it][0].add(p)
            missing[it][1] += 1
    got = {r.raw_item: (r.n_files, r.n_occurrences) for r in files.missing_embeddings(spark, d).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in missing.items()}
    counts = collections.Counter((p.rsplit("/", 2)[-2], it) for p, it in occ)
    per_folder = collections.defaultdict(list)
    for (f, it), n in counts.items():
        per_folder[f].append((-n, it))
    want = {}
    for f, lst in per_folder.items():
        for rank, (neg, it) in enumerate(sorted(lst)[:5], start=1):
            want[(f, rank)] = (it, -neg)
    got = {(r.folder, r.rank): (r.raw_item, r.n_occurrences) for r in files.vendor_top_items(spark, d).collect()}
    assert got == want
