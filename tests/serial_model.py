"""A plain-Python, file-by-file model of the intake, used as the brute-force yardstick in tests.

It reads the stored tables with pandas and follows the serial rule literally: files in order,
each matched against the catalog as it stood before the file, misses appended after the file.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd

MONITORED = {"pdf", "jpg", "jpeg", "png"}
WS = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200b)}


def strip_ws(s: str) -> str:
    a, b = 0, len(s)
    while a < b and s[a] in WS:
        a += 1
    while b > a and s[b - 1] in WS:
        b -= 1
    return s[a:b]


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def extension(name: str):
    stripped = name.lstrip(".")
    if "." not in stripped:
        return None
    return stripped.rsplit(".", 1)[1].lower()


def decode(blob: bytes):
    try:
        return bytes(blob).decode("utf-8")
    except UnicodeDecodeError:
        return None


def pdf_text(blob):
    t = decode(blob)
    if t is None or not t.startswith("PDF\n"):
        return None, False
    pages = t[4:].split("\f")
    kept = [p for p in pages if p]
    joined = strip_ws("\n".join(kept))
    return (joined or None), True


def image_text(blob):
    t = decode(blob)
    if t is None or not t.startswith("IMG\n"):
        return None
    s = strip_ws(t[4:])
    return s or None


def extract_text(path, blob):
    ext = extension(base_name(path))
    if ext == "pdf":
        txt, _ = pdf_text(blob)
        if txt is not None:
            return txt, "pdf_text"
        img = image_text(blob)
        if img is not None:
            return img, "ocr"
        return "", "failed"
    img = image_text(blob)
    if img is not None:
        return img, "ocr"
    return "", "failed"


def items_of(text):
    return [line[6:] for line in text.split("\n") if line.startswith("ITEM: ")]


def load(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def cached_vectors(iv: pd.DataFrame) -> dict:
    out = {}
    groups = {}
    for row in iv.itertuples(index=False):
        e = row.embedding
        if row.model != "embed-v2" or e is None or len(e) != 64:
            continue
        arr = np.asarray(e, dtype=np.float32)
        if not np.all(np.isfinite(arr)):
            continue
        groups.setdefault(row.item_text, []).append((row.embedded_at, arr))
    for text, rows in groups.items():
        t = max(r[0] for r in rows)
        latest = [r[1] for r in rows if r[0] == t]
        if all(np.array_equal(latest[0], x) for x in latest[1:]):
            out[text] = latest[0]
    return out


def parse_mappings(reply):
    if reply is None:
        return []
    try:
        v = json.loads(reply)
    except Exception:
        return []
    if not isinstance(v, dict) or not isinstance(v.get("mappings"), list):
        return []
    pairs = []
    for e in v["mappings"]:
        if not isinstance(e, dict) or not isinstance(e.get("raw_item"), str) or not isinstance(e.get("processed_item"), str):
            return []
        pairs.append((e["raw_item"], e["processed_item"]))
    return pairs


def parse_items(reply):
    if reply is None:
        return []
    try:
        v = json.loads(reply)
    except Exception:
        return []
    if not isinstance(v, dict) or not isinstance(v.get("items"), list):
        return []
    if not all(isinstance(x, str) for x in v["items"]):
        return []
    return list(v["items"])


def final_mappings(mr: pd.DataFrame) -> dict:
    ok = mr[(mr.kind == "mappings") & mr.error.isna() & mr.reply.notna()]
    out = {}
    for row in ok.sort_values("call_id").itertuples(index=False):
        out[row.file_path] = row
    return out


def distance(a, b):
    d = a.astype(np.float64) - b.astype(np.float64)
    return round(float(np.sum(d * d)), 6)


def run(d: str, threshold=0.9, files=None, catalog=None, start_id=None, vectors=None):
    """Backfill by the serial rule. Returns (rows, statuses, final catalog list)."""
    lf = load(d, "landing_files") if files is None else files
    vec = cached_vectors(load(d, "item_vectors") if vectors is None else vectors)
    cat = load(d, "catalog_entries") if catalog is None else catalog
    items_tbl = load(d, "invoice_items")
    names = {p: dict(parse_mappings(r.reply)) for p, r in final_mappings(load(d, "model_replies")).items()}
    entries = [(int(r.entry_id), r.processed_item_name, np.asarray(r.embedding, dtype=np.float32))
               for r in cat.sort_values("entry_id").itertuples(index=False)]
    status = {}
    ok = []
    for r in lf.itertuples(index=False):
        name = base_name(r.path)
        if name.startswith(".") or name.startswith("_") or r.length <= 0:
            continue
        ext = extension(name)
        if ext not in MONITORED:
            status[r.path] = "not_monitored"
            continue
        text, method = extract_text(r.path, r.content)
        if text == "":
            status[r.path] = "no_text"
            continue
        its = items_of(text)
        if not its:
            status[r.path] = "no_items"
            continue
        if any(i not in vec for i in its):
            status[r.path] = "no_embeddings"
            continue
        status[r.path] = "ok"
        ok.append((r.modificationTime, r.path, its))
    ok.sort(key=lambda x: (x[0], x[1]))
    next_entry = (max(e[0] for e in entries) if entries else 0) + 1
    next_id = start_id if start_id is not None else (int(items_tbl.ID.max()) + 1 if len(items_tbl) else 1)
    rows = []
    for seq, (_, path, its) in enumerate(ok, start=1):
        mat = np.stack([e[2] for e in entries]).astype(np.float64) if entries else None
        hits, misses = [], []
        for pos, it in enumerate(its):
            v = vec[it].astype(np.float64)
            best = None
            if mat is not None:
                diff = mat - v
                ds = np.round(np.einsum("ij,ij->i", diff, diff), 6)
                k = int(np.argmin(ds))
                if 1.0 / (1.0 + ds[k]) >= threshold:
                    best = entries[k]
            if best is not None:
                hits.append((pos, it, best[1], best[0]))
            else:
                misses.append((pos, it))
        mapping = names.get(path, {})
        for pos, it, name, eid in hits:
            rows.append(dict(ID=next_id, path=path, file_seq=seq, item_pos=pos, raw=it, processed=name,
                             method="VECTORSTORE", entry_id=eid))
            next_id += 1
        for pos, it in misses:
            name = mapping.get(it, it)
            rows.append(dict(ID=next_id, path=path, file_seq=seq, item_pos=pos, raw=it, processed=name,
                             method="LLM", entry_id=None))
            next_id += 1
            entries.append((next_entry, name, vec[it]))
            next_entry += 1
    return pd.DataFrame(rows), status, entries
