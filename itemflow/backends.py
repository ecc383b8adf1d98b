"""Backends for the document and model jobs, each built once per task by a picklable factory.

Interfaces:

* PDF reader: ``bytes -> list[str | None]`` (text per page); raise when the file is unreadable.
* Image reader: ``bytes -> str``.
* Item lister: ``text -> JSON '{"items": [...]}'``.
* Embedder: ``list[str] -> list[vector]``.
* Namer: ``'- item' lines -> JSON '{"mappings": [{"raw_item", "processed_item"}]}'``.

The tagged readers decode the capture system's payloads. ``HashingEmbedder`` and ``RuleNamer`` are
deterministic local models for development and tests. The adapters for real libraries import them
lazily and fail when the factory runs if the library is missing; they are not exercised here.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np


class TaggedPdfReader:
    """Pages of a ``PDF``-tagged payload, split on form feed."""

    def __call__(self, blob: bytes) -> list:
        text = blob.decode("utf-8")
        if not text.startswith("PDF\n"):
            raise ValueError("not a PDF payload")
        return text[4:].split("\f")


class TaggedImageReader:
    """Text of an ``IMG``-tagged payload."""

    def __call__(self, blob: bytes) -> str:
        text = blob.decode("utf-8")
        if not text.startswith("IMG\n"):
            raise ValueError("not an image payload")
        return text[4:]


class LineItemLister:
    """Lists the text after each 'ITEM: ' line, in order."""

    def __call__(self, text: str) -> str:
        items = [line[6:] for line in text.split("\n") if line.startswith("ITEM: ")]
        return json.dumps({"items": items})


class HashingEmbedder:
    """Character-trigram counts hashed into ``dimension`` buckets, unit length, float32.

    Trigrams of the lower-cased text, unpadded; a text under three characters is one gram. The
    bucket of a gram is the first 8 hex digits of its MD5 as a number, modulo ``dimension``.
    """

    def __init__(self, dimension: int = 64):
        self.dimension = dimension

    def vector(self, text: str) -> np.ndarray:
        s = text.lower()
        grams = [s] if len(s) < 3 else [s[i:i + 3] for i in range(len(s) - 2)]
        v = np.zeros(self.dimension, dtype=np.float64)
        for g in grams:
            v[int(hashlib.md5(g.encode("utf-8")).hexdigest()[:8], 16) % self.dimension] += 1
        n = np.linalg.norm(v)
        return (v / n if n > 0 else v).astype(np.float32)

    def __call__(self, texts: list) -> list:
        return [self.vector(t) for t in texts]


class RuleNamer:
    """Names an item by its first two space-separated words, upper-cased; skips items it cannot name."""

    def __init__(self, skip_word: str | None = None):
        self.skip_word = skip_word.lower() if skip_word else None

    def __call__(self, request: str) -> str:
        pairs = []
        for line in request.split("\n"):
            if not line.startswith("- "):
                continue
            raw = line[2:]
            if self.skip_word and self.skip_word in raw.lower():
                continue
            pairs.append({"raw_item": raw, "processed_item": " ".join(raw.split(" ")[:2]).upper()})
        return json.dumps({"mappings": pairs})


def pypdf_reader():
    """Text layer of a real PDF via pypdf (optional dependency)."""
    import io

    from pypdf import PdfReader

    def read(blob: bytes) -> list:
        return [page.extract_text() for page in PdfReader(io.BytesIO(blob)).pages]

    return read


def tesseract_reader():
    """Image text via pytesseract and Pillow (optional dependencies)."""
    import io

    import pytesseract
    from PIL import Image

    def read(blob: bytes) -> str:
        return pytesseract.image_to_string(Image.open(io.BytesIO(blob)))

    return read


ITEM_PROMPT = ("List every billed item of this invoice, in order, exactly as written, as JSON "
               '{"items": [...]}. Do not include totals, taxes or quantities.\n\n')
NAMING_PROMPT = ("Give each item below a short standard product name. Reply as JSON "
                 '{"mappings": [{"raw_item": <item exactly as given>, "processed_item": <name>}]}.\n\n')


def openai_chat(model: str, prompt: str):
    """A chat-completion call returning the reply text (optional dependency ``openai``)."""
    from openai import OpenAI

    client = OpenAI()

    def ask(text: str) -> str:
        reply = client.chat.completions.create(
            model=model, response_format={"type": "json_object"},
            messages=[{"role": "user", "content": prompt + text}])
        return reply.choices[0].message.content

    return ask


def openai_embedder(model: str):
    from openai import OpenAI

    client = OpenAI()

    def embed(texts: list) -> list:
        reply = client.embeddings.create(model=model, input=list(texts))
        return [d.embedding for d in reply.data]

    return embed
