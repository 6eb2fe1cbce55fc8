"""Made-up texts for tests, and plain readings of their words."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, key string, word long, found string"
SYLLABLES = {"xa": "ka lo mi ne pu ra so ti".split(), "yo": "brun dorf zack quel hisch wupp".split()}


def prose(rng, n, lang="xa"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)) + "."


def texts_of(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)
