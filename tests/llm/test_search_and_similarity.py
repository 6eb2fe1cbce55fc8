"""Ranked search, tokenizer alignment and the shingle join on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from made_texts import lower, prose, texts_of, words
from tokenizers import Tokenizer

from flightdeck.llm import alignment, lexical_search, shingle_join

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def ranked(texts, queries, k):
    """Every document scored for every query."""
    counts = {i: Counter(terms(text)) for i, text in texts.items() if terms(text)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, query in queries:
        scores = []
        for i, own in counts.items():
            room = 75 + 25 * sum(own.values()) * total // length
            weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
            score = sum(weight(term) * (10**9 * own[term] // (1000 * own[term] + 12 * room)) for term in terms(query or "") if own[term])
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_ranked_documents_equal_brute_force(spark, documents, nothing, monkeypatch):
    texts = texts_of(documents)
    first, copied = texts[3].split()[:12], texts[0].split()[:5]
    queries = [(1, " ".join(first)), (2, " ".join(first[:2] * 3) + " É"), (3, " ".join(copied)), (4, None), (5, "!?"), (6, "unheard"), (7, "语言 x")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = ranked(texts, queries, 7)
    assert sorted(map(tuple, lexical_search.ranked_documents(documents, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 8)  # many trees in a task
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 40)  # queries in several blocks
    assert sorted(map(tuple, lexical_search.ranked_documents(documents, asked, 7).collect())) == expected
    assert lexical_search.ranked_documents(nothing, asked).count() == 0
    assert lexical_search.ranked_documents(documents, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_treap_finds_the_highest_sums_and_the_first_of_equal_ones():
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 5, (40, 700)) * (rng.random((40, 700)) < 0.2)
    tree = lexical_search.K2Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
    for _ in range(20):
        rows, weights = rng.choice(40, 6, replace=False), rng.integers(1, 4, 6)
        sums = weights @ grid[rows]
        best = np.lexsort((np.arange(700), -sums))[:15]
        columns, found = tree.best(rows, weights, 15)
        assert columns.tolist() == best.tolist() and found.tolist() == sums[best].tolist()


def aligned(texts):
    """Groups and links of every text, token by token."""
    byte_tokenizer, piece_tokenizer = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    byte_tokenizer.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    first = lambda i: bytes(byte_of[c] for c in byte_tokenizer.id_to_token(i))
    second = lambda piece: bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()
    found, counts = {}, Counter()
    for i, text in texts.items():
        a, b = (byte_tokenizer.encode(" " + text, add_special_tokens=False).ids, piece_tokenizer.encode(text)) if text else ([], [])
        spelled = [list(map(first, a)), [second(piece_tokenizer.id_to_piece(x)) for x in b]]
        if any(b"".join(s) != (" " + text).encode() for s in spelled):
            a, b, spelled = [], [], [[], []]
        groups, start = [], 0
        ends = [np.cumsum([len(t) for t in s], dtype=int).tolist() for s in spelled]
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[x for x, e in zip(ids, own, strict=True) if start < e <= end] for ids, own in zip((a, b), ends, strict=True)])
            start = end
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        counts.update(links.keys())
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found[i] = (len(a), len(b), len(groups), links, hashlib.sha256(line.encode()).hexdigest() if line else "")
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return sorted(
        (i, a, b, groups, links.total(), sum(n for pair, n in links.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in links.items()), digest)
        for i, (a, b, groups, links, digest) in found.items()
    )


@pytest.mark.parametrize("share", [alignment.FREQUENT_SHARE, 0.01])
def test_alignment_equals_brute_force(spark, nothing, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)  # the larger share leaves most pairs to the join
    texts = dict(enumerate(["An unbelievably long-winded héading.", "An unbelievably", None, "", " ", "a\n\n\tb  c", "语言 🎉🎉", "▁x", "a <|endoftext|> <s> b", "a" * 3000, "An unbelievably"]))
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, row int").repartition(3)
    found = alignment.alignment_scores(rows, BYTE_FILE, PIECE_FILE)
    assert sorted(map(tuple, found.collect())) == aligned({i: t or "" for i, t in texts.items()})
    assert alignment.alignment_scores(nothing, BYTE_FILE, PIECE_FILE).count() == 0


def joined(texts, percent):
    """Components over all pairs of shingle sets."""
    sets = {}
    for i, text in texts.items():
        own = words(lower(text))
        sets[i] = {" ".join(own[at : at + 4]) for at in range(max(1, len(own) - 3))} if own else set()
    lowest = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0]
    for _ in sets:
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    return sorted((i, len(sets[i]), lowest[i]) for i in sets)


@pytest.mark.parametrize("slices", [2048, 3])
def test_similar_texts_equal_brute_force(spark, documents, nothing, monkeypatch, slices):
    monkeypatch.setattr(shingle_join, "SLICE", slices)
    rng = random.Random(8)
    texts = texts_of(documents)
    for size in (3, 7, 13, 30, 90):
        base = prose(rng, size).split()
        for _ in range(12):  # copies with a few edits, some within the bound
            own = [w if rng.random() > 0.02 else prose(rng, 1) for w in base]
            texts[len(texts)] = " ".join(own)
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, n int, key string").repartition(3)
    assert sorted(map(tuple, shingle_join.similar_texts(rows).collect())) == joined(texts, 85)
    assert shingle_join.similar_texts(nothing).count() == 0


def test_every_allocation_is_complete():
    """Sets that differ in as many elements as allowed share a key, whatever the number of sets that a band is planned for."""
    rng = np.random.default_rng(4)
    for many in (1, 10**5, 10**9):
        bands = shingle_join.plan_bands({size: many for size in range(1, 400)}, 85)
        for size in (6, 7, 12, 25, 60, 150, 330):
            for _ in range(20):
                most = shingle_join.most_differences(2 * size, 85)
                lost, added = most - most // 2, most // 2
                base = np.unique(rng.integers(0, 2**63, size, np.uint64) * np.uint64(2))
                other = np.unique(np.concatenate([base[rng.permutation(size)[lost:]], rng.integers(0, 2**63, added, np.uint64)]))
                if len(np.setxor1d(base, other)) > shingle_join.most_differences(len(base) + len(other), 85):
                    continue
                assert np.intersect1d(shingle_join.segment_keys(base, bands, 85), shingle_join.segment_keys(other, bands, 85)).size
