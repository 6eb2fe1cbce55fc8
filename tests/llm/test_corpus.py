"""Corpus operators on small made-up rows, against brute-force versions, exact round trips and odd input."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from flightdeck.llm import decontamination, groups, language_id, language_model, line_rules, packing, personal_data, quality, simhash, token_counts, url_filter
from made_texts import SCHEMA, SYLLABLES, lower, prose, texts_of, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_linked_groups_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 900L a, 901L b"))
    by_root = defaultdict(set)
    for row in groups.linked_groups(links).collect():
        by_root[row.root].add(row.node)
    assert sorted(map(len, by_root.values())) == [2, 301]
    assert groups.linked_groups(links.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(documents, nothing):
    texts = texts_of(documents)

    def fingerprint(text):
        own = words(lower(text))
        shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    lowest = {i: i for i in prints}
    for _ in prints:
        lowest = {i: min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (prints[i], lowest[i]) for i in prints}
    kept = simhash.keep_first(documents)
    assert {r.doc_id for r in kept.collect()} == set(lowest.values()) and kept.columns == documents.columns
    assert simhash.near_duplicates(nothing).count() == 0
    assert simhash.keep_first(nothing).count() == 0


def test_one_row_of_each_group_stays_with_odd_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(3, a), (3, a), (5, a), (5, b), (5, b), (None, b), (None, c), (None, c), (None, d), (7, d), (None, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "xa", "k", 0, "f") for i, t in rows], SCHEMA)
    kept = simhash.keep_first(docs)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (5, b), (None, c), (7, d), (8, "")])
    benchmark = spark.createDataFrame([(1, a), (2, c)], "item_id int, text string")
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter(r for r in rows if r[1] not in (a, c))
    assert kept.columns == clean.columns == docs.columns


def test_tiles_join_all_close_fingerprints():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    close = np.unique(centre ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)))
    for left, right in ((close, None), (close[::2], close[1::2])):
        a, b = simhash.tile_links(left, right, 4)
        root = {int(x): int(x) for x in close}

        def find(x, root=root):
            while root[x] != x:
                x = root[x]
            return x

        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            assert (x ^ y).bit_count() <= 64
            root[find(x)] = find(y)
        assert len({find(int(x)) for x in close}) == 1


def test_benchmark_passages_are_found_with_edits(spark, documents, nothing):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(20, 60))) for i in range(12)] + [(90, None), (91, ""), (92, "too short"), (93, items_text := prose(rng, 30)), (94, items_text)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = []
    for i, (_, text) in enumerate(items[:12]):
        own = text.upper().split()
        for _ in range(len(own) // 10):
            own[rng.randrange(len(own))] = "edited"
        rows.append((i, prose(rng, 80, "yo") + " " + " ".join(own) + "! " + prose(rng, 30, "yo"), "yo", "", 0, ""))
    rows.append((93, items_text, None, "", 0, ""))
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)} | {(93, 93), (93, 94)}
    assert all(r.similarity >= 0.8 for r in found)
    assert decontamination.drop_contaminated(documents, benchmark).count() == documents.count()
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("spread", ["no beginning", "no end", "after the first word", "first half", "even"])
def test_passages_are_found_wherever_their_edits_stand(spark, spread):
    rng = random.Random(11)
    items = [(i, prose(rng, 20 + i)) for i in range(40)]
    rows = []
    for i, text in items:
        own, edits = text.split(), (20 + i) // 5
        places = {"after the first word": range(1, edits + 1), "first half": rng.sample(range(len(own) // 2), edits), "even": range(2, 5 * edits, 5)}
        for at in places.get(spread, ()):
            own[at] = "edited"
        own = own[edits:] if spread == "no beginning" else own[:-edits] if spread == "no end" else own
        rows.append((i, " ".join([prose(rng, 60, "yo"), *own, prose(rng, 40, "yo")])))
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}


def test_short_passages_and_scripts_without_spaces(spark):
    """The texts are made up for this test."""
    passages = spark.createDataFrame([(1, "Five words, no more here"), (2, "今天的天气非常好我们去公园散步吧"), (3, "!"), (4, None)], "item_id long, text string")
    texts = ["so: five words no more here and on", "five words no", "more here", "他说今天的天气非常好，我们去公园跑步吧。", "今天很冷", "five words no less more here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(rows, passages).collect()} == {(0, 1), (3, 2)}


def test_language_model_base_equals_counts(documents, nothing):
    held_out = F.col("doc_id") % 5 == 1
    texts = {i: [*words(lower(t)), ""] for i, t in texts_of(documents).items()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.language_model_scores(documents, held_out).collect()
    for row in rows:
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.held_out) == (len(own), sum(w in counts for w in own), total, row.doc_id % 5 == 1)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert row.score < 0
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert language_model.language_model_scores(nothing, held_out).count() == 0


def test_seatings_follow_all_partitions_of_few_customers():
    """Mean tables of four customers, against the weights of every way to part them."""
    discount, opening, size = 0.5, 0.8, 4

    def partings(n):
        if not n:
            return [()]
        return [(*p[:i], p[i] + 1, *p[i + 1 :]) if i < len(p) else (*p, 1) for p in partings(n - 1) for i in range(len(p) + 1)]

    weights = [(opening ** len(p) * math.prod(k - discount for n in p for k in range(1, n)), len(p)) for p in partings(size)]
    expected = sum(w * t for w, t in weights) / sum(w for w, _ in weights)
    many = 40_000
    tables = language_model.seat(np.full(many, size), np.full(many, opening), discount, np.arange(many, dtype=np.uint64))
    assert tables.mean() == pytest.approx(expected, rel=0.02)


def test_seating_many_tables_takes_little_memory():
    dishes, size = 100, 20_000
    tracemalloc.start()
    tables = language_model.seat(np.full(dishes, size), np.full(dishes, float(size)), 0.5, np.arange(dishes, dtype=np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tables.sum() > 1_000_000
    assert peak < 30e6


def test_chances_after_each_word_add_up_to_one():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 30, (6, 6)) * rng.integers(0, 2, (6, 6))
    preceding, word = np.nonzero(counts)
    followed = counts.sum(1) + [0, 3, 0, 9, 0, 1]  # some pairs are too rare to be held
    chances = np.array([0.3, 0.25, 0.2, 0.15, 0.06, 0.04])
    pairs = preceding << language_model.WORD_BITS | word
    shared, paired = language_model.fit_contexts(pairs, counts[preceding, word], followed, chances).factors(chances)
    after = np.outer(shared, chances)
    after[preceding, word] = paired * chances[word]
    assert after.sum(1) == pytest.approx(np.ones(6))


def test_word_order_counts(spark):
    rng = random.Random(9)
    follow = {w: rng.sample(range(60), 4) for w in range(60)}

    def walk(n):
        at, said = rng.randrange(60), []
        for _ in range(n):
            said.append(f"w{at}")
            at = rng.choice(follow[at])
        return said

    texts = [walk(80) for _ in range(60)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts[:20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    score = {r.doc_id: r.score for r in language_model.language_model_scores(docs, (F.col("doc_id") < 20) | (F.col("doc_id") >= 100)).collect()}
    assert all(score[i] > score[100 + i] + 10 for i in range(20))


def test_pairs_too_rare_to_be_held_count(spark, monkeypatch):
    """Tasks that hold few or no words and pairs give nearly the scores of tasks that hold all."""
    rng = random.Random(4)
    follow = {w: rng.sample(range(80), 3) for w in range(80)}

    def walk(n):
        at, said = rng.randrange(80), []
        for _ in range(n):
            said.append(f"w{at}")
            at = rng.choice(follow[at])
        return said

    texts = [walk(60) for _ in range(60)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(reversed(t))) for i, t in enumerate(texts[:15])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)

    def scores():
        return {r.doc_id: r.score for r in language_model.language_model_scores(docs, (F.col("doc_id") < 15) | (F.col("doc_id") >= 100)).collect()}

    held = scores()
    for share in (0.012, 0.5):
        monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
        rare = scores()
        assert all(rare[i] > rare[100 + i] + 10 for i in range(15))
        assert rare == pytest.approx(held, rel=0.03)


def test_scores_do_not_depend_on_partitions(documents):
    held_out = F.col("doc_id") % 5 == 1
    few, many = (
        {row.doc_id: row.score for row in language_model.language_model_scores(rows, held_out).collect()} for rows in (documents.coalesce(1), documents.repartition(7, "text"))
    )
    assert few == pytest.approx(many, rel=1e-9)


def test_line_figures_equal_brute_force(documents):
    rng = random.Random(3)
    for _ in range(200):
        own = rng.choices("abcd", k=rng.randint(0, 14))
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_rules.repeated_words([w.encode() for w in own]) == len(inside)
    clean = prose(rng, 80)
    menu = "\n".join(["Home | News | About | Contact"] * 30)
    judged = {t: line_rules.judge_lines(t.encode()) for t in (clean, f"{clean}\nAll rights reserved.", f"{clean}\n{menu}", "")}
    assert [v[6] for v in judged.values()] == [True, True, False, False]
    assert judged[f"{clean}\nAll rights reserved."][-1] == clean
    for row in documents.select("text", line_rules.clean_lines("text").alias("r")).collect():
        text = row.text or ""
        assert row.r.n_words == len(words(text)) and row.r.word_chars == sum(map(len, words(text)))


def test_menus_and_notices_of_several_kinds_are_cut():
    clean = prose(random.Random(3), 80)
    entries = ["Home", "News", "About us", "Our team", "Contact", "Jobs"]
    # Made up for the test; none of them holds for this file.
    notices = [
        "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "This work is licensed under the GNU General Public License.", "Licensed under CC BY-NC 4.0.",
        "TODOS LOS DERECHOS RESERVADOS", "POLÍTICA DE PRIVACIDAD", "Tous droits réservés.", "Alle Rechte vorbehalten.",
    ]
    for cut in ("\n".join(entries), "\n\n".join(entries), " · ".join(entries), " / ".join(entries), *notices):
        assert line_rules.judge_lines(f"{clean}\n{cut}".encode())[-1].strip() == clean
    menu = "\n".join(f"{entry} {i}" for i in range(20) for entry in entries)
    assert not line_rules.judge_lines(f"{clean}\n{menu}".encode())[6]
    for kept in ("A heading\n" + clean, "It came - and/or went - late / or so they said to all of us that day.", "Yes.\nNo.\nWhy?\nWell.\nSo.\nGo!", "He said – as he often did – that all was well.", "The song was released under the name of a friend."):
        assert line_rules.judge_lines(kept.encode())[-1] == kept


def test_sentences_that_hold_the_words_of_buttons_stay():
    """The lines are made up for this test."""
    prose_lines = ["Our blog in English has news.", "We want to design upgrades for the old bridge.", "Children should read more books in summer.", "Un impressumiste lit."]
    cut = ["Read more", "» Read more", "Log in or sign up", "Impressum", "© 2020 Acme. All rights reserved.", "LEER MÁS", "Copyright (c) 2021 Acme"]
    assert [line for line in prose_lines + cut if line_rules.line_passes(line.encode())] == prose_lines


def test_language_and_quality_of_held_out_texts(spark, documents, nothing):
    model = language_id.fit_language(documents.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r.l for r in documents.select("doc_id", language_id.language(model, "text").alias("l")).collect()}
    assert all(found[i].lang == ("xa" if i < 20 else "yo") and found[i].score > 0.9 for i in range(40))
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (43, 44, 45))
    assert {r.l.lang for r in documents.select(language_id.language(language_id.fit_language(nothing), "text").alias("l")).collect()} == {"und"}

    numerals = spark.createDataFrame([("½ ² Ⅷ 12 _",)], "text string")
    assert numerals.select(language_id.language(model, "text").alias("l")).first().l.lang == "und"

    shouted = documents.where("doc_id < 40").select((F.col("doc_id") + 1000).alias("doc_id"), F.upper(F.regexp_replace("text", " ", "!! ")).alias("text"))
    both = documents.select("doc_id", "text").where("doc_id < 40").union(shouted)
    labels = both.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    fitted = quality.fit_quality(both, labels.where("doc_id % 4 <> 2"))
    assert {r.doc_id for r in quality.keep_good(both, fitted).collect()} == set(range(40))
    assert quality.keep_good(documents, quality.fit_quality(nothing, labels)).count() == documents.count()


def test_quality_features_take_bounded_memory():
    texts = pa.array([" ".join(f"word{i * j % 5000}" for j in range(1, 200)) for i in range(2500)])
    tracemalloc.start()
    try:
        for _ in quality._example_features(iter([texts])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_quality_tells_ordinary_words_in_a_senseless_order(spark):
    rng = random.Random(6)
    # Made-up words; every second text is shuffled on purpose.
    phrase = list(dict.fromkeys(prose(rng, 300).replace(".", "").split()))[:120]
    rows = []
    for i in range(400):
        at = rng.randrange(len(phrase))
        own = (phrase[at:] + phrase[:at])[:60]
        rows.append((i, " ".join(own if i % 2 else rng.sample(own, len(own))), i % 2))
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held_out = F.col("doc_id") >= 300
    model = quality.fit_quality(texts, texts.where(~held_out).select("doc_id", "quality"))
    assert {r.doc_id for r in quality.keep_good(texts.where(held_out), model).collect()} == set(range(301, 400, 2))


def test_token_counts_equal_the_best_split(documents):
    pieces = {"▁": -3.0, "▁ka": -2.0, "ka": -2.5, "lo": -2.5, "kalo": -4.0, "a": -4.0, "k": -5.0}
    own = ["ka", "kalo", "kaloka", "zzka", "kak", "k", "", "kalo"]

    def best(text):
        if not text:
            return (0.0, 0)
        options = [(pieces.get(text[:n], -30.0 if n == 1 else None), n) for n in range(1, len(text) + 1)]
        return max((score + best(text[n:])[0], best(text[n:])[1] - 1) for score, n in options if score is not None)

    assert token_counts.PrefixScores(pieces).count(own).tolist() == [-best("▁" + w)[1] for w in own]
    counts = {r.doc_id: r.n for r in documents.select("doc_id", token_counts.token_count("text", PIECES).alias("n")).collect()}
    assert counts[0] == counts[40] > 0 and counts[43] == counts[44] == counts[45] == 0


def test_token_counts_hold_white_space_and_bytes(spark):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = ["a b", "a\nb", "a\n\n b", "a   b", "a ", "ሀ", "one\ttwo\r\nthree", "🫠 𠮷", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.n for r in rows.select("text", token_counts.token_count("text", PIECES).alias("n")).collect()}
    assert found == {t: len(encoder.encode(t)) for t in texts}


def test_personal_data_keeps_the_certain_spans(spark, documents):
    # Invented contact data.
    text = "Write to ann.lee@mail.example.com or +1 (555) 010-0199 4111111111111111 from 10.0.0.7, not 10.0.0.700 or 4111111111111112."
    kinds = [k for k, *_ in personal_data.pattern_spans(text)]
    assert kinds == ["email", "ip"]
    model = personal_data.fit_personal_data(spark.createDataFrame([(text,), ("Card 4111 1111 1111 1111 here",), ("Call +1 (555) 010-0199 now",), (None,)], "text string"))
    row = spark.createDataFrame([(text,), (None,)], "text string").select("text", personal_data.personal_data(model, "text").alias("s"), personal_data.redacted(model, "text").alias("r")).collect()
    assert [s.kind for s in row[0].s if s.certain] == kinds
    assert row[1].s == [] and row[1].r is None and "ann.lee" not in row[0].r and "<EMAIL>" in row[0].r
    same = documents.select("text", personal_data.redacted(model, "text").alias("r")).where("not text <=> r")
    assert same.count() == 0


def test_best_spans_equal_a_search_over_all_cuts():
    rng = random.Random(3)
    pieces = ["555", "0199", "4111", "1111", "12", "7", "x", "é", "@", "a.b", " ", " ", "-", ".", "(", ")", "+"]
    for _ in range(150):
        text = "".join(rng.choices(pieces, k=9))
        weights = defaultdict(float)
        bounds = sorted({p for m in re.finditer("[A-Za-z0-9]+|[^A-Za-z0-9]", text) for p in m.span()})
        spans = {}
        for start in bounds:
            for end in bounds:
                for kind in personal_data.KINDS if start < end else ():
                    features = personal_data.span_features(kind, text, start, end) or []
                    for f in features:
                        weights.setdefault((kind, f), rng.uniform(-1, 1))
                    if features:
                        spans[kind, start, end] = sum(weights[kind, f] for f in features)

        def best(at):
            return max([0.0, *(score + best(end) for (_, start, end), score in spans.items() if start >= at)])

        assert sum(spans[s] for s in personal_data.best_spans(text, weights)) == pytest.approx(best(0))


def test_the_field_finds_forms_that_no_pattern_knows():
    """All numbers are made up for this test."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    stretches = [f"+{rng.choice((1, 44, 49))} ({digits(3)}) 555-{digits(4)}" for _ in range(60)] + [f"10.{rng.randrange(256)}.0.7" for _ in range(20)]
    stretches += [f"{digits(2)}:{digits(2)} {digits(4)}" for _ in range(40)] + ["4111111111111111", "5500 0000 0000 0004"] * 5
    model = personal_data.fit_weights(stretches)
    found = lambda text: [(kind, text[start:end]) for kind, start, end, _ in personal_data.text_spans(text, model)]
    assert found("Call (555) 010-0199 today") == [("phone", "(555) 010-0199")]
    assert found("Fax 555-010-0199, or 0044 555 010 0198.") == [("phone", "555-010-0199"), ("phone", "0044 555 010 0198")]
    assert found("Card 4111.1111.1111.1111.") == [("card", "4111.1111.1111.1111")]
    for other in ("Order 5550100199 came", "On 2024-01-09 at 10:30", "ISBN 0-306-40615-2", "123 456 7890 12 34 567", "Card 4111 1111 1111 1112"):
        assert found(other) == []
    started = time.process_time()
    personal_data.text_spans(" ".join(digits(rng.randint(1, 6)) for _ in range(20_000)), model)
    assert time.process_time() - started < 5


def test_url_rules(spark):
    urls = [
        "https://a.example.net/en/1", "http://Example.NET/de?x", "http://example.net", "http://example.com/de/x#y", "http://x.org/fr/", "http://notnet/", "nothing", None, "ftp://u/" + "/" * 50_000,
        "http://a.example.net/en/1", "http://a..net/x\ny",
    ]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), (None, "/", "block")], url_filter.RULES_SCHEMA)
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    net, none = ("net/", "block"), (None, "allow")
    en = ("example.net/en/", "allow")
    assert found == {0: en, 1: net, 2: none, 3: ("example.com/de/", "block"), 4: ("org/fr/", "allow"), 5: none, 6: none, 7: none, 8: none, 9: en, 10: net}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_packing_is_an_exact_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.packed(documents, TOKENIZER).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text in texts_of(documents).items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for piece in sorted(by_document[doc_id], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048
    assert len(by_sequence) <= 1.05 * sum(p.length for p in pieces) / 2048 + 2
    assert packing.packed(nothing, TOKENIZER).count() == 0
