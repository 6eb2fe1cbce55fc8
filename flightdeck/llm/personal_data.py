"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the certain cases. A semi-Markov conditional random field
adds what they miss: it scores whole candidate spans by features of the span
(checksum, digit count, grouping, what stands beside it), and dynamic
programming over spans of bounded length picks boundaries and kinds together.
It is fitted on a bounded sample of text stretches that hold digits or ``@``,
by gradient ascent on its likelihood. The patterns label the stretches; their
phone and card numbers are also rewritten in forms that no pattern knows, and in
forms of other numbers, such as dates and order numbers.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.words import text_blocks

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
#: Stretches of text that the model is fitted on at most, and their characters.
MAX_EXAMPLES, MAX_STRETCH = 3_000, 400
#: Tokens of a candidate span at most.
MAX_TOKENS = 24

_TRIGGER = re.compile(rb"[@0-9]")
_STRETCH = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+(?:[ \t][^\s@0-9]*+[@0-9]\S*+)*+")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]
Weights = dict[tuple[str, str], float]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: per kind leftmost first and without overlap, in the order of ``KINDS``."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() <= 37 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


_SHAPE = str.maketrans("123456789", "000000000")


@lru_cache(100_000)
def _phone_features(shape: str) -> list[str] | None:
    """What the form of a number, all digits written 0, says about phones."""
    size, groups = shape.count("0"), len(re.findall("0+", shape))
    if not 7 <= size <= 15 or shape.strip(" ().-+0"):
        return None
    return [f"shape {shape}", f"plus {shape[0] == '+'}", f"digits {size}", f"groups {min(groups, 6)}", f"balanced {shape.count('(') == shape.count(')')}"]


@lru_cache(100_000)
def _card_features(shape: str) -> list[str] | None:
    """What the form of a number, all digits written 0, says about payment cards."""
    groups = re.split("[ .-]", shape)
    if not 13 <= shape.count("0") <= 19 or shape.strip("0 .-") or set(shape) - set("0 .-"):
        return None
    return [f"groups {len(groups)}", f"fours {all(len(g) == 4 for g in groups[:-1])}", f"digits {shape.count('0')}"]


@lru_cache(10_000)
def _edge_features(before: str, after: str) -> list[str]:
    """What the two characters on either side say: what stands there, and whether a number goes on."""
    name = lambda c: "word" if c.isalnum() else c or "edge"
    return ["any", f"before {name(before[-1:])}", f"after {name(after[:1])}", f"goes on {before[:1].isdigit()} {after[1:].isdigit()}"]


def span_features(kind: str, text: str, start: int, end: int) -> list[str] | None:
    """Features of a whole candidate span, or nothing where the kind is out of the question."""
    span = text[start:end]
    beside = _edge_features(text[max(0, start - 2) : start], text[end : end + 2])
    if kind == "email":
        name, _, domain = span.partition("@")
        if not name or name[0] not in _LOCAL or "." not in domain or "@" in domain or any(c.isspace() for c in span):
            return None
        return [*beside, f"ending {'letters' if domain.rpartition('.')[2].isalpha() else 'other'}", f"name {name[0].isalnum()}"]
    if span[0] not in "+(0123456789" or span[-1] not in "0123456789":
        return None
    if kind == "phone":
        features = _phone_features(span.translate(_SHAPE))
        return features and [*beside, *features]
    if kind == "ip":
        parts = span.split(".")
        fits = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 for p in parts)
        return [*beside, f"in range {all(int(p) <= 255 for p in parts)}"] if fits else None
    features = _card_features(span.translate(_SHAPE))
    return features and [*beside, *features, f"checksum {passes_luhn(_digits(span))}", f"first {span[0]}"]


def _candidates(text: str) -> tuple[int, list[tuple[int, int, Span, list[str]]]]:
    """Number of tokens, and the spans that may be personal data with the tokens they start at and end before."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    found = []

    def offer(i: int, j: int, kind: str) -> None:
        start, end = tokens[i][0], tokens[j][1]
        if features := span_features(kind, text, start, end):
            found.append((i, j + 1, (kind, start, end), features))

    sign = len(tokens)
    for i in range(len(tokens) - 1, -1, -1):
        first, last = text[tokens[i][0]], min(i + MAX_TOKENS, len(tokens))
        for j in range(sign + 1, last):
            if text[tokens[j][0]].isspace() or text[tokens[j][0]] == "@":
                break
            offer(i, j, "email")
        if first == "@":
            sign = i
        elif first.isspace():
            sign = len(tokens)
        if first not in "+(0123456789":
            continue
        digits = 0
        for j in range(i, last):
            start, end = tokens[j]
            if text[start] in " ().-+":
                continue
            digits += end - start
            if digits > 19 or not (text[start:end].isascii() and text[start:end].isdigit()):
                break
            if digits >= 4 and j == i + 6:
                offer(i, j, "ip")
            if digits >= 13:
                offer(i, j, "card")
            if 7 <= digits <= 15:
                offer(i, j, "phone")
    return len(tokens), found


def _score(weights: Weights, span: Span, features: list[str]) -> float:
    return sum(weights.get((span[0], f), 0.0) for f in features)


def best_spans(text: str, weights: Weights) -> list[Span]:
    """The best-scoring set of spans without overlap; a span has to score above leaving it out."""
    size, found = _candidates(text)
    starting: dict[int, list] = {}
    for i, j, span, features in found:
        if (score := _score(weights, span, features)) > 0:
            starting.setdefault(i, []).append((j, score, span))
    best, chosen = [0.0] * (size + 1), [None] * (size + 1)
    for i in range(size - 1, -1, -1):
        best[i] = best[i + 1]
        for j, score, span in starting.get(i, ()):
            if score + best[j] > best[i]:
                best[i], chosen[i] = score + best[j], (j, span)
    spans, i = [], 0
    while i < size:
        if chosen[i]:
            i, span = chosen[i]
            spans.append(span)
        else:
            i += 1
    return spans


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _rewritten(kind: str, number: str) -> tuple[list[str], list[str]]:
    """Other forms of a phone or card number, and its digits in forms of numbers that are neither."""
    groups = re.findall("[0-9]+", number)
    digits = "".join(groups)
    if kind == "card":
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [".".join(fours), "-".join(fours)], [wrong, " ".join(wrong[i : i + 4] for i in range(0, len(wrong), 4)), f"{digits[:3]} {digits[3:7]} {digits[7:9]} {digits[9:11]} {digits[11:]}"]
    if kind != "phone" or len(groups) < 4:
        return [], []
    country, area, *local = groups
    own = area + "".join(local)
    forms = [f"({area}) {'-'.join(local)}", f"({area}) {' '.join(local)}", "-".join([area, *local]), ".".join([area, *local]), f"00{country} {area} {' '.join(local)}"]
    return forms, [own, own[:8], f"{own[:4]}-{own[4:6]}-{own[6:8]}", f"{own[0]}-{own[1:4]}-{own[4:-1]}-{own[-1]}", f"{own[:3]} {own[3:6]} {own[6:]}"]


def training_examples(stretches: list[str]) -> list[tuple[str, set[Span]]]:
    """Stretches with their right spans: as they are, with numbers rewritten, and numbers that follow each other.

    A stretch that holds a phone number in one of the rewritten forms is left
    out, as the patterns would label it wrongly.
    """
    plain = [(text, pattern_spans(text)) for text in stretches]
    made, shapes = [], set()
    for text, spans in plain:
        for kind, start, end in spans:
            rest = [s for s in spans if s[2] <= start]
            for right, forms in zip((True, False), _rewritten(kind, text[start:end]), strict=True):
                for form in forms:
                    made.append((text[:start] + form, {*rest, (kind, start, start + len(form))} if right else set(rest)))
                    if right and kind == "phone":
                        shapes.add(form.translate(_SHAPE))
    numbers = [(kind, text[start:end]) for text, spans in plain for kind, start, end in spans if kind != "email"]
    for (kind, one), (other, two) in zip(numbers, numbers[1:]):
        made.append((f"{one} {two}", {(kind, 0, len(one)), (other, len(one) + 1, len(one) + 1 + len(two))}))
    known = re.compile("|".join(rf"(?<![0+.-]){re.escape(s)}(?![0.-])" for s in sorted(shapes)) or "(?!)")
    unclear = lambda text, spans: any(all(m.end() <= s or e <= m.start() for _, s, e in spans) for m in known.finditer(text.translate(_SHAPE)))
    return [(text, set(spans)) for text, spans in plain if not unclear(text, spans)] + made


def fit_weights(stretches: list[str], passes: int = 6, rate: float = 0.3, decay: float = 0.001) -> Weights:
    """Weights that make the right spans likely among all ways to cut the stretches into spans."""
    weights: Weights = {}
    lattices = []
    for text, right in training_examples(stretches):
        size, found = _candidates(text)
        if found:
            lattices.append((size, found, [span in right for _, _, span, _ in found]))
    random.Random(0).shuffle(lattices)
    for _ in range(passes):
        for size, found, right in lattices:
            scores = [_score(weights, span, features) for _, _, span, features in found]
            ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
            into: dict[int, list[int]] = {}
            outof: dict[int, list[int]] = {}
            for k, (i, j, _, _) in enumerate(found):
                into.setdefault(j, []).append(k)
                outof.setdefault(i, []).append(k)
            for j in range(1, size + 1):
                ahead[j] = ahead[j - 1]
                for k in into.get(j, ()):
                    ahead[j] = _add(ahead[j], ahead[found[k][0]] + scores[k])
            for i in range(size - 1, -1, -1):
                behind[i] = behind[i + 1]
                for k in outof.get(i, ()):
                    behind[i] = _add(behind[i], behind[found[k][1]] + scores[k])
            for k, (i, j, span, features) in enumerate(found):
                step = rate * (right[k] - math.exp(min(0.0, ahead[i] + scores[k] + behind[j] - ahead[size])))
                if abs(step) > 1e-4:
                    for f in features:
                        weights[span[0], f] = weights.get((span[0], f), 0.0) * (1 - decay) + step
    return weights


def fit_personal_data(documents: DataFrame, text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> Weights:
    """Fit the random field on at most ``max_examples`` stretches of the texts, chosen by hash over all of them.

    Stretches longer than ``MAX_STRETCH`` characters teach nothing. Without
    any stretch the weights are empty, and only the patterns find spans.
    """

    def stretches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(
                [[m[0] for m in _STRETCH.finditer(t.decode()) if m.end() - m.start() <= MAX_STRETCH] if _TRIGGER.search(t) else [] for block in text_blocks(batch) for t in block],
                pa.list_(pa.string()),
            )

    found = documents.select(F.explode(arrow_udf(stretches, "array<string>")(text_col)).alias("stretch")).groupBy("stretch").agg(F.count(F.lit(1)))
    rows = found.orderBy(F.xxhash64("stretch"), "stretch").limit(max_examples).collect()
    return fit_weights([row.stretch for row in rows])


def text_spans(text: str, weights: Weights) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by kind, then start; the last entry tells those of the fixed patterns."""
    certain = pattern_spans(text)
    found = [(*span, True) for span in certain]
    if weights:
        for stretch in _STRETCH.finditer(text):
            base = stretch.start()
            for kind, start, end in best_spans(stretch[0], weights):
                if all(end + base <= s or e <= start + base for _, s, e in certain):
                    found.append((kind, start + base, end + base, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def personal_data(weights: Weights, text: Column | str) -> Column:
    """Spans of personal data in a text, by kind as in ``KINDS``, then start.

    Positions count code points, the end exclusive; ``certain`` marks spans
    of the fixed patterns. A null text has none.
    """
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])
        for batch in texts:
            yield pa.array(
                [
                    [dict(zip(("kind", "start", "end", "certain"), s, strict=True)) for s in text_spans(t.decode(), shared.value)] if _TRIGGER.search(t) else []
                    for block in text_blocks(batch) for t in block
                ],
                pa.list_(kind),
            )

    return arrow_udf(spans, SPANS)(text)


def redacted(weights: Weights, text: Column | str) -> Column:
    """The text with every span of personal data replaced by its kind, as ``<EMAIL>``; null stays null."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def clean(text: str) -> str:
        parts, at = [], 0
        for kind, start, end, _ in sorted(text_spans(text, shared.value), key=lambda x: (x[1], -x[2])):
            if end > at:
                parts += [text[at : max(start, at)], f"<{kind.upper()}>" if start >= at else ""]
                at = end
        return "".join([*parts, text[at:]])

    def rewrite(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([None if t is None else clean(t) if _TRIGGER.search(t.encode()) else t for t in batch.to_pylist()], pa.string())

    return arrow_udf(rewrite, "string")(text)
