"""Line-first cleaning: rules judge each line, failing lines go, and texts that lose too much are rejected."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.words import text_blocks

#: Phrases of legal notices and licences in English, Spanish, French and German, in lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of service", "terms of use", "terms and conditions", "enable javascript",
    "subscribe to our newsletter", "lorem ipsum", "licensed under", "creative commons", "copyright ©", "copyright (c)",
    "todos los derechos reservados", "política de cookies", "política de privacidad", "términos de uso", "términos y condiciones", "condiciones de uso",
    "aviso legal", "bajo licencia", "bajo la licencia", "bajo una licencia",
    "tous droits réservés", "politique de confidentialité", "politique de cookies", "conditions d'utilisation", "conditions d’utilisation",
    "conditions générales", "mentions légales", "sous licence", "sous la licence",
    "alle rechte vorbehalten", "cookie-richtlinie", "datenschutzerklärung", "nutzungsbedingungen", "allgemeine geschäftsbedingungen", "impressum",
    "lizenziert unter", "unter der lizenz",
)
#: Phrases of buttons and links, which ordinary sentences hold too: they count where they make up half of a line or more.
BUTTONS = (
    "sign up", "log in", "read more", "click here", "share this", "iniciar sesión", "leer más", "haga clic aquí", "haz clic aquí",
    "lire la suite", "cliquez ici", "weiterlesen", "hier klicken", "klicken sie hier",
)
#: Signs that part the entries of menus and tables, and those that do so only where they stand alone.
SEPARATORS = b"|<>"
LONE_SEPARATORS = frozenset(sign.encode() for sign in "/ · • » › ► – — ::".split())
#: Lines in a row, each of so many words at most and without end punctuation, that make a menu.
MENU_LINES, MENU_WORDS = 5, 4
SENTENCE_ENDS = tuple(sign.encode() for sign in ". ! ? … : ; , \" ' ” ’ » ) 。 ！ ？".split())
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
#: Share of a text's characters that may be lost with failing lines.
MAX_LOST = 0.5
MIN_WORDS, MAX_REPEATED = 50, 0.5

RESULT = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, base_failed: boolean, kept: boolean, "
    "n_lines: long, n_failed_lines: long, lost_share: double, cleaned: string>"
)

#: A licence named after what it is given for, so that works released under a name or title stay.
_LICENCE = r"(?:released|distributed|published|available) under .{0,60}licen[cs]e"
_LETTER = rb"[0-9A-Za-z\x80-\xff]"


def _phrases(phrases: tuple[str, ...], *patterns: str) -> re.Pattern[bytes]:
    """Finds any of the phrases or patterns where it is not part of a longer word; letters beyond ASCII match in upper case too."""
    spelled = ["".join(re.escape(c) if c.isascii() else f"(?:{c}|{c.upper()})" for c in phrase) for phrase in phrases]
    found = "|".join([*patterns, *spelled]).encode()
    return re.compile(rb"(?:(?<!%b)|(?!%b))(?:%b)(?:(?!%b)|(?<!%b))" % (_LETTER, _LETTER, found, _LETTER, _LETTER))


_BOILERPLATE, _BUTTON = _phrases(BOILERPLATE, _LICENCE), _phrases(BUTTONS)


def line_passes(line: bytes) -> bool:
    """Whether a line reads like prose: a blank one does.

    It fails on punctuation (over a fifth of its words end in stacked
    signs such as ``!!``, or symbols make up over a tenth of it), as
    navigation (three or more menu separators, one to every six words or
    more; for signs that prose uses too, entries of three words or fewer) and
    as boilerplate (a notice in a line of up to 20 words, or the words of buttons
    as half of it or more).
    """
    words = line.split()
    if not words:
        return True
    letters = len(line)
    if line.count(b"!!") + line.count(b"??") > len(words) / 5 or letters - len(line.translate(None, SYMBOLS)) > letters / 10:
        return False
    parted = letters - len(line.translate(None, SEPARATORS))
    if parted >= 3 and parted * 6 >= len(words):
        return False
    alone = sum(map(LONE_SEPARATORS.__contains__, words))
    if alone >= 2 and (alone + 1) * 4 > len(words):
        return False
    if len(words) > 20:
        return True
    line = line.lower()
    return not _BOILERPLATE.search(line) and 2 * sum(len(found.split()) for found in _BUTTON.findall(line)) < len(words)


def passing_lines(lines: list[bytes]) -> list[bytes]:
    """The lines that read like prose, by themselves and among their neighbours.

    Five or more short lines in a row without end punctuation are a menu with
    one entry to a line; blank lines between them do not part it.
    """
    passed = [line_passes(line) for line in lines]
    run: list[int] = []
    for at, line in enumerate([*lines, b"."]):
        bare = line.strip()
        if not bare:
            continue
        if not bare.endswith(SENTENCE_ENDS) and len(bare.split(None, MENU_WORDS)) <= MENU_WORDS:
            run.append(at)
            continue
        if len(run) >= MENU_LINES:
            for entry in run:
                passed[entry] = False
        run = []
    return [line for line, good in zip(lines, passed, strict=True) if good]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    keys = numbers[: len(words) - window + 1]
    for i in range(1, window):
        keys = keys * len(seen) + numbers[i : len(words) - window + 1 + i]
        if i + 1 < window and len(seen) > 1_000_000:  # keep keys small enough for the next step
            keys = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often = np.zeros(len(keys), bool)
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for i in range(window):
        inside[i : i + len(keys)] |= often
    return int(inside.sum())


def judge_lines(text: bytes, with_text: bool = True) -> tuple:
    """The figures and the verdict for one text, in the order of ``RESULT``."""
    words = text.split()
    packed = text.translate(None, SPACE)
    lines = text.split(b"\n")
    filled = [line for line in lines if line.strip(SPACE)]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    passed = passing_lines(lines)
    lost = 1 - sum(len(line) + 1 for line in passed) / (len(text) + 1)
    return (
        len(words), len(packed.decode()), len(packed) - len(packed.translate(None, SYMBOLS)), len(filled) - len(set(filled)), repeated,
        failed, not failed and lost <= MAX_LOST, len(lines), len(lines) - len(passed), lost, b"\n".join(passed).decode() if with_text else None,
    )


def clean_lines(text: Column | str, with_text: bool = True) -> Column:
    """A struct with a text's figures, whether it is ``kept``, and its ``cleaned`` text of the lines that pass.

    Words are runs without ASCII white space. ``base_failed`` marks texts
    under 50 words or with over half their words in repeated runs of three;
    others are kept unless more than half of their bytes stand in failing
    lines. A null text counts as empty, and fails. ``with_text=False`` leaves
    ``cleaned`` null.
    """

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [part.split(":")[0].strip() for part in RESULT.removeprefix("struct<").split(",")]
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] * 2 + [pa.float64(), pa.string()]
        for batch in texts:
            rows = [judge_lines(text, with_text) for block in text_blocks(batch) for text in block]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return arrow_udf(judge, RESULT)(text)
