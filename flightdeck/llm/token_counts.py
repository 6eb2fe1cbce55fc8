"""Token counts of texts under a unigram vocabulary, without making the tokens.

Texts are cut into words with the spaces before them, and runs of line breaks
and tabs, which no piece reaches across. Characters outside the vocabulary are
spelled in bytes, a token each. Distinct words are put in order, so that neighbours share prefixes as in a
trie. The best score of each prefix, and the tokens it takes, are worked out
once and reused by all words that start with it; a word's count is read at its
last character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.words import WordTable, segment_sums, text_blocks

#: What stands for the space before a word.
SPACE = "▁"
#: Log score of a character outside the vocabulary, under that of any piece.
UNKNOWN_SCORE = -30.0

_PARTS = re.compile(rb" *[^ \n\t]+| +|[\n\t]+")


def text_parts(text: bytes) -> list[bytes]:
    """A text, with the space that the vocabulary puts before it, in parts that are split into pieces separately; none for a blank text."""
    return _PARTS.findall(b" " + text) if text.strip() else []


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log scores by their rank, as frequencies fall (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(plain, key=lambda i: -model.get_score(i))
    scale = np.log(np.sum(1 / np.arange(1, len(ranked) + 1)))
    return {model.id_to_piece(i): float(-np.log(rank) - scale) for rank, i in enumerate(ranked, 1)}


class PrefixScores:
    """Counts the tokens of words by the best split of each into pieces."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)

    def count(self, words: list[str], before: str = SPACE) -> np.ndarray:
        """Tokens of each word, ``before`` standing before it; of equally good splits the one with fewer tokens."""
        counts = np.zeros(len(words), np.int64)
        get, longest = self.pieces.get, self.longest
        last, best = "", [(0.0, 0)]
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = before + words[at]
            shared, limit = 0, min(len(last), len(word))
            while shared < limit and last[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, tokens = best[end - 1]
                top = (score + UNKNOWN_SCORE, tokens - len(word[end - 1].encode()))
                for start in range(max(0, end - longest), end):
                    own = get(word[start:end])
                    if own is not None:
                        score, tokens = best[start]
                        if (score + own, tokens - 1) > top:
                            top = (score + own, tokens - 1)
                best.append(top)
            last = word
            counts[at] = -best[-1][1]
        return counts


def token_count(text: Column | str, model: str) -> Column:
    """Tokens of a text, white space included, under the pieces of the SentencePiece file ``model``; 0 for a null, empty or blank text."""

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefixes = PrefixScores(load_pieces(model))
        table = WordTable(lambda words: prefixes.count([w.decode().replace(" ", SPACE) for w in words], before=""))
        for batch in texts:
            found = [np.zeros(0, np.int64)]
            for block in text_blocks(batch):
                numbers, ends = table.look_up([text_parts(text) for text in block])
                found.append(segment_sums(table.rows[numbers], ends))
            yield pa.array(np.concatenate(found))

    return arrow_udf(count, "long")(text)
