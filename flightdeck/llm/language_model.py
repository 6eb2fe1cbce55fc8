"""Language-model scores of texts from a hierarchical Pitman-Yor model.

Each preceding word has a restaurant of the words that follow it. All of them
share one parent, the restaurant of words without context, whose new tables are
served by a model of spelling, which gives rare words a fair share. As in plain
counts, all words never seen are one outcome, the unknown word; its probability
is what new tables leave for spellings not yet known. The spelling model is
again a hierarchy of restaurants, one for each context of up to three preceding
characters; contexts that end alike share the parent restaurant of the shorter
context. Gibbs sweeps remove customers and seat them anew, and predictive
probabilities are averaged over the sweeps kept. Perplexity is
``10 ** (-score / n_tokens)``.

Counts cover the whole corpus and stay in Spark. Every task holds the spelling
model, whose tables have a fixed size, and the words and word pairs that make up
more than a millionth of all tokens. Rarer pairs are counted, seated and joined
with the texts as tables of Spark, so every pair counts, however rare.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored
from flightdeck.llm.words import hash_words, segment_sums, text_blocks

#: Characters of context, and bits that a context keeps of each.
CONTEXT, CLASS_BITS = 3, 5
SYMBOLS = 256
#: Words that tasks hold: those that make up at least this share of all tokens, so at most its inverse.
FREQUENT_SHARE = 2.0**-20
#: Words that a task counts before it hands its counts on.
HELD_WORDS = 500_000
DISCOUNT, STRENGTH = 0.5, 1.0
SWEEPS, KEPT = 4, 2
#: Customers of each dish that a sweep removes and seats anew.
MOVES = 6
#: Tables that are moved at once, so that memory does not grow with the corpus.
HELD_TABLES = 1 << 18
#: Bits of a word's number in the number of a word pair.
WORD_BITS = 20

#: Space 0, letters 1 to 26, digits 27, other ASCII 28, the rest 29 to 31.
_CLASS = np.array([0 if b == 32 else (b | 32) - 96 if chr(b | 32) in "abcdefghijklmnopqrstuvwxyz" else 27 if 48 <= b < 58 else 28 if b < 128 else 29 + b % 3 for b in range(256)], np.int64)


def _chances(dishes: np.ndarray, step: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the dish and the step alone."""
    mixed = (dishes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


def _first_tables(customers: np.ndarray, opening: np.ndarray, discount: float, dishes: np.ndarray, step: int) -> np.ndarray:
    """Tables taken by each dish's customers as they come in.

    Once many sit, customers are seated in groups of a sixteenth of those
    seated, which leaves the weights nearly as they are.
    """
    tables = (customers > 0).astype(np.int64)
    seated, open_dishes = tables.copy(), np.flatnonzero(customers > 1)
    while len(open_dishes):
        sat, had, weight = seated[open_dishes], tables[open_dishes], opening[open_dishes]
        group = np.minimum(np.maximum(1, sat // 16), customers[open_dishes] - sat)
        chance = weight / (weight + sat - discount * had)
        first, second = (_chances(dishes[open_dishes], step + i) for i in (0, 1))
        normal = np.sqrt(-2 * np.log(first)) * np.cos(2 * np.pi * second)
        several = np.clip(np.rint(group * chance + normal * np.sqrt(group * chance * (1 - chance))), 0, group)
        tables[open_dishes] = had + np.where(group == 1, first < chance, several).astype(np.int64)
        seated[open_dishes] = sat + group
        open_dishes = open_dishes[sat + group < customers[open_dishes]]
        step += 2
    return tables


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, dishes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Tables taken by each dish's customers in a seating sampled by Gibbs moves.

    ``opening`` weighs a new table for the dish; an occupied table weighs its
    customers less the discount. After a first seating, each move takes one
    customer of every dish from their table and seats them anew. Random numbers
    come from the hashes in ``dishes``, so a dish gets the same tables whatever
    others are seated with it.
    """
    step = seed << 20
    tables = _first_tables(customers, opening, discount, dishes, step)
    several = np.flatnonzero(customers > 1)
    if not len(several):
        return tables
    upto = np.cumsum(tables[several])
    for block in np.split(several, np.searchsorted(upto, np.arange(HELD_TABLES, upto[-1], HELD_TABLES), "right")):
        if len(block):
            tables[block] = _moved(customers[block], opening[block], discount, dishes[block], tables[block], step)
    return tables


def _moved(guests: np.ndarray, weight: np.ndarray, discount: float, names: np.ndarray, held: np.ndarray, step: int) -> np.ndarray:
    """Tables of each dish after ``MOVES`` Gibbs moves from a first seating with ``held`` tables."""
    sizes = np.ones(int(held.sum()), np.int64)
    sizes[np.cumsum(held) - held] += guests - held
    for move in range(MOVES):
        leaving, joining = (_chances(names, step + (1 << 19) + 2 * move + i) for i in (0, 1))
        starts = np.cumsum(held) - held
        before = np.cumsum(guests) - guests
        who = np.minimum((leaving * guests).astype(np.int64), guests - 1)
        sizes[np.searchsorted(np.cumsum(sizes), before + who, "right")] -= 1
        # Weights within each dish alone, in whole units, so that sums over other dishes change nothing.
        units = np.where(sizes > 0, np.rint((sizes - discount) * 1024), 0).astype(np.int64)
        upto = np.cumsum(units)
        ahead = upto[starts] - units[starts]
        occupied = upto[starts + held - 1] - ahead
        drawn = (joining * (occupied + weight * 1024)).astype(np.int64)
        opens = drawn >= occupied
        sizes[np.searchsorted(upto, (ahead + drawn)[~opens], "right")] += 1
        emptied = np.add.reduceat((sizes == 0).astype(np.int64), starts)
        sizes = np.insert(sizes, starts[opens], 1)
        sizes = sizes[sizes > 0]
        held = held - emptied + opens
    return held


@dataclass(frozen=True)
class Contexts:
    """Restaurants of preceding words, by numbers of words and of word pairs.

    ``pairs`` holds ``preceding << WORD_BITS | word`` in ascending order, with
    each pair's ``counts`` and mean ``tables``; ``followed`` tells how often
    each word precedes another, and ``others`` what the tables of pairs not
    held here leave to the parent.
    """

    pairs: np.ndarray
    counts: np.ndarray
    tables: np.ndarray
    followed: np.ndarray
    others: np.ndarray

    def handed_on(self) -> np.ndarray:
        """For each word, its customers who sit with others at tables here and so never reach the parent."""
        return np.rint(np.bincount(self.pairs & (1 << WORD_BITS) - 1, self.counts - self.tables, len(self.followed))).astype(np.int64)

    def weights(self) -> np.ndarray:
        """What the parent weighs in the restaurant of each preceding word."""
        return STRENGTH + self.others + DISCOUNT * np.bincount(self.pairs >> WORD_BITS, self.tables, len(self.followed))

    def factors(self, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By what a word's chance in the parent is multiplied: after each preceding word, and for each pair held here."""
        preceding, word = self.pairs >> WORD_BITS, self.pairs & (1 << WORD_BITS) - 1
        shared = self.weights() / (STRENGTH + self.followed)
        own = (self.counts - DISCOUNT * self.tables) / (STRENGTH + self.followed[preceding])
        return shared, shared[preceding] + own / chances[word]


def fit_contexts(pairs: np.ndarray, counts: np.ndarray, followed: np.ndarray, chances: np.ndarray, others: np.ndarray | None = None) -> Contexts:
    """Seat the customers of each word pair, given how likely each word is in the parent restaurant.

    ``others`` is what the tables of all other pairs leave to the parent after
    each preceding word; without it, all their customers are handed on.
    """
    preceding, word = pairs >> WORD_BITS, pairs & (1 << WORD_BITS) - 1
    if others is None:
        others = followed - np.bincount(preceding, counts, len(followed))
    tables, mean = np.ones(len(pairs)), np.zeros(len(pairs))
    for sweep in range(SWEEPS):
        held = np.bincount(preceding, tables, len(followed))
        tables = seat(counts, (STRENGTH + DISCOUNT * held + others)[preceding] * chances[word], DISCOUNT, pairs.astype(np.uint64), sweep)
        if sweep >= SWEEPS - KEPT:
            mean += tables / KEPT
    return Contexts(pairs, counts, mean, followed, others)


def spelling_cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each word and a closing space: context and character as one number; and where words end."""
    text = np.frombuffer(b"".join(b"   " + w + b" " for w in words), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    at = np.arange(int(ends[-1]) if len(words) else 0) + CONTEXT * (np.repeat(np.arange(len(words)), lengths) + 1)
    kind = _CLASS[text]
    context = np.zeros(len(at), np.int64)
    for back in range(CONTEXT, 0, -1):
        context = context << CLASS_BITS | kind[at - back]
    return context * SYMBOLS + text[at], ends


def fit_spelling(cells: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log10 probabilities of every character after every context, from counts of ``spelling_cells``."""
    contexts = [1 << (CLASS_BITS * level) for level in range(CONTEXT + 1)]
    expected = [np.full((n, SYMBOLS), 1 / SYMBOLS, np.float32) for n in contexts]
    total = np.zeros((contexts[-1], SYMBOLS), np.float32)
    for sweep in range(SWEEPS):
        where, customers = cells, counts
        seatings = []
        for level in range(CONTEXT, -1, -1):
            parent = where % (contexts[level - 1] * SYMBOLS) if level else where
            above = expected[level - 1].ravel()[parent] if level else np.full(len(where), 1 / SYMBOLS)
            held = np.bincount(where // SYMBOLS, minlength=contexts[level])  # one table a dish before seating
            tables = seat(customers, (STRENGTH + DISCOUNT * held[where // SYMBOLS]) * above, DISCOUNT, where.astype(np.uint64), seed + sweep * (CONTEXT + 1) + level)
            seatings.append((level, where, customers, tables))
            if level:
                where, group = np.unique(parent, return_inverse=True)
                customers = np.bincount(group, tables, len(where)).astype(np.int64)
        for level, where, customers, tables in reversed(seatings):
            sat = np.bincount(where // SYMBOLS, customers, contexts[level])
            held = np.bincount(where // SYMBOLS, tables, contexts[level])
            above = np.tile(expected[level - 1], (1 << CLASS_BITS, 1)) if level else np.full((1, SYMBOLS), 1 / SYMBOLS)
            expected[level] = (above * ((STRENGTH + DISCOUNT * held) / (STRENGTH + sat))[:, None]).astype(np.float32)
            expected[level].ravel()[where] += ((customers - DISCOUNT * tables) / (STRENGTH + sat)[where // SYMBOLS]).astype(np.float32)
        if sweep >= SWEEPS - KEPT:
            total += expected[-1] / KEPT
    return np.log10(total).ravel()


@dataclass(frozen=True)
class _WordSeats:
    """What a word's probability takes beside its own counts.

    ``frequent`` holds sorted hashes of words, and ``handed_on`` their
    customers who sit in the restaurants of preceding words only.
    """

    customers: int
    words: int
    tables: float
    discount: float
    spelling: np.ndarray
    frequent: np.ndarray
    handed_on: np.ndarray

    def seated(self, words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Customers of each word, and their tables averaged over sampled seatings; a word always gets the same."""
        dishes = hash_words(words)
        at, is_frequent = _numbers(dishes, self.frequent)
        customers = counts - np.where(is_frequent, self.handed_on[at], 0)
        opening = (STRENGTH + self.discount * self.words) * 10.0 ** _spelled(words, self.spelling)
        return customers, sum(seat(customers, opening, self.discount, dishes, seed) for seed in range(KEPT)) / KEPT


def _numbers(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted array that is not empty, and whether it is there."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _hashed_tokens(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts with an end after each text, and where texts end."""
    split = [text.lower().split() for text in block]
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1)
    return np.insert(hash_words(chain.from_iterable(split)), ends - np.arange(1, len(ends) + 1), hash_words([b""])), ends


def _coded(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Numbers of words: the places of frequent ones, and numbers below zero from the hashes of others."""
    at, known = _numbers(hashes, frequent)
    return np.where(known, at, (hashes | np.uint64(1 << 63)).view(np.int64))


def _neighbours(hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of a block, the numbers of the token before and of its own; before the first word of a text stands the end of another."""
    numbers = _coded(np.concatenate([hash_words([b""]), hashes]), frequent)
    return numbers[:-1], numbers[1:]


def _pair_numbers(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Numbers of word pairs, below zero unless both words are frequent."""
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ word.view(np.uint64) | np.uint64(1 << 63)
    return np.where((before >= 0) & (word >= 0), before << WORD_BITS | word, mixed.view(np.int64))


def _pair_counts(training: DataFrame, text_col: str, frequent) -> DataFrame:
    """Every pair of neighbouring words, by their numbers, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                before, word = _neighbours(_hashed_tokens(block)[0], frequent.value)
                _, first, counts = np.unique(_pair_numbers(before, word), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(before[first]), pa.array(word[first]), pa.array(counts)], ["before", "word", "n"])

    return training.select(text_col).mapInArrow(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def _with_rare(pairs: DataFrame, side: str, words: DataFrame, value: str) -> DataFrame:
    """Pairs with a value of the word on one side if that is rare, else 0: tasks hold the values of frequent words."""
    own = words.where("key < 0").select(F.col("key").alias(side), value)
    return pairs.where(F.col(side) >= 0).withColumn(value, F.lit(0.0)).unionByName(pairs.where(F.col(side) < 0).join(own, side))


def _either(numbers: np.ndarray, of_frequent: np.ndarray, of_rare: np.ndarray) -> np.ndarray:
    return np.where(numbers >= 0, of_frequent[np.maximum(numbers, 0)], of_rare)


def _seat_pairs(pairs: DataFrame, followers: DataFrame, words: DataFrame, followed: np.ndarray, tokens: int) -> DataFrame:
    """Pairs with the ``tables`` of their customers, who enter a restaurant that has one table for each of its ``followers``."""
    found = followers.where("key >= 0").toArrow()
    weights = np.full(len(followed), STRENGTH)
    weights[found["key"].to_numpy()] += DISCOUNT * found["followers"].to_numpy()
    frequent = pairs.sparkSession.sparkContext.broadcast((weights, followed / max(1, tokens)))

    def seat_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, chances = frequent.value
        for batch in batches:
            before, word, n, weight, chance = (c.to_numpy() for c in batch.columns)
            opening = _either(before, weights, weight) * _either(word, chances, chance)
            tables = sum(seat(n, opening, DISCOUNT, _pair_numbers(before, word).view(np.uint64), seed) for seed in range(KEPT)) / KEPT
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.rint(tables).astype(np.int64))], ["before", "word", "n", "tables"])

    weight = followers.select("key", (STRENGTH + DISCOUNT * F.col("followers")).alias("weight"))
    chance = words.select("key", (F.col("train") / max(1, tokens)).alias("chance"))
    valued = _with_rare(_with_rare(pairs, "before", weight, "weight"), "word", chance, "chance")
    return valued.select("before", "word", "n", "weight", "chance").mapInArrow(seat_all, "before long, word long, n long, tables long")


def _lists(values: list[np.ndarray], sizes: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes]))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def _spelled(words: list[bytes], spelling: np.ndarray) -> np.ndarray:
    cells, ends = spelling_cells(words)
    return segment_sums(spelling[cells].astype(np.float64), ends)


def _word_counts(documents: DataFrame, text_col: str, held_out: Column) -> DataFrame:
    """Every distinct word with its count in training texts and in all; the empty word is the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, rest = Counter(), Counter()

        def counts() -> pa.RecordBatch:
            words = list(train.keys() | rest.keys())
            of_train = np.fromiter((train[w] for w in words), np.int64, len(words))
            of_rest = np.fromiter((rest[w] for w in words), np.int64, len(words))
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(of_train), pa.array(of_train + of_rest)], ["word", "train", "total"])

        for batch in batches:
            apart = iter(batch.column(0).to_pylist())
            for block in text_blocks(batch.column(1)):
                for text in block:
                    counter = rest if next(apart) else train
                    counter.update(text.lower().split())
                    counter[b""] += 1
                if len(train) + len(rest) > HELD_WORDS:
                    yield counts()
                    train.clear()
                    rest.clear()
        yield counts()

    counted = documents.select(F.coalesce(held_out, F.lit(False)), text_col).mapInArrow(count, "word binary, train long, total long")
    return counted.groupBy("word").agg(F.sum("train").alias("train"), F.sum("total").alias("total"))


def _fit_from_words(words: DataFrame, tables_of) -> tuple[np.ndarray, float]:
    """The spelling model for words as often as they have tables, and the number of tables."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            cells, ends = spelling_cells(own)
            tables = tables_of(own, counts)
            found, group = np.unique(cells, return_inverse=True)
            times = np.bincount(group, np.repeat(tables, np.diff(ends, prepend=0)), len(found))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(times, tables.sum()))], ["cell", "n"])

    found = words.where("train > 0").select("word", "guests").mapInArrow(spell, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, counts = found["cell"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(cells)
    cells, counts = cells[order], counts[order]
    spelled = cells >= 0
    return fit_spelling(cells[spelled], np.ceil(counts[spelled]).astype(np.int64)), float(counts[~spelled].sum())


def language_model_scores(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from those where ``held_out`` is false or null.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score``
    (log10 probability from word counts with 0.5 added to each and to one
    unknown word) and ``score`` (log10 probability by the model). Words are
    runs without ASCII white space, with A-Z in lower case. A null text has
    its end only; documents with the same id are scored separately.
    """
    spark = documents.sparkSession
    words = stored(_word_counts(documents, text_col, held_out), "words")
    once, twice = F.count(F.when(F.col("train") == 1, 1)), F.count(F.when(F.col("train") == 2, 1))
    tokens, everything, distinct, singles, doubles = (x or 0 for x in words.agg(F.sum("train"), F.sum("total"), F.count(F.when(F.col("train") > 0, 1)), once, twice).first())
    discount = min(0.95, max(0.05, singles / max(1, singles + 2 * doubles)))
    common = everything * FREQUENT_SHARE

    held = words.where(F.col("total") >= common).select("word", "train").toArrow()
    keys, followed = np.append(hash_words(held["word"].to_pylist()), np.uint64(2**64 - 1)), np.append(held["train"].to_numpy(), 0)
    order = np.argsort(keys)
    keys, followed = keys[order], followed[order]
    frequent = spark.sparkContext.broadcast(keys)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(_coded(hash_words(batch.column(0).to_pylist()), frequent.value)))

    numbered = words.select("word", "train", "total").mapInArrow(number, "word binary, train long, total long, key long")
    pairs = stored(_pair_counts(documents.where(~F.coalesce(held_out, F.lit(False))), text_col, frequent), "word-pairs", "zstd")
    is_rare = F.col("n") < common
    followers = stored(pairs.where(is_rare).groupBy(F.col("before").alias("key")).agg(F.count("*").alias("followers")), "followers")
    several = stored(_seat_pairs(pairs.where(is_rare & (F.col("n") > 1)), followers, numbered, followed, tokens), "seated-pairs", "zstd")
    rare_pairs = pairs.where(is_rare & (F.col("n") == 1)).withColumn("tables", F.lit(1).cast("long")).unionByName(several)
    # Each follower has a table, and few have more.
    more_tables = several.where("tables > 1").groupBy(F.col("before").alias("key")).agg(F.sum(F.col("tables") - 1).alias("more"))
    staying = several.where("n > tables").groupBy(F.col("word").alias("key")).agg(F.sum(F.col("n") - F.col("tables")).alias("staying"))
    or_none = lambda name: F.coalesce(name, F.lit(0))
    words = stored(
        numbered.join(followers, "key", "left").join(more_tables, "key", "left").join(staying, "key", "left")
        .select("key", "word", "train", (or_none("followers") + or_none("more")).alias("tables"), (F.col("train") - or_none("staying")).alias("guests")),
        "seated-words",
    )
    others, held = np.zeros(len(keys)), words.where("key >= 0").select("key", "tables").toArrow()
    others[held["key"].to_numpy()] = DISCOUNT * held["tables"].to_numpy()
    held = pairs.where(~is_rare).select(F.shiftleft("before", WORD_BITS).bitwiseOR(F.col("word")).alias("pair"), "n").toArrow().sort_by("pair")
    contexts = fit_contexts(held["pair"].to_numpy(), held["n"].to_numpy(), followed, followed / max(1, tokens), others)
    handed_on = contexts.handed_on()
    customers = (words.agg(F.sum("guests")).first()[0] or 0) - int(handed_on.sum())

    spelling, _ = _fit_from_words(words, lambda own, counts: np.ones(len(own)))
    first = spark.sparkContext.broadcast(_WordSeats(customers, distinct, distinct, discount, spelling, keys, handed_on))
    spelling, tables = _fit_from_words(words, lambda own, counts: first.value.seated(own, counts)[1])
    last = spark.sparkContext.broadcast((tables, spelling))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (tables, spelling) = first.value, last.value
        for batch in batches:
            own, (counts, guests, others) = batch.column(1).to_pylist(), (c.to_numpy() for c in batch.columns[2:])
            chance, spelled = np.ones(len(own)), np.zeros(len(own))
            known = np.flatnonzero(counts)
            learned = [own[i] for i in known]
            guests, seated = model.seated(learned, guests[known])
            spelled[known] = 10.0 ** _spelled(learned, spelling)
            chance[known] = (guests - discount * seated + (STRENGTH + discount * tables) * spelled[known]) / (STRENGTH + customers)
            base = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))
            weight = STRENGTH + DISCOUNT * others
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((counts > 0).astype(np.int64)), *map(pa.array, (base, np.log10(chance), spelled, chance, weight, np.log10(weight / (STRENGTH + counts))))],
                ["key", "known", "base", "score", "spelled", "chance", "weight", "shared"],
            )

    rated = stored(
        words.select("key", "word", "train", "guests", "tables").mapInArrow(rate, "key long, known long, base double, score double, spelled double, chance double, weight double, shared double"),
        "rated-words",
    )
    unseen = max(1e-6, 1 - (rated.agg(F.sum("spelled")).first()[0] or 0)) * (STRENGTH + discount * tables) / (STRENGTH + customers)
    held = rated.where("key >= 0").select("key", "known", "base", "score").toArrow()
    values = np.zeros((3, len(keys)))
    for row, column in zip(values, ("known", "base", "score"), strict=True):
        row[held["key"].to_numpy()] = held[column].to_numpy()
    shared, paired = (np.log10(f) for f in contexts.factors(10.0 ** values[2]))
    of_words = spark.sparkContext.broadcast((contexts.weights(), 10.0 ** values[2]))
    of_texts = spark.sparkContext.broadcast((keys, values, np.append(contexts.pairs, 1 << 62), np.append(paired, 0), shared))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, chances = of_words.value
        for batch in batches:
            before, word, n, tables, weight, chance = (c.to_numpy() for c in batch.columns)
            own = np.log10(1 + (n - DISCOUNT * tables) / (_either(before, weights, weight) * _either(word, chances, chance)))
            yield pa.RecordBatch.from_arrays([pa.array(_pair_numbers(before, word)), pa.array(own.astype(np.float32))], ["pair", "own"])

    compared = _with_rare(_with_rare(rare_pairs, "before", rated, "weight"), "word", rated, "chance").select("before", "word", "n", "tables", "weight", "chance").mapInArrow(compare, "pair long, own float")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, pairs, paired, shared = of_texts.value
        for batch in batches:
            sums: list[list[np.ndarray]] = [[], [], [], []]
            rare: list[tuple[list[np.ndarray], list[np.ndarray]]] = [([], []), ([], [])]
            for block in text_blocks(batch.column(2)):
                found, ends = _hashed_tokens(block)
                before, word = _neighbours(found, keys)
                sums[0].append(np.diff(ends, prepend=0))
                for total, value in zip(sums[1:], values, strict=True):
                    total.append(segment_sums(_either(word, value, 0), ends))
                pair = _pair_numbers(before, word)
                seat_of, has_seat = _numbers(pair, pairs)
                sums[3][-1] += segment_sums(np.where(has_seat, paired[seat_of], _either(before, shared, 0)), ends)
                for (listed, sizes), numbers, chosen in zip(rare, (word, pair), (word < 0, ~has_seat), strict=True):
                    listed.append(numbers[chosen])
                    sizes.append(segment_sums(chosen.astype(np.int64), ends))
            columns = [pa.array(np.concatenate(s) if s else np.zeros(0)) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(c.cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)), *(_lists(*r) for r in rare)],
                ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "words", "pairs"],
            )

    id_type = documents.schema[id_col].dataType.simpleString()
    texts = stored(
        documents.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col))
        .mapInArrow(add_up, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, words array<long>, pairs array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
        "zstd",
    )
    by_word = texts.select("row", F.explode("words").alias("key")).join(rated.where("key < 0").select("key", "known", "base", (F.col("score") + F.col("shared")).alias("own")), "key")
    by_pair = texts.select("row", F.explode("pairs").alias("pair")).join(compared, "pair").select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "own")
    rest = by_word.drop("key").unionByName(by_pair).groupBy("row").agg(F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("own").alias("own"))
    more = lambda total, part: (F.col(total) + F.coalesce(part, F.lit(0))).alias(total)
    return texts.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", more("n_known", "known"), F.lit(tokens).cast("long").alias("train_tokens"), more("base_score", "base"), more("score", "own")
    ).withColumn("score", F.col("score") + (F.col("n_tokens") - F.col("n_known")) * math.log10(unseen))
