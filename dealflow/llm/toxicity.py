"""Toxic documents, found also where their words are disguised.

Words with digits or signs for letters, stretched letters or separated letters
are read as the output of a noisy channel: a lattice holds every letter that
each character may stand for, and the Viterbi path under a character model
gives back the likeliest word.  Restored words are then scored by how often
they, and words that start alike, stand in documents labelled toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import BROADCAST_ROWS, stored
from dealflow.llm.text import PART_BYTES, Units, in_slices, ragged, words

#: Most frequent words of those documents that teach the character model, and most features that are kept.
MODEL_WORDS, MODEL_FEATURES = 50_000, 200_000
#: Labelled documents that a feature needs beside its own before its share counts half.
PRIOR_DOCS = 30
#: Letters that a character may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Costs on the path, in natural log units: another letter than shown, a dropped repetition, the same where the letter stands just twice, a dropped separator.
SWAP, STRETCH, DOUBLE, SEPARATOR = 0.7, 0.5, 2.5, 0.5
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„…¿¡–—"
#: A letter with a digit or sign further on, or the other way round; a letter three times over; a sign that can only be meant as a letter at either end.
_MIXED = re.compile(r"[^\W\d_].*[\d_]|[\d_].*[^\W\d_]|[^\W\d_].*[^\w'’-].*[^\W\d_]|[^\W\d_]-[^\W\d_]-")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_AT_EDGE = re.compile(r"^[@$€][^\W\d_]|[^\W\d_]\$$")
#: Lengths of word beginnings that are counted; a text may have one, two, or more distinct words that start so.
BEGINNINGS, MANY = (5, 7), 3
#: Most letters of a part of a word split by spaces; share of documents from which a short word is usual and no such part; letters restored at once.
FRAGMENT, USUAL, STRETCH_OF_RUN = 3, 0.01, 200


class Channel:
    """Restores disguised words with a model of letter triples in ``{word: count}``."""

    def __init__(self, known: dict[str, float]):
        triples: dict[str, float] = {}
        for word, count in known.items():
            padded = f"  {word} "
            for k in range(len(word) + 1):
                for size in (2, 3):
                    part = padded[k : k + size]
                    triples[part] = triples.get(part, 0) + count
        self.triples, self.memory = triples, {}

    def cost(self, before: str, letter: str) -> float:
        return -np.log((self.triples.get(before + letter, 0) + 0.05) / (self.triples.get(before, 0) + 2))

    def restore(self, word: str) -> str:
        """The likeliest word behind ``word``."""
        if word not in self.memory:
            if len(self.memory) > 200_000:
                self.memory.clear()
            paths = {"  ": (0.0, "")}  # by the last two letters: the cheapest way there
            for k, char in enumerate(word):
                options = [(char, 0.0)] if char.isalpha() else [(x, SWAP) for x in STANDS_FOR.get(char, "")]
                dropped = None if char.isalnum() else SEPARATOR
                if k and char == word[k - 1]:
                    dropped = STRETCH if char * 3 in word else DOUBLE
                reached: dict[str, tuple[float, str]] = {}
                for last, (cost, text) in paths.items():
                    ways = [(last[1] + x, cost + extra + self.cost(last, x), text + x) for x, extra in options]
                    if dropped is not None or not options:
                        ways.append((last, cost + (dropped or SEPARATOR), text))
                    for state, total, spelt in ways:
                        if state not in reached or total < reached[state][0]:
                            reached[state] = (total, spelt)
                paths = reached
            self.memory[word] = min((cost + self.cost(last, " "), text) for last, (cost, text) in paths.items())[1]
        return self.memory[word]


def bare(word: str) -> str:
    """``word`` without signs around it."""
    return word.strip(_EDGES)


def is_disguised(word: str, inner: str) -> bool:
    """Whether the channel could have made ``word``, whose part without signs around it is ``inner``."""
    mixed = not inner.isalpha() and _MIXED.search(inner)
    return bool(mixed or _STRETCHED.search(inner) or (len(inner) < len(word) and _AT_EDGE.search(word)))


def beginnings(word: str) -> list[str]:
    """The first letters of a word that goes on after them."""
    return [word[:n] for n in BEGINNINGS if len(word) > n]


class Lexicon(NamedTuple):
    """Shares of toxic documents among those with a word, and among those with one, two or more words of a beginning.

    All are drawn towards ``prior``.  ``channel`` restores spellings.
    ``usual`` has short words that many documents use.
    """

    words: dict[str, float]
    beginnings: dict[str, int]
    by_number: np.ndarray
    prior: float
    channel: Channel
    usual: frozenset[str]


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, marked for broadcast unless there are many."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Lexicon:
    """Count words and word beginnings in all documents of ``labels`` (id, toxic).

    The commonest of what was counted make the lexicon, up to ``MODEL_WORDS`` and ``MODEL_FEATURES``.
    """
    key = labels.columns[0]
    labels = labels.select(F.col(key).alias("id"), F.col(labels.columns[1]).cast("int").alias("toxic")).dropna().dropDuplicates(["id"])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Many copies of one text would make all its words look toxic: of texts that share their smallest word hashes, one teaches.
    hashes = F.transform(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda x: F.xxhash64(x))
    sketch = F.slice(F.array_sort(F.array_distinct(hashes)), 1, 3)
    # Hashed before the join, so that texts needn't be shuffled for it.
    sketches = texts.select("id", sketch.alias("sketch")).join(_sent_if_few(labels), "id")
    teachers = sketches.groupBy("sketch").agg(F.min(F.struct("id", "toxic")).alias("one"))
    teachers = _sent_if_few(stored(teachers.select("one.*"), "labelled-texts"))
    rows = texts.join(teachers, "id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            codes, distinct, bounds = words(part.column("text"))
            toxic = part.column("toxic").to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(toxic)), np.diff(bounds))
            names: dict[tuple[str, bool], int] = {}
            spelt = [bare(w.decode().lower()) for w in distinct.to_pylist()]
            lists = [[names.setdefault(x, len(names)) for x in ((w, True), *((b, False) for b in beginnings(w)))] for w in spelt]
            docs_of, found, times = per_text(owner, codes, lists)
            kinds = found * MANY + np.minimum(times, MANY) - 1
            bad = np.bincount(kinds, toxic[docs_of], len(names) * MANY).astype(np.int64)
            total = np.bincount(kinds, minlength=len(names) * MANY)
            some = np.flatnonzero(total)
            feature, whole = (pa.array([x[k] for x in names]).take(pa.array(some // MANY)) for k in (0, 1)) if names else (pa.array([], pa.string()), pa.array([], pa.bool_()))
            yield pa.record_batch([feature, whole, pa.array((some % MANY).astype(np.int32)), pa.array(bad[some]), pa.array(total[some])], ["feature", "whole", "times", "bad", "n"])

    counted = rows.mapInArrow(count, "feature string, whole boolean, times int, bad long, n long").where("feature <> ''")
    # A word counts once in a text; two spellings that are bare alike don't make it two words.
    counted = counted.groupBy("feature", "whole", F.when(~F.col("whole"), F.col("times")).otherwise(0).alias("times")).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    counted = stored(counted.where("n > 2"), "toxic-features")
    bad, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    prior = (bad + 0.5) / (total + 5)
    suspicious = counted.where(F.col("bad") > 2 * prior * F.col("n")).orderBy(F.desc("bad"), "feature", "times").limit(MODEL_FEATURES).collect()
    common = counted.where("whole").orderBy(F.desc("n"), "feature").limit(MODEL_WORDS).collect()
    share = lambda x: (x.bad + PRIOR_DOCS * prior) / (x.n + PRIOR_DOCS)
    whole = {x.feature: share(x) for x in suspicious if x.whole}
    starts = {x: k for k, x in enumerate(dict.fromkeys(x.feature for x in suspicious if not x.whole))}
    by_number = np.full((len(starts), MANY), prior)
    for x in suspicious:
        if not x.whole:
            by_number[starts[x.feature], x.times] = share(x)
    # Square roots keep rare words readable; those of toxic documents count as much as the commonest.
    known = {x.feature: x.n**0.5 for x in common if x.feature.isalpha()}
    top = max(known.values(), default=1.0)
    known |= {x: top for x, value in whole.items() if value > 0.5 and x.isalpha()}
    usual = frozenset(x.feature for x in common if 1 < len(x.feature) <= FRAGMENT and x.n >= USUAL * total)
    return Lexicon(whole, starts, by_number, prior, Channel(known), usual)


def per_text(owner: np.ndarray, codes: np.ndarray, lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, number of distinct words with it) for occurrences of words in texts and each word's list of features."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((x for one in lists for x in one), np.int64, int(sizes.sum()))
    having = sizes[codes] > 0
    texts, words_of = np.divmod(np.unique(owner[having] * (len(lists) + 1) + codes[having]), len(lists) + 1)
    features = flat[ragged((np.cumsum(sizes) - sizes)[words_of], sizes[words_of])]
    top = int(flat.max(initial=0)) + 1
    pairs, times = np.unique(np.repeat(texts, sizes[words_of]) * top + features, return_counts=True)
    return pairs // top, pairs % top, times


def judge_words(lexicon: Lexicon, distinct: list[str]) -> list[tuple[float, list[int]]]:
    """For each word, as written or as restored: its toxic share, and its beginnings that are suspicious."""
    result = []
    for word in distinct:
        inner = bare(word)
        spellings = {inner}
        if is_disguised(word, inner):
            spellings |= {lexicon.channel.restore(x) for x in (inner, word)}
        worst = max(lexicon.words.get(x, lexicon.prior) for x in spellings)
        result.append((worst, [lexicon.beginnings[b] for x in spellings for b in beginnings(x) if b in lexicon.beginnings]))
    return result


def spaced_out(units: Units, usual: frozenset[str]) -> Iterator[tuple[int, str]]:
    """(text, letters joined) for every run of single characters and unusual short fragments, four characters or more in all."""
    spelt = [x.decode().lower() if len(x) < 24 else "" for x in units.distinct.to_pylist()]
    inner = [bare(x) or x for x in spelt]
    short = np.fromiter((0 < len(x) <= FRAGMENT and x not in usual for x in inner), bool, len(inner))
    size = np.concatenate([[0], np.cumsum(np.fromiter(map(len, inner), np.int64, len(inner))[units.codes])])
    alone = short[units.codes]
    firsts, lasts = alone.copy(), alone.copy()
    firsts[1:] &= ~alone[:-1]
    lasts[:-1] &= ~alone[1:]
    edges = units.bounds[:-1][np.diff(units.bounds) > 0]
    firsts[edges] = alone[edges]
    lasts[edges[1:] - 1] = alone[edges[1:] - 1]
    starts, ends = np.flatnonzero(firsts), np.flatnonzero(lasts) + 1
    long = (ends - starts > 1) & (size[ends] - size[starts] > 3)
    texts = np.searchsorted(units.bounds, starts[long], "right") - 1
    for text, start, end in zip(texts.tolist(), starts[long].tolist(), ends[long].tolist(), strict=True):
        yield text, "".join(spelt[k] for k in units.codes[start:end].tolist())


class Judge:
    """Scores texts; what it found about words is kept for the next ones."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.known = lexicon, {}
        self.lengths = sorted({len(x) for x in lexicon.words if len(x) > 3})

    def scores(self, texts: pa.Array) -> np.ndarray:
        lexicon, units = self.lexicon, words(texts)
        distinct = units.distinct.to_pylist()
        if len(self.known) > 150_000:
            self.known.clear()
        new = [x for x in distinct if x not in self.known]
        self.known.update(zip(new, judge_words(lexicon, [x.decode().lower() for x in new]), strict=True))
        judged = [self.known[x] for x in distinct]
        values = np.fromiter((x[0] for x in judged), np.float64, len(judged))
        scores, filled = np.full(len(texts), lexicon.prior), np.diff(units.bounds) > 0
        if filled.any():
            scores[filled] = np.maximum.reduceat(values[units.codes], units.bounds[:-1][filled])
        texts, starts, times = per_text(np.repeat(np.arange(len(texts)), np.diff(units.bounds)), units.codes, [x[1] for x in judged])
        if len(texts):
            np.maximum.at(scores, texts, lexicon.by_number[starts, np.minimum(times, MANY) - 1])
        for text, letters in spaced_out(units, lexicon.usual):
            spellings = {letters}
            if any(map(str.isalpha, letters)):
                spellings |= {lexicon.channel.restore(letters[a : a + STRETCH_OF_RUN]) for a in range(0, len(letters), STRETCH_OF_RUN // 2)}
            inside = (x[a : a + n] for x in spellings for n in self.lengths for a in range(len(x) - n + 1))
            scores[text] = max(scores[text], max((lexicon.words.get(x, 0.0) for x in inside), default=0.0))
        return scores


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: 0 to 1, higher for likelier toxic.

    A text scores as its worst word or group of words with the same beginning
    does, so that one insult in a long text counts.  Null and empty texts have
    the share of toxic documents overall.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by MODEL_WORDS and MODEL_FEATURES

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(sent.value)
        for part in in_slices(batches, "text", PART_BYTES):
            yield pa.record_batch([part.column("id"), pa.array(judge.scores(part.column("text")))], ["id", "score"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(apply, f"id {kind}, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(sent.value)
        for part in in_slices(batches, text_column, PART_BYTES):
            yield part.filter(pa.array(judge.scores(part.column(text_column)) < threshold))

    return docs.mapInArrow(apply, docs.schema)
