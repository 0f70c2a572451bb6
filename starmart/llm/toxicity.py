"""Toxicity scores from misspelling-tolerant term matching and the words around each match.

A lexicon of abusive terms forms a trie; Levenshtein automata for one typing error
walk it together with the letters of a word, so a misspelt term costs no more than a
correct one.  Every match is weighed by its context: quotation marks and words of
report around it speak for quotation, further matches nearby speak for abuse.
Labelled documents add words and beginnings of words of any length to the lexicon
and set the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import shingles
from starmart.llm.rows import read_table, whole_text
from starmart.llm.shingles import prefix_hashes, stretch
from starmart.session import ship_with_tasks

#: Terms of abuse that need no labels.
TERMS = (
    "clown", "creep", "disgusting", "dumb", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)
#: Words that say something is being reported or quoted.
REPORTING = frozenset(("called", "phrase", "quote", "quoted", "said", "says", "slur", "term", "word", "wrote"))
#: A term of at least this many letters may be misspelt by one letter.
FUZZY_LETTERS = 5
WINDOW = 8
REJECTED = 0.7
#: Bound of the labelled rows that the lexicon and the weights are learned from.
TRAINING_ROWS = 20_000
#: Letters of the shortest beginning that stands for all words that start with it; shorter terms have to be whole words.
LEAST_STEM = 4
_STRIP = "\"'“”«»‹›‘’„`()[]{}<>.,;:!?*_-…"
_QUOTES = re.compile("[\"“”«»„]")


class Lexicon:
    """Terms and stems in one trie, walked as an automaton whose states are built when first met.

    A state is a set of (trie node, errors so far).  ``match`` gives 0 for no term,
    1 for a term or a word that starts with a learned stem, 2 for a misspelt term.
    A stem that ends in a space is a whole word.
    """

    def __init__(self, terms: tuple[str, ...], stems: tuple[str, ...] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.kind = [0]
        for words, kind in ((terms, 1), (stems, 2)):
            for word in words:
                node = 0
                for letter in word:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.kind.append(0)
                    node = self.children[node][letter]
                if kind == 2 or len(word) >= FUZZY_LETTERS:
                    self.kind[node] = max(self.kind[node], kind + 1)
                else:
                    self.kind[node] = max(self.kind[node], 1)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self.sets: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        nodes = nodes | {(child, 1) for node, errors in nodes if not errors and node for child in self.children[node].values()}
        key = frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            exact = any(self.kind[n] and not e for n, e in key)
            self.accepts.append(1 if exact else 2 if any(self.kind[n] == 2 for n, _ in key) else 0)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if not errors and node:  # the first letter has to be right
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        if any(self.kind[n] == 3 and not e for n, e in after):
            found = -1  # a stem: the rest of the word is free
        else:
            found = self._state(after) if after else -2
        self.moves[state][letter] = found
        return found

    def match(self, word: str) -> int:
        state = self.start
        for letter in word:
            moves = self.moves[state]
            state = moves[letter] if letter in moves else self._move(state, letter)
            if state < 0:
                return 1 if state == -1 else 0
        moves = self.moves[state]
        return 1 if (moves[" "] if " " in moves else self._move(state, " ")) == -1 else self.accepts[state]


class Matcher(dict):
    """Remembers for each distinct word of a worker whether it matches."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = self.lexicon.match(word.strip(_STRIP))
        return found


#: What a document is judged by: direct terms, misspelt terms, quoted terms, the densest window, terms for each word.
FEATURES = ("direct", "misspelt", "quoted", "densest", "rate")


def describe(text: str, matcher: Matcher) -> list[float]:
    """The features of one whole text."""
    words = text.lower().split()
    kinds = list(map(matcher.__getitem__, words))
    if not any(kinds):
        return [0.0] * len(FEATURES)
    hits = [k for k, kind in enumerate(kinds) if kind]
    direct = misspelt = quoted = densest = 0.0
    for k in hits:
        before, after = words[max(0, k - WINDOW) : k + 1], words[k : k + WINDOW + 1]
        marked = _QUOTES.search(" ".join(before)) and _QUOTES.search(" ".join(after))
        if marked or not REPORTING.isdisjoint(before[-4:]):
            quoted += 1
            continue
        near = sum(map(bool, kinds[max(0, k - WINDOW) : k + WINDOW + 1]))
        densest = max(densest, near)
        direct += kinds[k] == 1
        misspelt += kinds[k] == 2
    return [np.log1p(direct), np.log1p(misspelt), np.log1p(quoted), densest, min(1.0, 20 * (direct + misspelt) / len(words))]


#: Weights, last the constant, where there are too few labels to learn from.
DEFAULT_WEIGHTS = (3.0, 0.8, 0.3, 0.5, 1.0, -3.0)


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    x, w = np.column_stack([features, np.ones(len(features))]), np.zeros(features.shape[1] + 1)
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_ROWS) -> DataFrame:
    """Rows (text, label) of at most ``most`` labelled documents that are not held out.

    The choice is by hash of the id, so it is repeatable and even over the corpus.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def _beginnings(text: str) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a text, each followed by a space, and where their stems start and end, with a hash of each.

    Stems are the beginnings of ``LEAST_STEM`` letters or more, and the whole word with its space.
    Only hashes of whole words are odd.
    """
    words = "".join(f"{w} " for w in sorted({w.strip(_STRIP) for w in text.lower().split()} - {""}))
    letters = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = letters == 32
    after = np.flatnonzero(space) + 1
    start = np.repeat(np.append(0, after[:-1]), np.diff(after, prepend=0)) if len(after) else after
    end = np.arange(1, len(letters) + 1)
    stem = space | (end - start >= LEAST_STEM)
    start, end = start[stem], end[stem]
    name = stretch(prefix_hashes(letters), start, end) & ~np.uint64(1) | space[stem].astype(np.uint64)
    return words, start, end, name.view(np.int64)


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean documents hold a word with each stem, added up for some documents at a time."""

    def added(found: list[np.ndarray], toxic: list[bool]) -> pd.DataFrame:
        stem, place = np.unique(np.concatenate(found), return_inverse=True)
        bad = np.bincount(place, np.repeat(toxic, list(map(len, found))), len(stem)).astype(np.int64)
        return pd.DataFrame({"stem": stem, "clean": np.bincount(place, minlength=len(stem)) - bad, "toxic": bad})

    found, toxic, held = [], [], 0
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            found.append(np.unique(_beginnings(text)[3]))
            toxic.append(label > 0)
            held += len(found[-1])
            if held > 2_000_000:
                yield added(found, toxic)
                found, toxic, held = [], [], 0
    if found:
        yield added(found, toxic)


def learn_stems(rows: DataFrame) -> tuple[str, ...]:
    """Words and beginnings of words that occur in toxic documents far more often than chance allows.

    Of the beginnings of a word, the shortest that does so is taken.
    """
    totals = rows.agg(F.sum((F.col("label") > 0).cast("int")), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return ()
    base = totals[0] / totals[1]
    counts = rows.mapInPandas(_stem_counts, "stem long, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1").persist()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # log-likelihood gain over the base rate that hardly any of so many words would reach by chance;
    # the beginnings of a word mostly occur where it does, so they are no further tries
    needed = 1 + float(np.log(max(1, counts.where("stem % 2 != 0").count())))
    gain = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share + 1e-9) / (1 - base))
    telling = np.sort(counts.where((share > 0.9) & (gain > needed)).select("stem").toArrow()["stem"].to_numpy())
    counts.unpersist()

    def shortest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stems = set()
            for text in batch["text"]:
                words, start, end, name = _beginnings(text)
                told = np.isin(name, telling)
                _, first = np.unique(start[told], return_index=True)
                stems.update(words[a:b] for a, b in zip(start[told][first].tolist(), end[told][first].tolist(), strict=True))
            yield pd.DataFrame({"stem": sorted(stems)}, dtype=object)

    found = rows.where("label > 0").mapInPandas(shortest, "stem string").distinct().collect()
    return tuple(sorted(r.stem for r in found))


def train(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, tuple[float, ...]]:
    """The lexicon and the weights learned from the labelled rows that are not held out."""
    ship_with_tasks(shingles.__name__)
    ship_with_tasks(__name__)
    rows = training_rows(docs, labels, "toxic").persist()
    lexicon = Lexicon(TERMS, learn_stems(rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            yield pd.DataFrame([describe(t, matcher) for t in batch["text"]], columns=list(FEATURES)).assign(label=(batch["label"] > 0).astype(float))

    table = rows.mapInPandas(features, ", ".join(f"{f} double" for f in (*FEATURES, "label"))).toPandas()
    rows.unpersist()
    if table["label"].nunique() < 2:
        return lexicon, DEFAULT_WEIGHTS
    return lexicon, fit_weights(table[list(FEATURES)].to_numpy(), table["label"].to_numpy())


def toxicity_score(lexicon: Lexicon, weights: tuple[float, ...]):
    """A column function from text to the chance that it is toxic, from 0 to 1."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for batch in batches:
            x = np.array([describe(t, matcher) for t in batch]).reshape(len(batch), len(FEATURES))
            yield pd.Series(1 / (1 + np.exp(-(x @ np.array(weights[:-1]) + weights[-1]))))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, T.DoubleType())


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it would be rejected."""
    docs = read_table(spark, folder, "documents")
    score = toxicity_score(*train(docs, read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, rejected: float = REJECTED) -> DataFrame:
    """The documents that score below ``rejected``, with the columns of ``docs``.

    Texts are scored whole; NULL text counts as empty and stays.
    """
    score = toxicity_score(*train(docs, labels))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    scored = docs.select(F.struct(*columns).alias("row"), score(whole_text()).alias("score"))
    return scored.where(F.col("score") < rejected).select("row.*")
