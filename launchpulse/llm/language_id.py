"""Language identification by pieces of words, over all ways to cut a word.

A public vocabulary gives the pieces; each language has its own probability for
each piece, learnt from labelled documents. A word's probability is the sum over
all its segmentations into pieces, which a forward pass over its characters adds
up. A text gets the language under which its words are most probable together.

Runs of more than LONGEST_WORD letters, as in languages written without spaces, are
cut into parts of that length, and the sum is over the segmentations of each part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.text import merged, text_udf

WORD = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 32
CACHED_WORDS = 150_000
UNDETERMINED = "und"
SMOOTHING = 0.5
#: The share of all languages' pieces in each language's own, so that a piece unseen in one costs the same in every other.
SHARED = 0.01


def vocabulary_pieces(model_path: str) -> list[str]:
    """The pieces of letters of a SentencePiece model, lower-cased and distinct, in sorted order."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if WORD.fullmatch(p))


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; runs over LONGEST_WORD are cut."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [part for word in words for part in parts_of(word)]
    return words


def parts_of(word: str) -> list[str]:
    return [word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


class Lattice:
    """Looks up the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        self.pieces, self.by_length = pieces, {}
        self.longest = max(map(len, pieces), default=0)
        for n in range(1, self.longest + 1):
            ids = np.array([i for i, p in enumerate(pieces) if len(p) == n], np.int64)
            if len(ids):
                keys = self.keys(codes([pieces[i] for i in ids]))[n][:, 0]
                order = np.argsort(keys)
                self.by_length[n] = keys[order], ids[order]

    def keys(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each length a 64-bit key of each substring, by word and start."""
        found, key = {}, np.zeros(words.shape, np.uint64)
        for n in range(1, min(self.longest, words.shape[1]) + 1):
            width = words.shape[1] - n + 1
            key = key[:, :width] * np.uint64(0x9E3779B97F4A7C15) + words[:, n - 1:n - 1 + width] + np.uint64(1)
            found[n] = key
        return found

    def ids(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each length the piece at each word and start, or one past the last piece if there is none."""
        found = {}
        for n, keys in self.keys(words).items():
            if n in self.by_length:
                known, ids = self.by_length[n]
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found[n] = np.where(known[at] == keys, ids[at], len(self.pieces))
        return found

    def forward(self, ids: dict[int, np.ndarray], chance: np.ndarray, length: int, unknown: np.ndarray) -> np.ndarray:
        """Sums over all segmentations of the first characters, by their number, word and language.

        ``chance`` has a row for each piece and one of zeros. A character may also
        stand alone with the probability ``unknown``, so no word is impossible.
        """
        n = len(next(iter(ids.values())))
        total = np.zeros((length + 1, n, chance.shape[1]))
        total[0] = 1
        for end in range(1, length + 1):
            total[end] = total[end - 1] * unknown
            for size, found in ids.items():
                if size <= end:
                    total[end] += total[end - size] * chance[found[:, end - size]]
        return total


def codes(words: list[str]) -> np.ndarray:
    """The characters of words of one length as a table of numbers."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(n): np.nonzero(lengths == n)[0] for n in np.unique(lengths)}


def expected_pieces(words: list[str], counts: np.ndarray, lattice: Lattice) -> np.ndarray:
    """How often each piece is expected in ``words``, every segmentation weighing by its number of pieces."""
    even = np.append(np.full(len(lattice.pieces), 1e-3), 0.0)[:, None]
    unknown, sums = np.array([1e-6]), np.zeros(len(lattice.pieces) + 1)
    for length, rows in by_length(words).items():
        table = codes([words[i] for i in rows])
        ids = lattice.ids(table)
        before = lattice.forward(ids, even, length, unknown)[:, :, 0]
        mirrored = {n: found[:, ::-1] for n, found in ids.items()}
        after = lattice.forward(mirrored, even, length, unknown)[::-1, :, 0]
        for n, found in ids.items():
            for start in range(length - n + 1):
                weight = counts[rows] * before[start] * even[found[:, start], 0] * after[start + n] / before[length]
                np.add.at(sums, found[:, start], weight)
    return sums[:-1]


@dataclass
class LanguageModel:
    """``chance`` has a row for each piece, ``unknown`` a value for each language."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray
    unknown: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """A struct for each whole text: ``lang``, ``und`` if it has no letter or is NULL, and ``score``, the probability of that language.

        Of languages that are equally probable the first in the alphabet counts.
        """
        model = self

        @text_udf("struct<lang:string,score:double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = Scorer(model)
            for texts in batches:
                rows = [row for some in portions(texts) for row in scorer.predict(some)]
                yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                                  pa.array([r[1] for r in rows], pa.float64())], ["lang", "score"])

        return predict(text)


class Scorer(dict):
    """Scores texts; as a dict it numbers the words seen, whose scores are kept."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.lattice = model, Lattice(model.pieces)
        self.chance = np.vstack([model.chance, np.zeros(len(model.languages))])
        self.scores, self.fresh = np.zeros((0, len(model.languages))), []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = len(self)
        return self[word]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.scores = self.scores[:0]
        words = [words_of(text) for text in texts]
        found = [np.fromiter(map(self.__getitem__, w), np.int64, len(w)) for w in words]
        self.learn()
        letters = [any(c.isalpha() for word in w for c in word) for w in words]  # the first one decides
        return [self.best(self.scores[at].sum(0)) if x else (UNDETERMINED, 0.0) for at, x in zip(found, letters)]

    def best(self, total: np.ndarray) -> tuple[str, float]:
        if not len(total):
            return UNDETERMINED, 0.0
        at = int(total.argmax())
        return self.model.languages[at], float(1 / np.exp(total - total[at]).sum())

    def learn(self) -> None:
        """Scores the words that are new, some thousand of a length at a time."""
        new = np.zeros((len(self.fresh), len(self.model.languages)))
        for length, same in by_length(self.fresh).items():
            for rows in np.array_split(same, len(same) // 8192 + 1):
                ids = self.lattice.ids(codes([self.fresh[i] for i in rows]))
                new[rows] = np.log(self.lattice.forward(ids, self.chance, length, self.model.unknown)[length])
        self.scores, self.fresh = np.vstack([self.scores, new]), []


def portions(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, at least one text each."""
    some, n = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        n += len(some[-1])
        if n >= chars:
            yield some
            some, n = [], 0
    yield some


def fit_languages(docs: DataFrame, model_path: str, text: str = "text", lang: str = "lang",
                  sample_chars: int = 5_000_000) -> LanguageModel:
    """Piece probabilities of each language in ``docs``.

    Learns from about ``sample_chars`` characters of each language, drawn by a hash of
    the text, or from all if there are fewer. Rows without a language or text don't count.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = {r[0]: min(1.0, sample_chars / max(1, r[1])) for r in
             labelled.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    pieces, languages = vocabulary_pieces(model_path), sorted(share)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)), np.zeros(0))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = labelled.where(F.coalesce(*[F.when(F.col("lang") == x, drawn < 1_000_000 * s) for x, s in share.items()]))
    words = (sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
             .groupBy("lang", "word").agg(F.count("word").alias("n")))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, sums = Lattice(pieces), {}
        for batch in merged(batches, 20_000):
            names, found, n = batch.column("lang").to_pylist(), batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for name in set(names):
                own = [(part, n[i]) for i, x in enumerate(names) if x == name for part in parts_of(found[i])]
                for some in (own[i:i + 20_000] for i in range(0, len(own), 20_000)):
                    parts, counts = zip(*some)
                    sums[name] = sums.get(name, 0) + expected_pieces(parts, np.array(counts), lattice)
        for name, values in sums.items():
            at = np.nonzero(values)[0]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(values[at])],
                                             ["lang", "piece", "n"])

    counts = words.mapInArrow(expect, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n")).collect()
    table = np.zeros((len(pieces), len(languages)))
    for name, piece, n in counts:  # at most one for each piece of the vocabulary and language
        table[piece, languages.index(name)] += n
    every = table.sum(1, keepdims=True) + SMOOTHING
    chance = (1 - SHARED) * table / np.maximum(table.sum(0), 1) + SHARED * every / every.sum()
    return LanguageModel(languages, pieces, chance, np.full(len(languages), SHARED * SMOOTHING / 100 / every.sum()))
