"""Toxic documents, found behind disguised spelling.

Writers hide words from filters by leetspeak ("1d10t"), spacing ("i d i o t") and
repetition ("idiooot").  A noisy-channel model undoes this: each written character
stands for one of a few letters or for none, at a cost, and the likeliest word under a
letter model of all documents is read instead (Viterbi decoding).  Words with a single
reading, which are nearly all, are taken as they stand.

Naive Bayes then scores the restored words by their first letters, which stand for a
word with its endings.  It learns from labelled documents which of them speak for toxic
text.  Only those seen after enough different words count, so that a passage copied many
times proves nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.letters import text_chunks
from tallyspark.llm.stages import stored

# Letters that a character may stand for.
STANDS_FOR = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Costs in nats: another letter meant, no letter meant, a letter repeated, a digit that is one.
SWAPPED, SILENT, REPEATED, DIGIT = 1.5, 1.0, 0.5, 4.0

# The letter model tells a-z, other letters and edges of words apart, and looks at
# three letters before each.
EDGE, OTHER, CLASSES = 0, 27, 28
ORDER = 4

# At most so many labelled documents teach which words are toxic, the first by a hash
# of their ids.
MAX_LABELLED = 200_000

# So many letters stand for a word with its endings.
STEM_LETTERS = 5

# A stem counts if it is at least so many times as frequent in toxic text.
MIN_TIMES = 5

# Words followed are told apart by this many hash values.
PLACES = 63

_TRIPLED = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[ ._*-][^\W_]){2,}(?!\S)")
# Marks that are punctuation at the start and at the end of a word.
_OPENING, _CLOSING = ".,;:?\"'()[]{}<>-_#%&/\\*", ".,;:?\"'()[]{}<>-_#%&/\\*!|"


def letter_class(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - ord("a") + 1
    return OTHER if letter.isalpha() else EDGE


def _letter_grams(text: str) -> np.ndarray:
    """Each letter or edge of ``text`` with the letters before it in the same word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    plain = (codes >= ord("a")) & (codes <= ord("z"))
    other = (codes >= 0xC0) & (codes != 0xD7) & (codes != 0xF7)
    classes = np.where(plain, codes.astype(np.int64) - ord("a") + 1, np.where(other, OTHER, EDGE))
    grams, inside = classes.copy(), np.ones(len(classes), dtype=bool)
    for back in range(1, ORDER):
        before = np.concatenate([np.zeros(back, dtype=np.int64), classes[:-back]])[: len(classes)]
        inside &= before != EDGE
        grams += np.where(inside, before, EDGE) * CLASSES**back
    return grams[grams != 0]


def letter_costs(documents: DataFrame) -> np.ndarray:
    """Cost in nats of each letter after the three before it, from all ``documents``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CLASSES**ORDER, dtype=np.int64)
        for batch in batches:
            for _, chunk in text_chunks(batch["text"].tolist()):
                counts += np.bincount(_letter_grams(" ".join([*chunk, ""])), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": found, "n": counts[found]})

    # At most 28^4 rows, whatever the documents.
    counted = (
        documents.select("text")
        .mapInPandas(count, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros(CLASSES**ORDER)
    counts[counted["gram"].astype(int)] = counted["n"]
    chances = np.full((1, CLASSES), 1 / CLASSES)
    for order in range(1, ORDER + 1):
        own = counts.reshape(-1, CLASSES**order).sum(axis=0).reshape(-1, CLASSES)
        # Rare contexts lean on the same context without its first letter.
        shorter = np.tile(chances, (len(own) // len(chances), 1))
        chances = (own + 2 * shorter) / (own.sum(axis=1, keepdims=True) + 2)
    return -np.log(chances).reshape(-1).astype(np.float32)


def _readings(character: str, before: str) -> list[tuple[str, int | None, float]]:
    """(letter, its class, cost) of what a character may mean; no class if nothing."""
    if character.isalpha():
        readings = [(character, letter_class(character), 0.0)]
    elif character == " ":
        readings = [(" ", EDGE, 0.0), ("", None, SILENT)]
    else:
        meant = STANDS_FOR.get(character, "")
        readings = [(letter, letter_class(letter), SWAPPED + math.log(len(meant))) for letter in meant]
        readings.append((character, EDGE, DIGIT) if character.isdigit() else ("", None, SILENT))
    if character == before:
        readings.append(("", None, REPEATED))
    return readings


def decoder(costs: np.ndarray) -> Callable[[str], str]:
    """A function that restores a disguised word under the letter model ``costs``."""
    table, contexts = costs.tolist(), CLASSES ** (ORDER - 1)

    def decode(written: str) -> str:
        # The cheapest reading so far for each context, as linked letters.
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        before = ""
        for character in written:
            reached: dict[int, tuple[float, tuple | None]] = {}
            readings = _readings(character, before)
            for context, (cost, letters) in best.items():
                for letter, own, extra in readings:
                    if own is None:
                        end, total, longer = context, cost + extra, letters
                    else:
                        gram = context * CLASSES + own
                        end = gram % contexts if own else 0
                        total, longer = cost + extra + table[gram], (letters, letter)
                    if end not in reached or total < reached[end][0]:
                        reached[end] = total, longer
            best, before = reached, character
        _, letters = min((cost + table[context * CLASSES], letters) for context, (cost, letters) in best.items())
        word = []
        while letters:
            letters, letter = letters
            word.append(letter)
        return "".join(reversed(word))

    return decode


def word_reader(costs: np.ndarray) -> Callable[[str], list[str]]:
    """A function that gives the lower-cased words of a text, restored."""
    decode = decoder(costs)

    @lru_cache(1 << 16)
    def restored(token: str) -> str:
        word = token.lstrip(_OPENING).rstrip(_CLOSING)
        plain = word.isalpha() and not _TRIPLED.search(word)
        return word if plain or len(word) < 3 or not any(map(str.isalpha, word)) else decode(word)

    def read(text: str) -> list[str]:
        text = _SPACED.sub(lambda run: decode(run[0]), text.lower())
        if _TRIPLED.search(text):
            return [restored(token) for token in text.split()]
        return [token if token.isalpha() else restored(token) for token in text.split()]

    return read


@dataclass(frozen=True)
class ToxicStems:
    """What the labels teach: log odds of each toxic stem, of any word, and of a document."""

    weights: dict[str, float]
    any_word: float
    prior: float

    def score(self, words: list[str]) -> tuple[float, list[str]]:
        """Chance that a text of ``words`` is toxic, and the words that speak for it."""
        found = [word for word in words if word[:STEM_LETTERS] in self.weights]
        odds = self.prior + self.any_word * len(words) + sum(self.weights[word[:STEM_LETTERS]] for word in found)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))), sorted(set(found))


def toxic_stems(documents: DataFrame, labels: DataFrame, costs: np.ndarray) -> ToxicStems | None:
    """Learn from ``labels`` which stems speak for toxic text; None if all are alike."""
    sample = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(MAX_LABELLED)
    )
    toxic, labelled = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == labelled:
        return None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = word_reader(costs)
        for batch in batches:
            # For each class, how often each stem occurs and after which words.
            seen: tuple[dict, dict] = {}, {}
            for text, is_toxic in zip(batch["text"], batch["toxic"], strict=True):
                own, before = seen[is_toxic], 0
                for word in read(text or ""):
                    stem = word[:STEM_LETTERS]
                    times, places = own.get(stem, (0, 0))
                    own[stem] = times + 1, places | 1 << before
                    before = zlib.crc32(word.encode()) % PLACES
            none = 0, 0
            rows = [(stem, *seen[0].get(stem, none), *seen[1].get(stem, none)) for stem in seen[0].keys() | seen[1].keys()]
            yield pd.DataFrame(rows, columns=["stem", "clean", "clean_places", "toxic", "toxic_places"])

    def different(places: Column) -> Column:
        """How many different words were followed, from the hash values that were seen."""
        return -PLACES * F.log(1 - F.least(F.bit_count(places), F.lit(PLACES - 1)) / PLACES)

    stems = stored(
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInPandas(count, "stem string, clean long, clean_places long, toxic long, toxic_places long")
        .groupBy("stem")
        .agg(
            F.sum("clean").alias("clean"),
            F.sum("toxic").alias("toxic"),
            different(F.bit_or("clean_places")).alias("clean_places"),
            different(F.bit_or("toxic_places")).alias("toxic_places"),
        )
    )
    known, clean_words, toxic_words = stems.agg(F.count("*"), F.sum("clean"), F.sum("toxic")).first()
    if not clean_words or not toxic_words:
        return None
    usual = toxic / labelled
    share = F.col("toxic_places") / (F.col("toxic_places") + F.col("clean_places"))
    evidence = F.col("toxic_places") * F.log(share / usual) + F.col("clean_places") * F.log(
        F.greatest(1 - share, F.lit(1e-9)) / (1 - usual)
    )
    # Chance alone gives about one of the known stems so much evidence.
    times = (F.col("toxic") + 0.5) / toxic_words / ((F.col("clean") + 0.5) / clean_words)
    frequent = stems.where("toxic > 0 and stem <> ''").where((times >= MIN_TIMES) & (share > usual))
    strong = frequent.where(evidence > math.log(known + 1)).collect()
    weights = {
        row.stem: math.log((row.toxic + 0.5) / toxic_words) - math.log((row.clean + 0.5) / clean_words) for row in strong
    }
    # Each further word without such a stem makes a toxic text less likely.
    any_word = sum(row.clean / clean_words - row.toxic / toxic_words for row in strong)
    return ToxicStems(weights, min(0.0, any_word), min(0.0, math.log(usual / (1 - usual))))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document (``doc_id``, ``text``) is toxic.

    ``labels`` (``doc_id``, ``toxic``) marks known documents; those without a mark
    teach nothing, and a document with several marks is toxic if one says so.
    Returns ``doc_id``, ``score`` from 0 to 1 and ``evidence``, the restored words
    that speak for it.  Null and empty texts score as an unknown text does, never above
    0.5; all documents score 0 if the labels show no difference.  Repeated rows are
    scored each; other columns are ignored.
    """
    costs = letter_costs(documents)
    learnt = toxic_stems(documents, labels, costs)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = word_reader(costs)
        for batch in batches:
            judged = [learnt.score(read(text or "")) if learnt else (0.0, []) for text in batch["text"]]
            scores, evidence = zip(*judged, strict=True) if judged else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "evidence": evidence})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        score, f"doc_id {doc_id}, score double, evidence array<string>"
    )
