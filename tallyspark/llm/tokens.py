"""Token ids of whole texts by a public tokenizer file.

Texts repeat their words, and the tokenizers in question never merge across a
space, so each task tokenizes every distinct word once and joins the ids.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np

# Distinct words whose ids a Python worker remembers; then it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Words tokenized in one call.
WORDS_PER_CALL = 4_000

# Ends the last token of each run of letters in these tokenizer files.
_WORD_END = "</w>"

# Stands between other words in a call; words that hold it are tokenized alone.
_MARK = "\x01"


def _lowered(text: str) -> str:
    """``text`` in lower case where the tokenizer does the same letter by letter."""
    if "<|" in text or "\u03a3" in text or not unicodedata.is_normalized("NFC", text):
        return text
    return text.lower()


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers.

    For tokenizer files that drop white space and split at every space.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[id for token, id in vocabulary.items() if token.endswith(_WORD_END)]] = True
        ids = self._ids("Ab a b")
        if not np.array_equal(ids, np.concatenate([self._ids("ab"), self._ids("a"), self._ids("b")])):
            raise ValueError(f"{path} does not split lower-cased texts at spaces")
        if self._ends_word[ids].sum() != 3:
            raise ValueError(f"{path} does not mark the ends of words")
        self._mark = int(self._ids(_MARK)[0])
        self._known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, new: set[str]) -> None:
        # A full stop or comma after a run of letters is a token of its own.
        stopped = [word for word in new if word[-1] in ".," and word[:-1].isalpha()]
        words = new.difference(stopped)
        words.update({word[:-1] for word in stopped}.difference(self._known), ".,")
        self._learn_whole(list(words))
        for word in stopped:
            self._known[word] = self._known[word[:-1]] + self._known[word[-1]]

    def _learn_whole(self, words: list[str]) -> None:
        letters = [word for word in words if word.isalpha()]
        other = [word for word in words if not word.isalpha() and _MARK not in word]
        for word in set(words).difference(letters, other):
            self._known[word] = self._ids(word).tobytes()
        for at in range(0, len(letters), WORDS_PER_CALL):
            some = letters[at : at + WORDS_PER_CALL]
            # A run of letters is cut into tokens of which only the last ends a word.
            ids = self._ids(" ".join(some))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(some):
                self._remember(some, ids, ends - 1, 1)
            else:
                other += some
        for at in range(0, len(other), WORDS_PER_CALL):
            some = other[at : at + WORDS_PER_CALL]
            ids = self._ids(f" {_MARK} ".join(some))
            self._remember(some, ids, np.append(np.flatnonzero(ids == self._mark), len(ids)), 0)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray, last: int) -> None:
        """Keep the ids of each word: up to its end, and ``last`` more."""
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self._known[word] = raw[4 * start : 4 * (end + last)]
            start = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        split = [_lowered(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known = {"": b""}
            new = set().union(*split).difference(self._known)
        self._learn(new)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
