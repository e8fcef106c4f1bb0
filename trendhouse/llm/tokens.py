"""Token ids of texts, with a cache of the words met so far.

White space separates tokens in the word-level vocabularies used here, so a text's ids are the
ids of its words in a row.  Invented, rare and misspelt words keep coming, yet most words of a
text are already in the cache.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that the cache holds at most; the oldest half, which has the common words, then stays.
CACHE_WORDS = 600_000
_WORD_END = "</w>"
#: What may follow a word without changing its ids; an apostrophe can begin a token with letters.
_MARKS = string.punctuation.replace("'", "")


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of a tokenizer that lower-cases and drops white space."""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        words = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values()) + 1, bool)
        self.ends[[i for word, i in words.items() if word.endswith(_WORD_END)]] = True
        self.cache: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words made of letters only, encoded together and cut at the word ends."""
        if not words:
            return {}
        encoded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        if len(ends) != len(words):  # a letter that lower-cases to more than letters
            return {word: self._plain(word) for word in words}
        raw = ids.tobytes()
        return {word: raw[4 * a : 4 * b] for word, a, b in zip(words, [0, *ends], ends)}

    def _learn(self, missing: list[str]) -> None:
        split = {}
        for word in missing:
            head = word.rstrip(_MARKS)
            split[word] = (head, word[len(head) :]) if head.isalpha() else (None, word)
        letters = {head: self.cache.get(head) for head, _ in split.values() if head}
        letters |= self._letters([head for head, ids in letters.items() if ids is None])
        tails = {tail: self._plain(tail) for tail in {tail for _, tail in split.values()}}
        for word, (head, tail) in split.items():
            self.cache[word] = letters[head] + tails[tail] if head else tails[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        # A special token's name is matched before lower-casing, so such texts go the plain way.
        special = {place: self._plain(text) for place, text in enumerate(texts) if "<|" in text}
        lines = pa.array(["" if place in special else text for place, text in enumerate(texts)], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(lines), "\n", " "), " ")
        words = split.values.dictionary_encode()
        known = words.dictionary.to_pylist()
        missing = [word for word in known if word not in self.cache]
        if missing:
            self._learn(missing)
        # Taken in the order of the words, the ids lie in one buffer, text after text.
        ids = pa.array([self.cache[word] for word in known], pa.large_binary()).take(words.indices)
        _, places, tokens = ids.buffers()
        ends = np.frombuffer(places, np.int64)[np.asarray(split.offsets)].tolist() if len(ids) else [0] * (len(texts) + 1)
        encoded = [special.get(place) or tokens[start:end].to_pybytes()
                   for place, (start, end) in enumerate(zip(ends, ends[1:]))]
        if len(self.cache) > CACHE_WORDS:
            self.cache = dict(list(self.cache.items())[: CACHE_WORDS // 2])
        return encoded
