"""Token ids of whole texts, for vocabularies that never join two words."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words remembered by one Python worker; about 300 MB.
MAX_WORDS = 1_500_000
# Marks that end a word and are tokens of their own behind an ASCII letter or digit.
END_MARKS = b".,;:!?"


def is_one_unit(word: str) -> bool:
    """Whether the tokenizer sees letters only; composing and lower-casing turn some letters into letter and mark."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordTokens(dict):
    """Token ids per white-space separated word, as little-endian 32-bit bytes.

    For tokenizers that drop white space, a text's ids are those of its words in turn, so each word is encoded
    once and then looked up.  Unknown words are encoded many at a time.  The vocabulary must mark word ends by ``</w>``.
    """

    def __init__(self, definition: str, separator: str = "<|endoftext|>"):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator, self.mark = separator, self.tokenizer.token_to_id(separator)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, text: bytes | None) -> bytes:
        found = (text or b"").lower().split()  # ASCII letters only; the tokenizer lower-cases the rest
        try:
            return b"".join(map(self.__getitem__, found))
        except KeyError:
            self.learn(found)
            return b"".join(map(self.__getitem__, found))

    def learn(self, found: list[bytes]) -> None:
        if len(self) > MAX_WORDS:
            self.clear()
        new = {w for w in found if w not in self}
        ended = [w for w in new if w[-1] in END_MARKS and w[-2:-1].isalnum() and b"<|" not in w]
        for w in ended:
            new.discard(w)
            new.update(x for x in (w[:-1], w[-1:]) if x not in self)
        named = [(w, w.decode("utf-8", "replace")) for w in new]
        letters, others = [], []
        for w, t in named:
            if is_one_unit(t):
                letters.append((w, t))  # its last token is marked as a word's end
            elif "<|" not in t:
                others.append((w, t))
        self.remember(letters, " ", lambda ids: np.flatnonzero(self.ends[ids]) + 1, 0)
        self.remember(others, f" {self.separator} ", lambda ids: np.append(np.flatnonzero(ids == self.mark), len(ids)), 4)
        for w, t in named:
            if "<|" in t:
                self[w] = self.ids(t).tobytes()
        for w in ended:
            self[w] = self[w[:-1]] + self[w[-1:]]

    def remember(self, named: list[tuple[bytes, str]], between: str, cuts, gap: int) -> None:
        """Encode words together; ``cuts`` finds where each one's ids end, ``gap`` bytes before the next."""
        if named:
            ids = self.ids(between.join(t for _, t in named))
            data, start = ids.tobytes(), 0
            for (w, _), end in zip(named, (cuts(ids) * 4).tolist(), strict=True):
                self[w] = data[start:end]
                start = end + gap

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One memory of words per Python worker, kept from task to task."""
    return WordTokens(definition)
