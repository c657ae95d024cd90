"""Token ids of many texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np

from missive.llm.words import in_chunks, read_words

VOCABULARY = "word_bpe_49k.json"
KNOWN = 1_000_000


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as the tokenizer does without special tokens.

    If the tokenizer drops white space and case, each distinct word is encoded
    once and remembered, for up to ``KNOWN`` words.  Texts that spell a special
    token, and all texts under other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        one, two, both = (e.ids for e in self._encode(["ab", "cd", " AB \n Cd"]))
        self.by_word = both == one + two
        self._forget()

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes; at and size say where their ids are
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [e.ids for e in self._encode(words)]
        size = np.array([len(x) for x in ids], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])
        where = np.searchsorted(self.words, hashes)
        self.words, self.at, self.size = (np.insert(old, where, new) for old, new in (
            (self.words, hashes), (self.at, at), (self.size, size)))

    def _encode_words(self, texts: list[bytes]) -> list[np.ndarray]:
        words = read_words(texts, fold_case=True)
        distinct, first, index = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > KNOWN:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self._learn(distinct[new], [words.data[a:b].decode(errors="replace") for a, b in spans])
        place = np.searchsorted(self.words, distinct)[index]
        at, size = self.at[place], self.size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(at - ends[:-1], size)]
        return np.split(ids, ends[words.first[1:-1]])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, as arrays of uint32."""
        whole = [not self.by_word or any(s in text.lower() for s in self.special) for text in texts]
        out = [np.zeros(0, np.uint32)] * len(texts)
        rest = [i for i, direct in enumerate(whole) if not direct and texts[i]]
        for part in in_chunks([texts[i] for i in rest]):
            for i, ids in zip(rest[part], self._encode_words([texts[i] for i in rest[part]])):
                out[i] = ids
        for i in np.flatnonzero(whole):
            out[i] = np.array(self._encode([texts[i].decode(errors="replace")])[0].ids, np.uint32)
        return out


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, which keeps its known words between tasks."""
    return Encoder(path)
