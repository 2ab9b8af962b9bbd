"""Token ids of whole columns of text, for tokenizers that drop white space."""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.words import WORDS, text_bytes, word_bounds, word_hashes

#: Words whose ids a Python worker remembers at most; beyond that it starts anew.
REMEMBERED = 3 << 18
#: White space ends a word.  So does a change between a Latin letter and a mark, but for the apostrophe.
_KINDS = WORDS.copy()
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"]] = 2


class WordTokens:
    """Encodes each distinct word once and puts texts together from the words' ids.

    This gives the ids of the whole text, as such a tokenizer never joins characters across the ends of these words.
    """

    def __init__(self, path: str):
        # Spark runs a task per core; threads of the tokenizer's own would add memory and no speed.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if encode("Ab,c\n\n\t d") != [i for word in ("Ab", ",", "c", "d") for i in encode(word)]:
            raise ValueError(f"{path} joins words, or gives white space tokens of its own")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.between = encode("|")[0]
        self.forget()

    def forget(self) -> None:
        # Hashes of the words so far in ascending order, and each one's number among ``sizes`` and ``starts``.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        # One text at a time: an encoding takes many times the room of its ids.
        return [np.array(self.tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in texts]

    def _learn(self, buffer: np.ndarray, starts: np.ndarray, stops: np.ndarray, hashes: np.ndarray) -> None:
        """Encodes new words in long texts, with a mark between the words to tell their ids apart."""
        data = buffer.tobytes()
        words = [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        marked = {i for i, word in enumerate(words) if b"|" in word}
        rest = [i for i in range(len(words)) if i not in marked]
        runs = [b" | ".join(words[i] for i in rest[a:a + 1000]) + b" |" for a in range(0, len(rest), 1000)]
        joined = np.concatenate([np.zeros(0, np.uint32), *self._plain([run.decode("utf-8", "replace") for run in runs])])
        ends = np.flatnonzero(joined == self.between)
        alone = self._plain([words[i].decode("utf-8", "replace") for i in marked])
        order = np.array([*rest, *marked])
        numbers = np.empty(len(words), np.int64)
        numbers[order] = len(self.known) + np.arange(len(words))
        places = np.searchsorted(self.known, hashes)
        self.known, self.number = np.insert(self.known, places, hashes), np.insert(self.number, places, numbers)
        self.ids = np.concatenate([self.ids, np.delete(joined, ends), *alone])
        self.sizes = np.concatenate([self.sizes, np.diff(ends, prepend=-1) - 1, np.array([len(x) for x in alone], np.int64)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's offset among them.  A null text has none."""
        if any(pc.any(pc.match_substring(text, token)).as_py() for token in self.special):
            ids = self._plain([x or "" for x in text.to_pylist()])
            return np.concatenate(ids), np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        buffer, ends = text_bytes(text)
        starts, rows = word_bounds(buffer, ends, _KINDS)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        hashes, _ = word_hashes(text, any_case=False, kinds=_KINDS)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        found = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[found] != distinct
        new |= found == len(self.known)
        if new.any():
            at = first[new]
            # A word's bytes run to the next word or row; white space among them doesn't matter.
            stops = np.minimum(np.append(starts[1:], len(buffer))[at], ends[np.searchsorted(ends, starts[at], "right")])
            self._learn(buffer, starts[at], stops, distinct[new])
            found = np.searchsorted(self.known, distinct)
        word = self.number[found][place]
        sizes = self.sizes[word]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[word] - offsets[:-1], sizes)
        return self.ids[at], offsets[rows]


def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker and file.

    Functions reach a worker anew with each task, so what it keeps between tasks is in a module of its own.
    """
    kept = sys.modules.setdefault("tillstream_word_tokens", types.ModuleType("tillstream_word_tokens")).__dict__
    if path not in kept:
        kept[path] = WordTokens(path)
    return kept[path]
