"""Encode texts with the tokenizers library, meeting each word only once.

Where no token reaches across the gap before a space, a text's ids are the ids of its
words, one after another. Texts repeat most of their words, so a memory of them saves most
of the work. Where the tokenizer splits words from punctuation anyway, they are remembered
apart. Texts with runs of spaces, or with what a token across a gap stands for, are encoded
as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
from tokenizers import Tokenizer

from transitlake.llm.hashing import span_hashes

#: Words to remember at most; beyond that, the memory starts anew.
REMEMBERED = 300_000

#: Characters of the texts that are looked up together.
AT_ONCE = 1_000_000

#: New words that are encoded as one text.
JOINED = 50

_SPACE, _NEWLINE = 32, 10
_OPENING = np.uint64(0x5851F42D4C957F2D)  # tells a word without a space before it from the same word after one

_bytes = np.arange(256)
_LETTERS = (_bytes | 32 >= ord("a")) & (_bytes | 32 <= ord("z")) & (_bytes < 128)
_MARKS = np.isin(_bytes, list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))  # no apostrophe: it may belong to the letters after it


class WordEncoder:
    """Turns texts into little-endian token ids of `dtype`.

    `words` encodes what starts with a space, whose first token then starts with `mark`;
    `whole` encodes texts from their start. `opened` says that a text's start counts as if a
    space stood there, and so does `mark` in a text. `punctuated` says that the tokenizer first
    splits a text into runs of letters and of other characters, and writes letters as they are;
    otherwise the model sees each word whole. `crossing` lists what tokens with a space between
    other characters stand for.

    A word is remembered by its 64-bit hash. That two remembered words share one is as likely as
    one in a hundred million.
    """

    def __init__(
        self,
        words: Tokenizer,
        whole: Tokenizer,
        mark: str,
        dtype: str,
        opened: bool = False,
        splittable: bool = True,
        punctuated: bool = False,
        crossing: Sequence[str] = (),
    ):
        self.words, self.whole, self.dtype, self.opened, self.splittable = words, whole, dtype, opened, splittable
        self.model, self.punctuated, self.crossing = words.model, punctuated, crossing
        self.mark = mark
        self.opens = np.zeros(1 + max(words.get_vocab().values()), bool)
        self.opens[[i for token, i in words.get_vocab().items() if token.startswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        self.memory: dict[int, int] = {}  # by hash: where the word's ids start in `known`, times 2**20, plus their count
        self.known, self.filled = np.zeros(1 << 20, self.dtype), 0

    def _ids(self, tokenizer: Tokenizer, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, hashes: Sequence[int], ids: np.ndarray, starts: np.ndarray) -> None:
        """Keep words whose ids start at `starts` in `ids`."""
        while self.filled + len(ids) > len(self.known):
            self.known = np.append(self.known, np.zeros_like(self.known))
        self.known[self.filled : self.filled + len(ids)] = ids
        counts = np.diff(starts, append=len(ids))
        self.memory.update(zip(hashes, (((starts + self.filled) << 20) + counts).tolist(), strict=True))
        self.filled += len(ids)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Encode words after a space, many at once; where they can't be told apart, one by one."""
        groups = [slice(i, i + JOINED) for i in range(0, len(words), JOINED)]
        joined = self._ids(self.words, ["".join(f" {w}" for w in words[g]) for g in groups])
        for group, ids in zip(groups, joined, strict=True):
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(words[group]) and starts[0] == 0 and "" not in words[group]:
                self._remember(hashes[group], ids, starts)
            else:
                self._learn_apart(self.words, hashes[group], [f" {w}" for w in words[group]])

    def _learn_apart(self, tokenizer: Tokenizer, hashes: list[int], texts: list[str]) -> None:
        ids = self._ids(tokenizer, texts)
        starts = np.cumsum([0, *map(len, ids)])[:-1]
        self._remember(hashes, np.concatenate([*ids, np.zeros(0, self.dtype)]), starts)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        plain = [i for i, t in enumerate(texts) if self._is_plain(t)]
        rest = sorted(set(range(len(texts))) - set(plain))
        out = dict(zip(rest, (i.tobytes() for i in self._ids(self.whole, [texts[i] for i in rest])), strict=True))
        start, size = 0, 0
        for at, i in enumerate(plain, 1):
            size += len(texts[i])
            if size >= AT_ONCE or at == len(plain):
                out.update(zip(plain[start:at], self._encode([texts[i] for i in plain[start:at]]), strict=True))
                start, size = at, 0
        return [out[i] for i in range(len(texts))]

    def _is_plain(self, text: str) -> bool:
        """Whether the text's ids are those of its words."""
        opening = self.opened and (text[:1] in ("", " ") or self.mark in text)
        crossed = any(c in text for c in self.crossing)
        return self.splittable and "  " not in text and len(text) < 1 << 20 and not opening and not crossed

    def _parts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the parts of a text start and end, and which of them have no space before them."""
        gaps = np.flatnonzero(data == _SPACE)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        if not self.punctuated:
            return starts, ends, np.zeros(len(starts), bool)
        before, after = data[:-1], data[1:]
        letter = _LETTERS[before]
        cuts = np.flatnonzero((letter & _MARKS[after]) | ((letter | _MARKS[before]) & (after == _NEWLINE))) + 1
        bare = np.append(np.zeros(len(starts), bool), np.ones(len(cuts), bool))
        starts = np.append(starts, cuts)
        order = np.argsort(starts, kind="stable")
        return starts[order], np.sort(np.append(ends, cuts)), bare[order]

    def _learn_all(self, hashes: list[int], words: list[str], bare: list[bool]) -> None:
        """Encode words that are not remembered yet."""
        rest, inner, ids, starts, direct = [], [], [], [], []
        for item in zip(hashes, words, bare, strict=True):
            known, word, alone = item
            if self.punctuated and not (word.isascii() and word.isalpha()):
                (rest if alone else inner).append(item)
                continue
            direct.append(known)
            starts.append(len(ids))
            ids += [token.id for token in self.model.tokenize(word if alone else self.mark + word)]
        self._remember(direct, np.array(ids, self.dtype), np.array(starts, np.int64))
        self._learn([i[0] for i in inner], [i[1] for i in inner])
        self._learn_apart(self.whole, [i[0] for i in rest], [i[1] for i in rest])

    def _encode(self, texts: list[str]) -> list[bytes]:
        raw = " ".join(texts).encode("utf-8", "surrogatepass")
        data = np.frombuffer(raw, np.uint8)
        starts, ends, bare = self._parts(data)
        after_space = np.flatnonzero(~bare)
        firsts = np.append(after_space, len(starts))[np.cumsum([0, *(t.count(" ") + 1 for t in texts)])]
        if not self.opened:
            bare[firsts[:-1]] = True
        hashes = span_hashes(data, starts, ends)
        hashes[bare] ^= _OPENING
        distinct, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        listed = distinct.tolist()
        if len(self.memory) > REMEMBERED:
            self._forget()
        places = np.fromiter(map(self.memory.get, listed, repeat(-1)), np.int64, len(listed))
        new = np.flatnonzero(places < 0)
        shown = example[new]
        words = [raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(starts[shown].tolist(), ends[shown].tolist(), strict=True)]
        hashes = distinct[new].tolist()
        self._learn_all(hashes, words, bare[shown].tolist())
        places[new] = np.fromiter(map(self.memory.__getitem__, hashes), np.int64, len(hashes))
        places = places[number]
        counts = places & ((1 << 20) - 1)
        sums = np.append(0, np.cumsum(counts))
        ids = self.known[np.repeat((places >> 20) - sums[:-1], counts) + np.arange(sums[-1])]
        cuts = sums[firsts].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
