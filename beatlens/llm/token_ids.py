"""Token ids of whole texts with a ``tokenizers`` file, each distinct word encoded once.

The pre-tokenizers in use never join what stands before white space with what
follows it, so a text may be cut before every run of white space and the
pieces encoded on their own. Words repeat, so a worker remembers their ids.
Texts with white space beyond ASCII are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat
from string import punctuation

import numpy as np

# A run of white space and the word behind it; at the end of a text white space alone.
PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Where white space follows white space, a text can't simply be cut before each space and line break.
LONG_SPACE = re.compile(r"[ \t-\r][ \t-\r]")
# White space that only some engines know, and the mark of pieces without a space before them.
UNUSUAL = re.compile("[\x00\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")
# Beyond this many pieces a worker forgets the half that it used least.
REMEMBERED_PIECES = 300_000


def pieces_of(text: str) -> list[str]:
    """Pieces that can be encoded on their own. The space before a piece is left out; ``\\0`` marks one without it."""
    if LONG_SPACE.search(text):
        return [p[1:] if p[0] == " " else "\0" + p for p in PIECE.findall(text)]
    own = text.replace("\n", " \0\n").split(" ")
    own[0] = "\0" + own[0]
    return own


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        # Vocabularies mark where a word ends, or else the space or line break before it.
        self.last = np.array([t.endswith("</w>") for t in tokens])
        self.first = {gap: np.array([t.startswith(mark) for t in tokens]) for gap, mark in ((" ", "\u0120"), ("\n", "\u010a"))}
        # "Word" and "word" have the same ids where case is folded.
        self.folds_case = self.ids_of(["Word"]) == self.ids_of(["word"])
        # A line break may count as a space.
        self.breaks_are_spaces = self.ids_of(["\nword"]) == self.ids_of([" word"])
        self.known: dict[str, int] = {}  # numbers of remembered pieces
        self.ids = np.zeros(1 << 20, np.uint32)
        self.remembered = remembered
        self.begin = np.zeros(remembered + 1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of_words(self, words: list[str], gap: str = " ") -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, each after ``gap``, and their lengths: encoded together and cut at the marks."""
        flat, lengths = [], []
        for begin in range(0, len(words), 1000):
            some = words[begin : begin + 1000]
            ids = np.array(self.ids_of([gap + gap.join(some)])[0], np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1 if self.last.any() else np.append(np.flatnonzero(self.first[gap][ids]), len(ids))[1:]
            if len(ends) != len(some):
                each = self.ids_of([gap + word for word in some])
                ids, ends = np.array(list(chain.from_iterable(each)), np.uint32), np.cumsum([len(x) for x in each])
            flat.append(ids)
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate([np.zeros(0, np.uint32), *flat]), np.concatenate([np.zeros(0, np.int64), *lengths])

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces. A word with punctuation behind it is put together from both."""
        stems = [p.rstrip(punctuation) for p in pieces]
        tails = [p[len(s) :] for p, s in zip(pieces, stems, strict=True)]
        gap = "\0\n"  # begins a piece that follows a line break
        if self.breaks_are_spaces:
            stems = [s[2:] if s[:2] == gap else s for s in stems]
        if self.folds_case:
            stems = [s.lower() if s.isascii() else s for s in stems]
        words = list({s for s in stems if s.isalpha()})
        after_break = list({s for s in stems if s[:2] == gap and s[2:].isalpha()})
        (flat, own), (more, others) = self.ids_of_words(words), self.ids_of_words([s[2:] for s in after_break], "\n")
        words += after_break
        number = dict(zip(words, range(len(words)), strict=True))
        # Other pieces are encoded whole, as are the different tails; the first tail is empty.
        rest = [p for p, s in zip(pieces, stems, strict=True) if s not in number]
        ends_of = {t: k for k, t in enumerate(dict.fromkeys(["", *tails]))}
        each = self.ids_of([p[1:] if p[:1] == "\0" else " " + p for p in rest] + list(ends_of))
        own = np.concatenate([own, others, np.fromiter(map(len, each), np.int64, len(each))])
        flat = np.concatenate([flat, more, np.fromiter(chain.from_iterable(each), np.uint32)])

        # Each piece takes two stretches of ids: its stem or all of it, and its tail.
        parts = np.empty((len(pieces), 2), np.int64)
        parts[:, 0] = np.fromiter((number.get(s, -1) for s in stems), np.int64, len(stems))
        parts[:, 1] = np.fromiter(map(ends_of.__getitem__, tails), np.int64, len(tails))
        whole = parts[:, 0] < 0
        parts[whole, 0], parts[whole, 1] = len(words) + np.arange(len(rest)), 0
        parts[:, 1] += len(words) + len(rest)
        begins, lengths = (np.cumsum(own) - own)[parts].ravel(), own[parts].ravel()
        ends = np.cumsum(lengths)
        new = flat[np.repeat(begins - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        ends = ends[1::2]

        n, used = len(self.known), int(self.begin[len(self.known)])
        while n + len(pieces) >= len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        while used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(new)] = new
        self.begin[n + 1 : n + 1 + len(pieces)] = used + ends
        self.known.update(zip(pieces, range(n, n + len(pieces)), strict=True))

    def forget(self) -> None:
        """Keep the half of the pieces that was used most; what was used long ago counts less each time."""
        uses = np.append(self.uses, np.zeros(len(self.known) - len(self.uses), np.int64))
        keep = np.sort(np.argsort(-uses, kind="stable")[: len(uses) // 2])
        begin, lengths = self.begin[keep], self.begin[keep + 1] - self.begin[keep]
        ends = np.cumsum(lengths)
        flat = self.ids[np.repeat(begin - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        self.ids[: len(flat)], self.begin[1 : len(keep) + 1], self.uses = flat, ends, uses[keep] // 2
        pieces = list(self.known)
        self.known = {pieces[i]: k for k, i in enumerate(keep.tolist())}

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, ``end_id`` after each; and the bounds of the texts."""
        if len(self.known) > self.remembered:
            self.forget()
        pieces: list[str] = []
        counts, whole = [], {}
        for row, text in enumerate(texts):
            if UNUSUAL.search(text):
                whole[row] = self.tokenizer.encode(text, add_special_tokens=False).ids
                counts.append(0)
            else:
                own = pieces_of(text)
                pieces += own
                counts.append(len(own))
        index = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(new := np.flatnonzero(index < 0)):
            missing = [pieces[i] for i in new.tolist()]
            self.learn(list(dict.fromkeys(missing)))
            index[new] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(missing))
        uses = np.bincount(index, minlength=len(self.known))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        begin, lengths = self.begin[index], self.begin[index + 1] - self.begin[index]
        ends = np.cumsum(lengths)
        flat = self.ids[np.repeat(begin - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        cut = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        parts, bounds = [], [0]
        end = np.array([end_id], np.uint32)
        for row in range(len(texts)):
            own = np.array(whole[row], np.uint32) if row in whole else flat[cut[row] : cut[row + 1]]
            parts += [own, end]
            bounds.append(bounds[-1] + len(own) + 1)
        return np.concatenate(parts) if parts else flat, np.array(bounds)


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED_PIECES) -> Encoder:
    """The worker's encoder for a tokenizer file. ``encoder.cache_clear()`` gives its memory back."""
    return Encoder(path, remembered)
