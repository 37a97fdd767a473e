"""Byte-pair encoding of words with a deterministic automaton.

The automaton reads tokens; a word's encoding is the one path whose labels
spell it.  It starts with a single state that loops on every byte and grows by
one gadget per merge (u, v) -> w, in order (Berglund, Martens and van der Merwe,
2024): wherever u and then v can be read there is now an arc w to a copy of the
state behind v, and the state behind u loses its arc v.  The copies are kept
copy-on-write: a state is its original as of the merge that made it, and what it
lost since.  So the tables hold a few numbers per merge, and whether one token
may follow another is read off them for many pairs at once.

Files are those of the ``tokenizers`` library: byte-level BPE with an end-of-word
suffix, NFC, lower case, and a split into letters, single digits and the rest.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

from changefeed.llm.hashing import RunningHash, chunks

#: Words kept with their ids between chunks, per Python worker.
KEPT_WORDS = 400_000
_END = np.uint64(0x5851F42D4C957F2D)
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(kind, lower case, UTF-8 length) by code point."""
    points = np.arange(0x110000)
    kind = np.full(len(points), _OTHER, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    for k, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, text):
            kind[m.start() : m.end()] = k
    lower = points.astype(np.uint32)
    for c in text:
        if len(s := c.lower()) == 1 and s != c:
            lower[ord(c)] = ord(s)
    return kind, lower, (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.uint8)


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Automaton:
    """States and arcs are tokens: the state after reading a token is named by it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        ids = vocab | self.specials
        self.labels = [""] * (max(ids.values()) + 1)
        for name, i in ids.items():
            self.labels[i] = name
        byte_of = {c: b for b, c in enumerate(_byte_names())}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([(vocab[u], vocab[v], vocab[u + v]) for u, v in merges], np.int64).reshape(-1, 3)
        n, never = len(self.labels), len(merges)
        # The gadget of merge k makes arc w where arc u was, and state w out of state v, both as of k.
        self.arc_from, self.state_from, self.made = np.full(n, -1), np.full(n, -1), np.full(n, never)
        made = np.arange(never)
        self.arc_from[pairs[:, 2]], self.state_from[pairs[:, 2]], self.made[pairs[:, 2]] = pairs[:, 0], pairs[:, 1], made
        lost = (pairs[:, 0] << 32) | pairs[:, 1]
        order = np.argsort(lost)
        self.lost, self.lost_at = np.r_[lost[order], np.iinfo(np.int64).max], np.r_[made[order], never]

        names, keys, found = [], [], []
        for name, i in vocab.items():
            if name in self.specials:
                continue
            ends = name.endswith(suffix) and len(name) > len(suffix)
            names.append(bytes(byte_of[c] for c in (name[: -len(suffix)] if ends else name)))
            keys.append(ends)
            found.append(i)
        lengths = np.array([*map(len, names)])
        ends = np.cumsum(lengths)
        hashes = RunningHash(np.frombuffer(b"".join(names), np.uint8)).of(ends - lengths, ends) ^ (np.array(keys) * _END)
        order = np.argsort(hashes)
        self.hashes, self.tokens, self.longest = np.r_[hashes[order], np.uint64(2**64 - 1)], np.r_[np.array(found)[order], -1], int(lengths.max())
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(hashes >> np.uint64(42)).astype(np.int64)] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_at, self.known_ids = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, np.uint32)

    def may_follow(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Is there an arc ``token`` out of ``state``?  State -1 is the start, which has all arcs."""
        free = np.ones(len(state), bool)
        rows, before, until = np.flatnonzero(state >= 0), state[state >= 0], np.full(int((state >= 0).sum()), len(self.lost))
        while len(rows):
            at, arc, since = rows, token[rows], np.full(len(rows), len(self.lost))
            x, limit = before, until
            while len(at):
                key = (x << 32) | arc
                i = np.searchsorted(self.lost, key)
                hit = (self.lost[i] == key) & (self.lost_at[i] < limit) & (self.lost_at[i] <= since)
                free[at[hit]] = False
                on = ~hit & (self.arc_from[arc] >= 0)
                at, x, limit, arc, since = at[on], x[on], limit[on], self.arc_from[arc[on]], self.made[arc[on]]
            on = free[rows] & (self.state_from[before] >= 0)
            rows, before, until = rows[on], self.state_from[before[on]], self.made[before[on]]
        return free

    def _arcs(self, hashes: RunningHash, start: np.ndarray, end: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The token spelled by each stretch of bytes, or -1; ``last`` tells whether it ends its word."""
        h = hashes.of(start, end) ^ (last * _END)
        out = np.full(len(h), -1)
        near = np.flatnonzero(self.maybe[(h >> np.uint64(42)).astype(np.int64)])
        i = np.searchsorted(self.hashes, h[near])
        out[near] = np.where(self.hashes[i] == h[near], self.tokens[i], -1)
        return out

    def _paths(self, hashes: RunningHash, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many for each word) of the words at ``start`` to ``end``."""
        order = np.argsort(start - end, kind="stable")
        size = (end - start)[order]
        base = np.cumsum(size + 1) - size - 1
        state = np.full(int((size + 1).sum()), -2)  # the token that ends at each place of each word
        state[base] = -1
        step = np.zeros(len(state), np.int64)
        for i in range(1, int(size.max(initial=0)) + 1):
            open_ = np.arange(np.searchsorted(-size, -i, side="right"))
            for length in range(min(i, self.longest), 0, -1):
                if not len(open_):
                    break
                at = start[order[open_]] + i
                token = self._arcs(hashes, at - length, at, size[open_] == i)
                hit = np.flatnonzero(token >= 0)
                hit = hit[state[base[open_[hit]] + i - length] > -2]
                hit = hit[self.may_follow(state[base[open_[hit]] + i - length], token[hit])]
                place = base[open_[hit]] + i
                state[place], step[place] = token[hit], length
                open_ = np.delete(open_, hit)
        # Walk back from the ends, then turn the labels round.
        at, word = base + size, np.arange(len(size))
        tokens, words = [], []
        while len(at):
            tokens.append(state[at])
            words.append(word)
            at = at - step[at]
            going = state[at] != -1
            at, word = at[going], word[going]
        if not tokens:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        word, rank = order[np.concatenate(words)], np.repeat(np.arange(len(tokens)), [*map(len, tokens)])
        return np.concatenate(tokens)[np.lexsort((-rank, word))].astype(np.uint32), np.bincount(word, minlength=len(start))

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, how many for each) of texts without special tokens."""
        kind_of, lower, width = _characters()
        texts = [(t if t.isascii() else unicodedata.normalize("NFC", t).replace("\u0130", "i\u0307")) for t in texts]
        points = lower[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)]
        kind = kind_of[points]
        edge = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER), True]
        # An apostrophe that starts a token takes s, t, m, d, re, ve or ll with it.
        for i in np.flatnonzero((points == 39) & edge[:-1]).tolist():
            tail = "".join(map(chr, points[i + 1 : i + 3]))
            n = 1 if tail[0] in "stmd" else 2 if tail in ("re", "ve", "ll") else 0
            if n:
                edge[i + 1 : i + n + 1] = False
                edge[i + n + 1] = True
        cuts = np.flatnonzero(edge)
        cuts, stops = cuts[:-1][kind[cuts[:-1]] != _SPACE], cuts[1:][kind[cuts[:-1]] != _SPACE]
        of_text = np.searchsorted(cuts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
        offset = np.r_[0, np.cumsum(width[points], dtype=np.int64)]
        start, end = offset[cuts], offset[stops]
        hashes = RunningHash(np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8))
        words, first, which = np.unique(hashes.of(start, end), return_index=True, return_inverse=True)

        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = ~np.isin(words, self.known, assume_unique=True)
        ids, count = self._paths(hashes, start[first[new]], end[first[new]])
        stop = np.cumsum(count) + len(self.known_ids)
        known, spans = np.r_[self.known, words[new]], np.r_[self.known_at, np.c_[stop - count, count]]
        order = np.argsort(known, kind="stable")
        self.known, self.known_at, self.known_ids = known[order], spans[order], np.r_[self.known_ids, ids]

        begin, count = self.known_at[np.searchsorted(self.known, words)][which].T
        stop = np.r_[0, np.cumsum(count)]
        out = self.known_ids[np.repeat(begin - stop[:-1], count) + np.arange(stop[-1])]
        return out, np.diff(stop[of_text])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; special tokens written in a text count as such."""
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        for _, part in chunks([t.encode() for t in texts]):
            part = [t.decode() for t in part]
            split = [special.split(t) if special and any(s in t for s in self.specials) else [t] for t in part]
            ids, counts = self._encode_plain([x for pieces in split for x in pieces[::2]])
            runs = iter(np.split(ids, np.cumsum(counts)[:-1]))
            for pieces in split:
                if len(pieces) == 1:
                    yield next(runs)
                else:
                    yield np.concatenate([np.array([self.specials[x]], np.uint32) if k % 2 else next(runs) for k, x in enumerate(pieces)])

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs read, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> Automaton:
    """The automaton of a vocabulary file, compiled once per process."""
    return Automaton(path)
