"""A compact trie of word triples: Elias-Fano levels and quantised probabilities."""

from __future__ import annotations

import numpy as np

#: Probabilities are stored as -log10 in steps of 1 / STEPS.
STEPS = 2048
SYMBOL_BITS = 33
BLOCK = 4096
#: Places that are scored at once; only the part of each level below their words is read.
PLACES_AT_ONCE = 1 << 17


def backoff(count: np.ndarray) -> np.ndarray:
    """Share of a context's probability left to unseen successors, by how often the context was seen."""
    return 0.8 * np.maximum(count, 1.0) ** -0.14


def quantised(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(p) * STEPS), 65535).astype(np.uint16)


class EliasFano:
    """Non-decreasing numbers as low bytes side by side and high parts in unary.

    ``marks`` tell where every ``BLOCK``-th number's high part stands, so any range can be read without the rest.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.low, self.high, self.marks = low, high, marks

    def __len__(self) -> int:
        return len(self.low)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = 0 if not n else max(0, -(-int(int(values[-1]) // max(n, 1)).bit_length() // 8))
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width].copy()
        high = (values.astype(np.uint64) >> np.uint64(8 * width)).astype(np.int64) if width < 8 else np.zeros(n, np.int64)
        places = high + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[places] = 1
        return cls(low, np.packbits(bits), np.r_[places[::BLOCK], len(bits)])

    def read(self, begin: int, end: int) -> np.ndarray:
        """The numbers from position ``begin`` up to ``end``."""
        if end <= begin:
            return np.zeros(0, dtype=np.int64)
        block = begin // BLOCK
        first, last = int(self.marks[block]), int(self.marks[(end - 1) // BLOCK + 1])
        places = np.flatnonzero(np.unpackbits(self.high[first // 8 : last // 8 + 1])) + first // 8 * 8
        places = places[np.searchsorted(places, first) :][begin - block * BLOCK : end - block * BLOCK]
        width = self.low.shape[1]
        raw = np.zeros((end - begin, 8), dtype=np.uint8)
        raw[:, :width] = self.low[begin:end]
        high = (places - np.arange(begin, end)).astype(np.uint64)
        return (raw.view("<u8").ravel() | (high << np.uint64(8 * width) if width < 8 else high)).astype(np.int64)


class NgramTrie:
    """Words, their successors, and successors after each preceding word.

    ``successors`` are global numbers that rise with the word, so one sequence holds all of
    them; ``pointers`` tell where a word's successors begin. ``contexts`` (a word after a preceding one) and
    ``triples`` are kept alike, each with its pointers. In ``triples``, a successor is not a word again but its position
    among the successors of the shorter context. A search reads a level only between the pointers of what it is below.
    """

    NAMES = ("words", "pointers", "successors", "context_pointers", "contexts", "triple_pointers", "triples")

    def __init__(self, levels: dict[str, np.ndarray]):
        self.levels = levels

    @classmethod
    def build(cls, word: np.ndarray, before: np.ndarray, after: np.ndarray) -> NgramTrie:
        """From equally long arrays of training places: word number, previous symbol, next symbol."""
        words, total = np.unique(word, return_counts=True)
        at = np.searchsorted(words, word)
        pairs, pair_of, pair_count = np.unique(at << SYMBOL_BITS | after, return_inverse=True, return_counts=True)
        pointers = np.searchsorted(pairs, np.arange(len(words) + 1) << SYMBOL_BITS)
        contexts, context_of, context_count = np.unique(at << SYMBOL_BITS | before, return_inverse=True, return_counts=True)
        rank = pair_of - pointers[at]
        most = int(rank.max()) + 1 if len(rank) else 1
        triples, triple_count = np.unique(context_of * most + rank, return_counts=True)
        word_total, context_total = total[pairs >> SYMBOL_BITS], context_count[triples // most]
        levels = {
            "most": np.array([most]),
            "pair_p": quantised((1 - backoff(word_total)) * pair_count / np.maximum(word_total, 1)),
            "triple_p": quantised((1 - backoff(context_total)) * triple_count / np.maximum(context_total, 1)),
            "context_b": quantised(backoff(context_count)),
            "word_count": total,
        }
        context_pointers = np.searchsorted(contexts, np.arange(len(words) + 1) << SYMBOL_BITS)
        triple_pointers = np.searchsorted(triples, np.arange(len(contexts) + 1) * most)
        for name, values in zip(cls.NAMES, (words, pointers, pairs, context_pointers, contexts, triple_pointers, triples)):
            code = EliasFano.encode(values)
            levels |= {f"{name}_low": code.low, f"{name}_high": code.high, f"{name}_marks": code.marks}
        return cls(levels)

    def save(self, path: str) -> None:
        """One file per level under the name ``path``; ``load`` maps them without reading."""
        for name, values in self.levels.items():
            np.save(f"{path}.{name}.npy", values)

    @classmethod
    def load(cls, path: str) -> NgramTrie:
        names = ["most", "pair_p", "triple_p", "context_b", "word_count"] + [f"{n}_{p}" for n in cls.NAMES for p in ("low", "high", "marks")]
        return cls({n: np.load(f"{path}.{n}.npy", mmap_mode="r") for n in names})

    def _level(self, name: str) -> EliasFano:
        return EliasFano(*(self.levels[f"{name}_{part}"] for part in ("low", "high", "marks")))

    def score(
        self, word: np.ndarray, before: np.ndarray, after: np.ndarray, count: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each place: log10 of the part that (before, word) decides, and of the part that the
        word alone decides.

        If the triple was seen, the first part is its probability and the second is 0. Else
        the first is the context's share for unseen successors, and the second the pair's
        probability or again the share for unseen ones. ``count`` replaces the word's own number
        of places where the trie holds only some of them.
        """

        first, second = np.zeros(len(word)), np.zeros(len(word))
        if len(self.levels["word_count"]):
            words = self._level("words")
            words = words.read(0, len(words))
            for i in range(0, len(word), PLACES_AT_ONCE):
                part = slice(i, i + PLACES_AT_ONCE)
                own = None if count is None else count[part]
                first[part], second[part] = self._score_part(words, word[part], before[part], after[part], own)
        return first, second

    def _below(self, pointers: str, level: str, parents: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each asked number is in a level, whether it is there, and where its parent's part of the level begins."""
        least, most = int(parents.min()), int(parents.max())
        begins = self._level(pointers).read(least, most + 2)
        values = self._level(level).read(int(begins[0]), int(begins[-1]))
        at, found = _find(values, asked)
        return at + begins[0], found, begins[parents - least]

    def _score_part(
        self, words: np.ndarray, word: np.ndarray, before: np.ndarray, after: np.ndarray, count: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        v, most = self.levels, int(self.levels["most"][0])
        at, known = _find(words, word)
        pair, has_pair, begins = self._below("pointers", "successors", at, at << SYMBOL_BITS | after)
        context, has_context, _ = self._below("context_pointers", "contexts", at, at << SYMBOL_BITS | before)
        context = np.minimum(context, len(v["context_b"]) - 1)
        pair = np.minimum(pair, len(v["pair_p"]) - 1)
        triple, has_triple, _ = self._below("triple_pointers", "triples", context, context * most + pair - begins)
        triple = np.minimum(triple, len(v["triple_p"]) - 1)
        has_pair &= known
        has_context &= known
        has_triple &= has_pair & has_context
        seen = np.where(known, v["word_count"][at], 0) if count is None else count
        first = np.where(has_triple, v["triple_p"][triple] / -STEPS, np.where(has_context, v["context_b"][context] / -STEPS, 0.0))
        pair_p = v["pair_p"][pair] / -STEPS
        if count is not None:
            own = np.where(known, v["word_count"][at], 1)
            pair_p = pair_p + np.log10((1 - backoff(seen)) / (1 - backoff(own)) * own / np.maximum(seen, 1))
        second = np.where(has_triple, 0.0, np.where(has_pair, pair_p, np.where(seen > 0, np.log10(backoff(seen)), 0.0)))
        return first, second


def _find(values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    i = np.minimum(np.searchsorted(values, asked), max(len(values) - 1, 0))
    return i, (values[i] == asked) if len(values) else np.zeros(len(asked), bool)
