"""Removing passages that occur elsewhere, by suffix automata of reference shards.

A suffix automaton holds every substring of a shard's reference passages with
its number of occurrences. Streaming a passage through it gives, after each
word, the length of the longest suffix that occurs at least twice; where that
length reaches the threshold, the span is a repeat.

The references grow with the corpus, so no single automaton could be sent to
every task. ``passages`` deals them into shards of bounded size, and each
text's passages visit only the shard that can hold their partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gasaudit.llm.passages import Words, merge_spans, with_repeated_spans
from gasaudit.llm.tables import free_name

SEED_WORDS = 6
PIECES_PER_SHARD = 3000


class SuffixAutomaton:
    """All substrings of some word sequences, with how often each occurs."""

    def __init__(self, sequences: list[list[bytes]], copies: np.ndarray):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        self.count = [0]
        for words, n in zip(sequences, copies.tolist()):
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.count[state] += n
        order = np.argsort(-np.array(self.size), kind="stable").tolist()
        link, count = self.link, self.count
        for state in order[:-1]:
            count[link[state]] += count[state]

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for its shorter substrings, which end elsewhere too."""
        nexts = self.next
        clone = len(nexts)
        nexts.append(nexts[target].copy())
        self.size.append(self.size[state] + 1)
        self.link.append(self.link[target])
        self.count.append(0)
        self.link[target] = clone
        while state >= 0 and nexts[state].get(word) == target:
            nexts[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        nexts, link, size = self.next, self.link, self.size
        target = nexts[state].get(word)
        if target is not None:
            return target if size[target] == size[state] + 1 else self._split(state, word, target)
        new = len(nexts)
        nexts.append({})
        size.append(size[state] + 1)
        link.append(0)
        self.count.append(0)
        while state >= 0 and word not in nexts[state]:
            nexts[state][word] = new
            state = link[state]
        if state >= 0:
            target = nexts[state][word]
            link[new] = target if size[target] == size[state] + 1 else self._split(state, word, target)
        return new

    def repeated(self, words: list[bytes], least: int) -> np.ndarray:
        """Merged (begin, end) of the substrings of ``least`` words or more that occur at least twice."""
        nexts, link, size, count = self.next, self.link, self.size, self.count
        state = length = 0
        spans: list[list[int]] = []
        for end, word in enumerate(words, 1):
            while True:
                target = nexts[state].get(word)
                if target is not None and count[target] > 1:
                    state = target
                    length += 1
                    break
                if state == 0:
                    length = 0
                    break
                state = link[state]
                length = size[state]
            if length >= least:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                    spans[-1][0] = min(spans[-1][0], end - length)
                else:
                    spans.append([end - length, end])
        return np.array(spans, dtype=np.int64).reshape(-1, 2)


def match_shard(contents: list[bytes], copies: np.ndarray, least: int) -> list[np.ndarray]:
    """Repeated spans of each passage among all passages of the shard."""
    sequences = [c.split(b" ") for c in contents]
    automaton = SuffixAutomaton(sequences, copies)
    return [automaton.repeated(words, least) for words in sequences]


def remove_repeated_passages(docs: DataFrame, text: str = "text", least: int = 35) -> DataFrame:
    """Texts without the words covered by a passage of ``least`` words that occurs anywhere else.

    Words lie between ASCII white space. Matches do not cross documents; every
    occurrence goes, the first included, and passages are judged on the input. Adds
    ``n_words``, ``n_removed`` and ``kept_words``, the remaining words joined by one
    space, and ``cleaned``: the text with removed spans cut out and all other
    characters, line breaks included, as they were (null stays null). Null and empty
    texts have no words. Rows that repeat are each other's repeats. Extra columns stay;
    a result name that is taken gets an underscore.
    """
    unit = Words()
    spanned, spans = with_repeated_spans(docs, text, unit, least, SEED_WORDS, PIECES_PER_SHARD, match_shard)
    names = [free_name(docs, c) for c in ("n_words", "n_removed", "kept_words", "cleaned")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [remove_words(t, s, unit) for t, s in zip(batch[text], batch.pop(spans))]
            for i, name in enumerate(names):
                batch[name] = pd.Series([r[i] for r in rows], index=batch.index, dtype=object if i > 1 else "int64")
            yield batch

    return spanned.mapInPandas(
        clean, f"{schema}, `{names[0]}` long, `{names[1]}` long, `{names[2]}` string, `{names[3]}` string"
    )


def remove_words(text: str | None, spans: np.ndarray | None, unit: Words) -> tuple[int, int, str, str | None]:
    """Word counts, kept words and the text without the spanned words."""
    words = unit.split(text)
    if spans is None or not len(spans):
        return len(words), 0, b" ".join(words).decode(), text
    merged = merge_spans(np.asarray(spans, dtype=np.int64).reshape(-1, 2))
    raw = text.encode()
    kept, cleaned, at, place = [], [], 0, 0
    for begin, end in [*merged.tolist(), [len(words), len(words)]]:
        kept += words[at:begin]
        start = place
        for word in words[at:begin]:
            place = raw.index(word, place) + len(word)
        cleaned.append(raw[start:place])
        for word in words[begin:end]:
            place = raw.index(word, place) + len(word)
        at = end
    cleaned.append(raw[place:])
    removed = int((merged[:, 1] - merged[:, 0]).sum())
    return len(words), removed, b" ".join(kept).decode(), b"".join(cleaned).decode()
