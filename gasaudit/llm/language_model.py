"""Scoring texts with a language model learnt from the corpus.

The model grows with the corpus, so it is never in one place. Every token is sent once, with
its neighbours, to the shard of its word. There all counts of the word and of what
precedes and follows it are whole: the shard builds its part of the trie from the
training tokens, and adds up what each document's tokens contribute:

- as context, the word decides how likely its successor is;
- as a word unseen after its predecessor, its own frequency counts.

Very frequent words are split in two ways, by what precedes and by what follows them; each
part decides only what it has all counts for.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryDirectory

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.ngram_trie import NgramTrie
from gasaudit.llm.passages import mix
from gasaudit.llm.tables import written

START, END = 1, 2
TOKENS_PER_SHARD = 1_000_000
TOKENS_AT_ONCE, DOCS_AT_ONCE = 1 << 20, 60_000
#: So many most frequent words travel as two bytes instead of six, and their own frequency is scored where the
#: text is read. This changes what is sent, not the result.
SHORT_CODES = 65_000
FAR = 65_535
WHOLE, BY_BEFORE, BY_AFTER, DOCS = range(4)


def token_codes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bounded runs of texts: first text, token codes with an END after each text, tokens per text."""
    first, words, lengths = 0, [], []
    for i, text in enumerate(texts):
        own = text.encode().lower().split() if text else []
        words += own
        words.append(b"")
        lengths.append(len(own) + 1)
        if len(words) >= TOKENS_AT_ONCE or len(lengths) >= DOCS_AT_ONCE or i == len(texts) - 1:
            flat = np.empty(len(words), dtype=object)
            flat[:] = words
            codes = pd.util.hash_array(flat, categorize=False).view(np.int64)
            codes[np.cumsum(lengths) - 1] = END
            yield first, codes, np.array(lengths)
            first, words, lengths = i + 1, [], []


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """(``code``, ``n``) of every distinct token."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, codes, _ in token_codes(batch[text].tolist()):
                code, n = np.unique(codes, return_counts=True)
                yield pd.DataFrame({"code": code, "n": n})

    return docs.select(text).mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def pack_places(places: np.ndarray, size: int) -> bytes:
    """Ascending places below ``size``, as a list or as one bit per possible place, whichever is shorter."""
    if 2 * len(places) < (size + 7) // 8:
        return b"L" + places.astype(np.uint16).tobytes()
    present = np.zeros(size, dtype=bool)
    present[places] = True
    return b"B" + np.packbits(present).tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    if packed[:1] == b"L":
        return np.frombuffer(packed, np.uint16, offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))


def score_documents(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probability of every text, by a model of the documents where ``learn`` is true.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end per text. Returns ``doc_id``
    (a whole number), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single
    tokens with one added to every count) and ``score``: the chance of each token after the two before it,
    backing off to shorter contexts; words never seen share the chance of those seen once. Null texts count as
    empty. Rows that repeat appear as often. Without any training document every token is unknown.
    """
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.col(text).cast("string").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    counts = written(count_tokens(rows.filter("learn"), "text"))
    n, kinds, once = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long"))).first())
    frequent = sorted(tuple(r) for r in counts.orderBy(F.desc("n"), "code").limit(SHORT_CODES).select("code", "n").collect())
    short, short_counts = (np.array([r[i] for r in frequent], dtype=np.int64) for i in (0, 1))
    common = dict(counts.filter(F.col("n") > TOKENS_PER_SHARD // 4).select("code", "n").collect())
    if END in common:
        common[START] = common[END]
    common_codes = np.array(sorted(common), dtype=np.int64)
    common_counts = np.array([common[c] for c in sorted(common)], dtype=np.int64)
    shards = 1 + n // TOKENS_PER_SHARD
    unseen = max(once, 1) / max(n, 1) if kinds else 1.0

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, trains = batch["id"].to_numpy(), batch["learn"].to_numpy(dtype=bool)
            for first, codes, lengths in token_codes(batch["text"].tolist()):
                chunk += 1
                mine = slice(first, first + len(lengths))
                yield pack(chunk, codes, lengths, ids[mine], trains[mine])

    def pack(chunk: int, codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray, trains: np.ndarray) -> pd.DataFrame:
        doc = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        place = np.minimum(np.searchsorted(short, codes), max(len(short) - 1, 0))
        is_short = short[place] == codes if len(short) else np.zeros(len(codes), dtype=bool)
        near = np.where(is_short, place + 1, FAR).astype(np.uint16)
        own_base = np.log10((short_counts[place[is_short]] + 1) / (n + kinds + 1))
        base = np.bincount(doc[is_short], weights=own_base, minlength=len(lengths)).astype(np.float64)
        known = np.bincount(doc[is_short], minlength=len(lengths)).astype(np.uint32)
        far = (codes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)

        def beside(values: np.ndarray, step: int) -> np.ndarray:
            """Each token's neighbour, 0 beyond the text."""
            out = np.zeros_like(values)
            if step > 0:
                out[:-1] = values[1:]
                out[np.cumsum(lengths) - 1] = 0
            else:
                out[1:] = values[:-1]
                out[starts] = 0
            return out

        # One more place per text: its start, which only serves as context of the first token.
        zero16, zero32 = np.zeros(len(lengths), np.uint16), np.zeros(len(lengths), np.uint32)
        columns = {
            "word": np.r_[codes, np.full(len(lengths), START)],
            "doc": np.r_[doc, np.arange(len(lengths))].astype(np.uint16),
            "before": np.r_[beside(near, -1), zero16],
            "before_far": np.r_[beside(far, -1), zero32],
            "after": np.r_[beside(near, 1), near[starts]],
            "after_far": np.r_[beside(far, 1), far[starts]],
        }
        often = np.isin(columns["word"], common_codes)
        part = [(WHOLE, np.flatnonzero(~often))] + ([(k, np.flatnonzero(often)) for k in (BY_BEFORE, BY_AFTER)] if often.any() else [])
        rows = [(chunk % shards, DOCS, chunk, len(lengths), ids.tobytes(), lengths.astype(np.uint32).tobytes(), base.tobytes(), known.tobytes(), b"", b"")]
        for kind, at in part:
            word = columns["word"][at]
            spread = word.view(np.uint64)
            if kind != WHOLE:
                side = "before" if kind == BY_BEFORE else "after"
                symbol = np.where(columns[side][at] == FAR, columns[side + "_far"][at].astype(np.uint64) << np.uint64(16), columns[side][at])
                spread = spread + mix(symbol.astype(np.uint64) + np.uint64(1))
            shard = (mix(spread) % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((word, shard))
            at, word = at[order], word[order]
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            for s in np.flatnonzero(np.diff(ends)):
                own = slice(ends[s], ends[s + 1])
                i = at[own]
                first = np.flatnonzero(np.r_[True, word[own][1:] != word[own][:-1]])
                near_both = np.r_[columns["before"][i], columns["after"][i]]
                far_both = np.r_[columns["before_far"][i], columns["after_far"][i]][near_both == FAR]
                rows.append(
                    (s, kind, chunk, len(lengths), word[own][first].tobytes(), np.diff(np.r_[first, len(i)]).astype(np.uint32).tobytes(),
                     columns["doc"][i].tobytes(), near_both.tobytes(), far_both.tobytes(), np.packbits(trains[columns["doc"][i]]).tobytes())
                )
        return pd.DataFrame(rows, columns=["shard", "kind", "chunk", "size", "words", "runs", "docs", "near", "far", "train"])

    def score_shard(shard: pd.DataFrame) -> pd.DataFrame:
        out, sums = [], {}
        for kind, blobs in shard.groupby("kind"):
            if kind == DOCS:
                for b in blobs.itertuples():
                    out.append((b.chunk, b.words, b.runs, b"", b"", b"", b.docs, b.near))
                continue

            def read(name: str, dtype: type, blobs: pd.DataFrame = blobs) -> list[np.ndarray]:
                return [np.frombuffer(x, dtype) for x in blobs[name]]

            docs_of = read("docs", np.uint16)
            sizes = [len(d) for d in docs_of]
            word = np.concatenate([np.repeat(w, r) for w, r in zip(read("words", np.int64), read("runs", np.uint32))])
            train = np.concatenate([np.unpackbits(t)[:k] for t, k in zip(read("train", np.uint8), sizes)]).astype(bool)
            both = []
            for near, far in zip(read("near", np.uint16), read("far", np.uint32)):
                symbol = near.astype(np.int64)
                symbol[near == FAR] = far.astype(np.int64) | (1 << 32)
                both.append(symbol.reshape(2, -1))
            before, after = np.concatenate(both, axis=1)
            words, number = np.unique(word, return_inverse=True)
            start = np.searchsorted(words, START)
            token = number != start if start < len(words) and words[start] == START else np.ones(len(number), dtype=bool)
            del both, word  # shards are sized by memory
            follows = after > 0
            learnt = train & follows
            with TemporaryDirectory() as folder:
                # The levels are mapped from files of this task, so only what a search reads is in memory.
                NgramTrie.build(number[learnt], before[learnt], after[learnt]).save(f"{folder}/trie")
                trie = NgramTrie.load(f"{folder}/trie")
            if kind == WHOLE:
                total = np.bincount(number[train], minlength=len(words))
            else:
                total = common_counts[np.searchsorted(common_codes, words)]
            count = total[number]
            order = np.argsort(number, kind="stable")
            first, second = np.empty(len(number)), np.empty(len(number))
            first[order], second[order] = trie.score(
                number[order], before[order], after[order], None if kind == WHOLE else count[order]
            )
            score = np.zeros(len(number))
            if kind != BY_AFTER:
                score += np.where(follows, first, 0)
            if kind != BY_BEFORE:
                score += np.where(follows, second, 0)
            base, rare = np.zeros(len(number)), np.zeros(len(number), dtype=bool)
            if kind != BY_AFTER:
                # What a word adds itself: its frequency, where its predecessor never had it as successor.
                seen = np.unique(number[train & token] << 33 | before[train & token])
                asked = number << 33 | before
                place = np.minimum(np.searchsorted(seen, asked), max(len(seen) - 1, 0))
                followed = seen[place] == asked if len(seen) else np.zeros(len(asked), bool)
                single = np.log10(np.where(count > 0, (1 - unseen) * count / max(n, 1), unseen))
                score += np.where(token & ~followed, single, 0)
                rare = token & ~np.isin(words, short)[number]
                base = np.where(rare, np.log10((count + 1) / (n + kinds + 1)), 0)
            at = 0
            for chunk, size, docs in zip(blobs["chunk"], blobs["size"], docs_of):
                own = slice(at, at + len(docs))
                at += len(docs)
                seldom = rare[own]
                sums.setdefault((chunk, size), []).append(
                    (docs, score[own], docs[seldom], base[own][seldom], count[own][seldom] > 0)
                )
        for (chunk, size), parts in sums.items():
            docs, scores, rare_docs, bases, knowns = (np.concatenate(x) for x in zip(*parts))
            present, rare_present = np.unique(docs), np.unique(rare_docs)
            total = np.bincount(docs, weights=scores)[present]
            rare_base = np.bincount(rare_docs, weights=bases, minlength=1)[rare_present]
            rare_known = np.bincount(rare_docs, weights=knowns, minlength=1)[rare_present]
            out.append(
                (chunk, b"", b"", pack_places(present, size), total.astype("<f4").tobytes(), pack_places(rare_present, size),
                 rare_base.astype(np.float64).tobytes(), rare_known.astype(np.uint32).tobytes())
            )
        return pd.DataFrame(out, columns=["chunk", "ids", "tokens", "docs", "score", "rare", "base", "known"])

    def gather(parts: pd.DataFrame) -> pd.DataFrame:
        head = parts[parts["ids"].str.len() > 0].iloc[0]
        ids, tokens = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["tokens"], np.uint32)
        score = np.zeros(len(ids))
        base, known = np.frombuffer(head["base"], np.float64).copy(), np.frombuffer(head["known"], np.uint32).astype(np.int64)
        # In a fixed order, so that reruns add up to the same sums.
        for p in sorted(parts[parts["ids"].str.len() == 0].itertuples(), key=lambda p: (p.docs, p.base, p.score)):
            score[unpack_places(p.docs)] += np.frombuffer(p.score, "<f4")
            rare = unpack_places(p.rare)
            base[rare] += np.frombuffer(p.base, np.float64)
            known[rare] += np.frombuffer(p.known, np.uint32)
        return pd.DataFrame({"id": ids, "n_tokens": tokens.astype(np.int64), "n_known": known, "base_score": base, "score": score})

    binary = "words binary, runs binary, docs binary, near binary, far binary, train binary"
    scored = (
        rows.mapInPandas(deal, f"shard long, kind int, chunk long, size int, {binary}")
        .groupBy("shard")
        .applyInPandas(score_shard, "chunk long, ids binary, tokens binary, docs binary, score binary, rare binary, base binary, known binary")
        .groupBy("chunk")
        .applyInPandas(gather, "id long, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.select(
        F.nullif("id", F.lit(-(1 << 63))).alias(doc_id), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )
