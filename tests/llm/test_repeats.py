"""Repeated passages against a count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from gasaudit.llm import passages
from gasaudit.llm.substring_dedup import match_shard, remove_repeated_passages
from gasaudit.llm.suffix_dedup import match_block, remove_repeated_bytes, sorted_suffixes


def covered(parts, width, copies=None):
    """For each part, which units lie in a window that occurs at least twice."""
    count = Counter()
    for part, n in zip(parts, copies or [1] * len(parts)):
        for i in range(len(part) - width + 1):
            count[tuple(part[i : i + width])] += n
    out = []
    for part in parts:
        mask = [False] * len(part)
        for i in range(len(part) - width + 1):
            if count[tuple(part[i : i + width])] > 1:
                mask[i : i + width] = [True] * width
        out.append(mask)
    return out


def masks(spans, parts):
    out = []
    for found, part in zip(spans, parts):
        mask = [False] * len(part)
        for begin, end in found.tolist():
            mask[begin:end] = [True] * (end - begin)
        out.append(mask)
    return out


def test_words_removed_match_brute_force(docs, texts):
    rows = remove_repeated_passages(docs, least=12).collect()
    parts = [(t[1] or "").encode().split() for t in texts]
    expected = sorted(
        (str(t[0]), len(p), b" ".join(w for w, m in zip(p, mask) if not m).decode())
        for t, p, mask in zip(texts, parts, covered(parts, 12))
    )
    assert sorted((str(r["doc_id"]), r["n_words_"], r["kept_words"]) for r in rows) == expected
    assert all((r["cleaned"] or "").split() == r["kept_words"].split() for r in rows)
    assert {r["N_WORDS"] for r in rows} == {"kept", None}


def test_bytes_removed_match_brute_force(docs, texts):
    rows = remove_repeated_bytes(docs, width=60).collect()
    parts = [(t[1] or "").encode() for t in texts]
    expected = sorted(
        (str(t[0]), len(p), bytes(b for b, m in zip(p, mask) if not m)) for t, p, mask in zip(texts, parts, covered(parts, 60))
    )
    assert sorted((str(r["doc_id"]), r["n_bytes"], bytes(r["kept"])) for r in rows) == expected


def test_frequent_seeds_are_split_without_loss(spark):
    rng = random.Random(2)
    phrase = " ".join("p%d" % i for i in range(9))
    rows = [(i, " ".join(["%d" % rng.randrange(3), phrase, "%d" % rng.randrange(3), "q%d" % i])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spanned, spans = passages.with_repeated_spans(docs, "text", passages.Words(), 11, 6, 8, match_shard)
    parts = [t.split() for _, t in rows]
    found = {r["doc_id"]: passages.merge_spans(np.array(r[spans] or [], dtype=int).reshape(-1, 2)) for r in spanned.collect()}
    assert masks([found[i] for i, _ in rows], parts) == covered(parts, 11)


def test_shards_stay_small_however_many_texts_share_a_passage(spark):
    def match(contents, copies, least):
        assert len(contents) <= 200, len(contents)
        return match_shard(contents, copies, least)

    phrase = " ".join("p%d" % i for i in range(30))
    rows = [(i, f"a{i} b{i} {phrase} c{i} d{i}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spanned, spans = passages.with_repeated_spans(docs, "text", passages.Words(), 11, 6, 40, match)
    found = [passages.merge_spans(np.array(r[spans]).reshape(-1, 2)).tolist() for r in spanned.collect()]
    assert found == [[[2, 32]]] * len(rows)


def test_repeats_far_into_a_long_text(spark):
    rng = np.random.default_rng(3)
    long, passage = (rng.integers(97, 123, n, dtype=np.uint8).tobytes().decode() for n in (passages.CHUNK_UNITS * 17, 500))
    docs = spark.createDataFrame([(0, long + passage), (1, passage + "!")], "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_bytes(docs).collect()}
    assert kept[1] == "!" and kept[0] == long


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh"])
def test_matchers_on_random_strings(alphabet):
    rng = random.Random(len(alphabet))
    parts = [bytes(rng.choices(alphabet, k=rng.randrange(40, 300))) for _ in range(15)]
    parts += [p[5:60] + b"!" + p[70:] for p in parts]
    copies = [rng.choice([1, 1, 1, 2]) for _ in parts]
    assert masks(match_block(parts, np.array(copies), 40), parts) == covered(parts, 40, copies)
    words = [[b"%c" % c for c in p] for p in parts]
    assert masks(match_shard([b" ".join(w) for w in words], np.array(copies), 15), words) == covered(words, 15, copies)


def test_suffixes_are_in_order():
    raw = bytes(random.Random(1).choices(b"ab", k=2000)) * 2
    order = np.concatenate(list(sorted_suffixes(np.frombuffer(raw, np.uint8), np.arange(len(raw)), 300)))
    keys = [(raw + bytes(300))[i : i + 300] for i in order]
    assert keys == sorted(keys) and sorted(order.tolist()) == list(range(len(raw)))


def test_empty_tables(empty):
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
