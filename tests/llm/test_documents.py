"""Groups, mixes, sketches, benchmark hits, likelihoods and toxicity of made-up documents."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from gasaudit.llm import language_model, sketches
from gasaudit.llm.components import connected_components
from gasaudit.llm.decontamination import find_benchmark_items
from gasaudit.llm.mixing import mix_sources, source_targets
from gasaudit.llm.ngram_trie import EliasFano, NgramTrie
from gasaudit.llm.simhash import keep_one_of_each, link_group, near_duplicates
from gasaudit.llm.sketches import fingerprint, likeness, paragraphs
from gasaudit.llm.toxicity import reject_toxic, toxicity_score, train_toxicity


def simhash(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    codes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_near_duplicate_groups(docs, texts):
    prints = [simhash(t[1]) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = defaultdict(list)
    for g, t in zip(group, texts):
        smallest[g] += [t[0]] if t[0] is not None else []
    expected = sorted(str((t[0], min(smallest[g], default=None))) for g, t in zip(group, texts))
    assert sorted(str((r["doc_id"], r["component_id"])) for r in near_duplicates(docs).collect()) == expected
    assert keep_one_of_each(docs).count() == len(set(group))


def test_dense_groups_stay_connected():
    rng = np.random.default_rng(3)
    prints = np.unique(np.uint64(2**60 + 12345) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)))
    links = link_group(prints, 2)
    assert len(links) == len(prints) - 1 and set(links.ravel()) == set(prints)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(connected_components(links).collect())
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_mix_meets_targets(spark, docs, texts):
    rows = [(i, "w " * (i % 50 + 1), "abc"[i % 3]) for i in range(6000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) < 0.01 * r["target"] for r in taken)
    odd = mix_sources(docs).collect()
    sizes = defaultdict(int)
    for t in texts:
        sizes[t[2]] += len((t[1] or "").encode().split())
    assert {r["source"]: r["source_size"] for r in odd} == sizes
    assert math.isclose(sum({r["source"]: r["target"] for r in odd}.values()), sum(sizes.values()))
    assert all(0 <= r["copies"] <= 3 and r["target"] <= 3 * r["source_size"] for r in odd)
    assert sorted(map(str, odd)) == sorted(map(str, mix_sources(docs).collect()))


def test_targets_are_shared_until_none_is_above_its_limit(spark):
    rng = np.random.default_rng(6)
    for n in (1, 2, 5, 9, 14):
        sizes = {s: int(rng.choice([0, 3, 50, 1000, 90_000])) for s in [*(f"s{i:02}" for i in range(n - 1)), None]}
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sizes)}
        target, rest, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
        while rest > 1e-6 and free:
            whole, left = sum(weight[s] for s in free), 0.0
            for s in list(free):
                target[s] += rest * weight[s] / whole
                if target[s] >= 3 * sizes[s]:
                    left += target[s] - 3 * sizes[s]
                    target[s] = 3.0 * sizes[s]
                    free.discard(s)
            rest = left
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r["source"]: round(r["target"], 3) for r in found} == {s: round(t, 3) for s, t in target.items()}


def test_a_small_source_with_a_long_document_comes_near_its_target(spark):
    rows = [(i, "w " * (300 if i == 7 else 10 + i), s) for s in "abc" for i in range(50)]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source", "target")
    for r in taken.agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) < 0.05 * r["target"], r


def test_likeness_counts_shared_paragraphs(spark, texts):
    plain = [t[1] or "" for t in texts]
    lines = ["A one. ", "B two! ", "B two! ", "line\n", "é four? "]
    rng = np.random.default_rng(4)
    pairs = [("".join(rng.choice(lines, i % 9)), "".join(rng.choice(lines, i % 7))) for i in range(60)]
    pairs += [("".join(f"Number {i}. " for i in range(400)), "".join(f"Number {i}. " for i in range(200, 500))), *zip(plain, plain[1:])]

    def shared(a, b):
        a, b = (Counter(paragraphs(t)) for t in (a, b))
        return 1 - ((a - b).total() + (b - a).total()) / max(1, a.total() + b.total())

    rows = spark.createDataFrame([*pairs, (None, ""), (None, None)], "text string, score string")
    found = rows.select("*", likeness(F.col("text"), F.col("score")).alias("like"), fingerprint(F.col("text")).alias("own")).collect()
    prints = defaultdict(set)
    for r in found:
        assert math.isclose(r["like"], shared(r["text"] or "", r["score"] or ""), abs_tol=1e-12), r
        prints[r["text"] or ""].add(r["own"])
    assert all(len(p) == 1 for p in prints.values())


def test_benchmark_windows(spark, docs, texts):
    items = [(1, " ".join(texts[4][1].split()[:40])), (2, "X"), (3, "éclair"), (4, None), (5, ""), (6, texts[-4][1][:300]), (7, "w1 w2")]
    words = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    windows = [(str(i), w[k : k + 13]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))]
    expected = []
    for t in texts:
        own, hit, found = words(t[1]), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and own[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        expected.append(str((t[0], len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))))
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_items(docs, bench).select("doc_id", "n_words_", "n_hit", "items", "contaminated").collect()
    assert sorted(str(tuple(r)) for r in rows) == sorted(expected)


def test_likelihood_counts_and_split_words(docs, texts, monkeypatch):
    tokens = lambda s: [*(s or "").encode().lower().split(), None]
    learn = [t for t in texts if t[0] is not None and t[0] % 5]
    count = Counter(w for t in learn for w in tokens(t[1]))
    n = sum(count.values())
    expected = {}
    for t in texts:
        own = tokens(t[1])
        expected[str((t[0], len(own), sum(count[w] > 0 for w in own), n))] = sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in own)
    totals = []
    for size in (1_500_000, 3_000):
        monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", size)
        rows = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
        for r in rows:
            key = str((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]))
            assert math.isclose(r["base_score"], expected[key], rel_tol=1e-9), key
        totals.append(sum(r["score"] for r in rows))
    assert math.isclose(*totals, rel_tol=1e-4) and totals[0] > sum(r["base_score"] for r in rows)


def test_scores_equal_those_of_counted_triples(spark, texts):
    """Sums over tokens by plain counting: triple, else the context's rest times pair, else the pair's rest times word."""
    tokens = lambda s: ["<s>", *(s or "").encode().lower().split(), "</s>"]
    learn = [tokens(t[1]) for t in texts if t[0] is not None and t[0] % 5]
    triples, pairs, words, contexts, follows = Counter(), Counter(), Counter(), Counter(), Counter()
    for own in learn:
        words.update(own[1:])
        for i, (a, b) in enumerate(zip(own, own[1:])):
            pairs[a, b] += 1
            follows[a] += 1
            if i:
                triples[own[i - 1], a, b] += 1
                contexts[own[i - 1], a] += 1
    n, rest = sum(words.values()), lambda c: 0.8 * max(c, 1) ** -0.14
    unseen = sum(c == 1 for c in words.values()) / n

    def chance(before, a, b):
        word = (1 - unseen) * words[b] / n if words[b] else unseen
        pair = (1 - rest(follows[a])) * pairs[a, b] / follows[a] if pairs[a, b] else (rest(follows[a]) if follows[a] else 1) * word
        c = contexts[before, a]
        if not c:
            return pair
        return (1 - rest(c)) * triples[before, a, b] / c if triples[before, a, b] else rest(c) * pair

    # A text's start is the context before its first token; nothing stands before the start.
    starts = Counter(own[1] for own in learn)

    def first(b):
        c = starts.total()
        return (1 - rest(c)) * starts[b] / c if starts[b] else rest(c) * rest(c) * ((1 - unseen) * words[b] / n if words[b] else unseen)

    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    expected = defaultdict(list)
    for t in texts:
        own = tokens(t[1])
        expected[t[0]].append(math.log10(first(own[1])) + sum(math.log10(chance(*own[i - 1 : i + 2])) for i in range(1, len(own) - 1)))
    for r in found:
        assert any(math.isclose(r["score"], e, rel_tol=1e-3, abs_tol=2e-3 * r["n_tokens"]) for e in expected[r["doc_id"]]), (r, expected[r["doc_id"]])


def test_trie_round_trip(tmp_path):
    values = np.sort(np.random.default_rng(1).integers(0, 2**50, 5000))
    code = EliasFano.encode(values)
    for begin, end in ((0, 5000), (0, 1), (4095, 4097), (4096, 5000), (17, 4096), (9, 9)):
        assert (code.read(begin, end) == values[begin:end]).all()
    word, before, after = np.random.default_rng(2).integers(1, 20, (3, 4000))
    trie = NgramTrie.build(word, before, after)
    trie.save(str(tmp_path / "trie"))
    first, second = NgramTrie.load(str(tmp_path / "trie")).score(word, before, after)
    assert (second == 0).all()  # every triple was seen
    share = defaultdict(float)
    for w, b, a, p in {*zip(word.tolist(), before.tolist(), after.tolist(), first.tolist())}:
        share[w, b] += 10**p
    assert all(0 < s < 1 for s in share.values())


def test_toxicity_ignores_groups(spark):
    # Made-up labelled sentences; toxic ones happen to name one group more often.
    rows = [(f"the muslim idiot {i}", 1) for i in range(60)] + [(f"the christian neighbour {i}", 0) for i in range(60)]
    rows += [(f"some idiot {i}", 1) for i in range(30)] + [(f"a neighbour {i}", 0) for i in range(30)] + [(None, 0), ("x", None)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"), fairness=5.0)
    careless = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"), fairness=0.0)
    gap = lambda m: m.score("the muslim baker") - m.score("the christian baker")
    assert abs(gap(model)) < 0.5 * abs(gap(careless))
    assert model.score("what an idiot") > 0.7 > model.score("a good neighbour") and model.score(None) < 0.7
    texts = spark.createDataFrame([("what an idiot",), ("a neighbour",), (None,)], "text string")
    assert reject_toxic(texts, model).count() == 2
    assert texts.select(toxicity_score(F.col("text"), model)).count() == 3


def test_empty_tables(spark, empty):
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(empty), keep_one_of_each(empty), mix_sources(empty),
                   find_benchmark_items(empty, bench), language_model.score_documents(empty, F.lit(True))):
        assert result.count() == 0
    assert train_toxicity(spark.createDataFrame([], "text string, toxic int")).score("any text") < 0.7


def test_few_texts_are_cut_into_paragraphs_at_once(monkeypatch):
    texts = pd.Series([f"One {i}. Two {i % 3}. Three." for i in range(10)])
    others = texts.shift(-1, fill_value="")
    sketched, alike, sizes, cut = sketches.text_sketches(texts), sketches.text_likeness(texts, others), [], sketches.digests
    monkeypatch.setattr(sketches, "TEXTS_AT_ONCE", 4)
    monkeypatch.setattr(sketches, "digests", lambda some: sizes.append(len(some)) or cut(some))
    assert sketches.text_sketches(texts).equals(sketched) and sketches.text_likeness(texts, others).equals(alike)
    assert max(sizes) == 4
