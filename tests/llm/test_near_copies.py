import random

import numpy as np
import pytest

from gasaudit.llm import near_copies as module
from gasaudit.llm.near_copies import link_sets, link_sketches, links_in_groups, most_flipped, near_copies, shingle_sets, signatures


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} if words else set()


def components(rows, size, percent=80):
    """Smallest id reachable for each (id, text), by comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            groups[root(i)] = min(doc_id, groups.get(root(i), doc_id))
    return [(doc_id, len(sets[i]), groups.get(root(i))) for i, (doc_id, _) in enumerate(rows)]


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "new%d" % rng.randrange(10**6)
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(texts):
    """Made-up documents with chains of edited copies around the limit."""
    rng = random.Random(9)
    rows = [(r[0], r[1]) for r in texts]
    plain = " ".join("v%d" % rng.randrange(900) for _ in range(120))
    for i in range(150):
        start = rng.choice(rows)[1] if i % 3 else plain
        rows.append((1000 + i, edited(rng, start or plain, rng.randrange(0, 5))))
    return rows


def test_components_equal_those_of_all_pairs(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in copies], "doc_id long, text string, component_id string, node int")
    for size in (4, 5):
        found = near_copies(docs.repartition(3), words_per_shingle=size).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, components(copies, size)))


def test_an_empty_table_has_no_components(empty):
    assert near_copies(empty).count() == 0


def test_blocks_of_a_large_group_find_the_same_components(spark, copies):
    rows = [(i, t) for i, t in enumerate(t for _, t in copies) if shingles(t, 4)]
    members = spark.createDataFrame([(7, i, len(shingles(t, 4)), t) for i, t in rows], "group long, node long, weight long, text string")
    links = links_in_groups(members, 3000, lambda task: link_sets(task, 4, 80)).collect()
    label = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert [(i, label[i]) for i, _ in rows] == [(i, c) for i, _, c in components(rows, 4)]


def test_sketches_tell_high_similarities():
    rng = random.Random(1)
    base = [str(rng.random()) for _ in range(1000)]
    texts = [" ".join(base), " ".join(base[:900] + [str(rng.random()) for _ in range(100)]), " ".join(base[:300])]
    (_, codes, counts), = shingle_sets(texts, 1)
    _, _, sketch = signatures(codes, counts)
    ones = [int(np.bitwise_count(sketch[0] ^ s).sum()) for s in sketch]
    estimate = [1 + module.SKETCH_BITS / (4 * module.SAMPLES) * np.log(1 - 2 * n / module.SKETCH_BITS) for n in ones]
    assert estimate[0] == 1 and abs(estimate[1] - 900 / 1100) < 0.12 and ones[2] > most_flipped(0.8)
