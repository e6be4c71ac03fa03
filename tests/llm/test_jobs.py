"""The jobs over a folder of tables, and the whole pipeline, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from gasaudit.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def tables():
    """Made-up documents and benchmark items; the words "vexor" and "grulk" stand for insults."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(900)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    items = [("i1", prose(20)), ("i2", "Short  item, here"), ("i10", prose(13)), ("none", None), ("blank", " ")]
    passage = prose(60)
    texts = {i: prose(rng.randrange(60, 120)) for i in range(1, 121)}
    texts |= {i: f"{prose(20)} vexor {prose(5)} grulk vexor {prose(10)} grulk" for i in range(201, 281)}
    texts |= {301: texts[1], 302: texts[1], 303: f"{prose(50)} {passage}\n{prose(50)}", 304: f"{passage}  {prose(70)}"}
    texts |= {311: f"{prose(30)} {items[0][1].upper()} {prose(30)}", 312: f"{items[2][1]}. {prose(900)}", 313: "a short item here"}
    texts |= {321: None, 322: "", 323: "Éa \t b"}
    documents = [(i, t, "en", "abc"[i % 3], None if t is None else len(t)) for i, t in texts.items()]
    labels = [(i, 1, int(200 < i < 300)) for i in texts if i < 300]
    return texts, dict(items), documents, labels


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    _, items, documents, labels = tables
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", list(items.items()), "item_id string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def kept(parts, width):
    """The units of each text outside windows that occur twice."""
    count = Counter(tuple(p[i : i + width]) for p in parts.values() for i in range(len(p) - width + 1))
    left = {}
    for key, part in parts.items():
        gone = set()
        for i in range(len(part) - width + 1):
            if count[tuple(part[i : i + width])] > 1:
                gone.update(range(i, i + width))
        left[key] = [unit for i, unit in enumerate(part) if i not in gone]
    return left


def test_repeated_passages_and_bytes(spark, folder, tables):
    parts = {i: WORD.findall(t or "") for i, t in tables[0].items()}
    left = kept(parts, 35)
    expected = {(i, len(p), len(p) - len(left[i]), sha(" ".join(left[i]))) for i, p in parts.items()}
    assert {tuple(r) for r in jobs.substring_dedup(spark, folder).collect()} == expected
    raw = {i: (t or "").encode() for i, t in tables[0].items()}
    left = kept(raw, 400)
    found = jobs.suffix_dedup(spark, folder).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert {tuple(r) for r in found} == {(i, len(b), len(b) - len(left[i]), sha(bytes(left[i]))) for i, b in raw.items()}


def benchmark_hits(texts, items):
    """Per document: words, hit words, and the items found."""
    rows = {}
    for i, text in texts.items():
        words, hit, found = ITEM_WORD.findall((text or "").translate(LOWER)), set(), set()
        for item, value in items.items():
            asked = ITEM_WORD.findall((value or "").translate(LOWER))
            width = min(13, len(asked))
            windows = {tuple(asked[k : k + width]) for k in range(len(asked) - width + 1)} if asked else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k : k + width]) in windows:
                    hit.update(range(k, k + width))
                    found.add(item)
        rows[i] = (len(words), len(hit), sorted(found))
    return rows


def test_benchmark_hits(spark, folder, tables):
    rows = benchmark_hits(tables[0], tables[1])
    expected = {(i, n, hit, len(f), sha(",".join(f)), hit > 0 and 20 * hit >= n) for i, (n, hit, f) in rows.items()}
    assert {tuple(r) for r in jobs.benchmark_hits(spark, folder).collect()} == expected
    assert {i for i, (_, hit, _) in rows.items() if hit} == {311, 312, 313}


def test_simhash_groups(spark, folder, tables):
    prints = {}
    for i, text in tables[0].items():
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        near = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if near == group:
            break
        group = near
    assert {tuple(r) for r in jobs.simhash_groups(spark, folder).collect()} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_pipeline_drops_what_each_stage_names_and_nothing_else(spark, folder, tables):
    texts = tables[0]
    docs, after = jobs.table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder))
        assert docs.columns == columns
        after[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(after["toxicity"]) == {i for i in texts if not 200 < i < 300}
    assert set(after["toxicity"]) - set(after["near duplicates"]) == {301, 302, 322}
    cleaned = after["repeated passages"]
    left = kept({i: WORD.findall(t or "") for i, t in after["near duplicates"].items()}, 35)
    assert {i: WORD.findall(t or "") for i, t in cleaned.items()} == left and len(left[303]) == 100
    assert set(cleaned) - set(after["benchmark items"]) == {311, 313}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*columns, "copy"]
    taken = Counter(r["doc_id"] for r in mixed.collect())
    assert set(taken) <= set(after["benchmark items"]) and max(taken.values()) <= 3
    assert mixed.count() == corpus_pipeline.run(spark, folder).count()
