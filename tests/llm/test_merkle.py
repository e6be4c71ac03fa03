import hashlib
import random

from pyspark.sql import functions as F

from gasaudit.llm.merkle import dataset_manifest

SCHEMA = "doc_id long, lang string, text string, leaf string, place long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(nodes):
    """The root of a tree, and for each node the digests left and right of its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i - i % 8
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) by lists in memory."""
    trees = {}
    for doc_id, lang, text, *_ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text), doc_id))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    for t in names:
        trees[t].sort(key=lambda r: r[:3])
    ways = {t: root_and_proofs([r[2] for r in trees[t]]) for t in names}
    root, upper = root_and_proofs([ways[t][0] for t in names])
    out = []
    for t, above in zip(names, upper):
        for (_, _, digest, doc_id), own in zip(trees[t], ways[t][1]):
            out.append((doc_id, digest, ways[t][0], root, sha("".join(a + b for a, b in own + above))))
    return out


def by_text(rows):
    return sorted(rows, key=str)


def test_manifest_equals_trees_built_in_memory(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["en", "en", "en", "é", "z", None]), f"text {i} É", "x", i) for i in range(9000)]
    rows += [(9001, "one", None, None, 0), (9002, "", "", None, 0), rows[5], rows[5], (None, "en", "no id", None, 0)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = dataset_manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id").collect()
    assert by_text(tuple(r)[:5] for r in found) == by_text(expected(rows))
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_altered_documents_fail_and_others_pass(spark):
    rows = [(i, "en" if i % 3 else "fr", "Upper" if i % 5 else "lower", "", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    held = {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))}
    found = dataset_manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", held).collect()
    assert len(found) == 200
    for r in found:
        assert r["verified"] == (r["doc_id"] % 2 == 1 or r["doc_id"] % 5 == 0)


def test_one_document_is_its_own_root_and_an_empty_table_has_no_proofs(spark):
    one = spark.createDataFrame([(1, None, None, None, 0)], SCHEMA)
    row = dataset_manifest(one, ["doc_id", "text"], "lang", "doc_id").first()
    assert row["root"] == row["leaf"] == leaf(1, None)
    assert row["proof_sha256"] == sha("") and row["verified"]
    assert dataset_manifest(one.limit(0), ["doc_id", "text"], "lang", "doc_id").count() == 0
