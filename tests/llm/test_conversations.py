import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from gasaudit.llm.conversations import BYTES_IN_MEMORY, KEYS_IN_SET, Repair, find_repairs, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, audit string, id string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
# Made-up chat turns: good, cut short, blank and missing ones.
TEXTS = ["Yes.", "No?", "Yes.", "cut sho", "cut. ", "\t ", "", None, "Fine!\n"]


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every list of edits."""
    options = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        late = 3 * (fault == "truncated")
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(late, "K", [(role, text)]), (3 + late, "R", [("user", text)]), (3 + late, "R", [("assistant", text)])]
        options.append(own)
    u, a = ("user", ""), ("assistant", "")
    gap = [(3 * len(x), "I" * len(x), x) for x in ([], [u], [a], [u, a], [a, u])]
    steps = [gap]
    for own in options:
        steps += [own, gap]
    best = None
    for chosen in itertools.product(*steps):
        cost, audit = sum(c[0] for c in chosen), "".join(c[1] for c in chosen)
        if best is None or (cost, audit) < best[:2]:
            lines = [line for c in chosen for line in c[2]]
            if all(r for r, _ in lines) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in lines)):
                best = (cost, audit, lines)
    return best


def expected(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    cost, audit, lines = cheapest(rows)
    turns = {t for t, _, _ in rows if t is not None}
    found = faults(rows)
    initials = [r[:1] for _, r, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{k: found.count(k) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest(),
    }


def conversations():
    rng = random.Random(11)
    return {i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 4))] for i in range(150)}


def test_repairs_equal_an_exhaustive_search(spark):
    talks = conversations()
    rows = [(i, *m, "x", "y") for i, talk in talks.items() for m in talk]
    found = find_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(talks)
    for r in found:
        assert {k: v for k, v in r.asDict().items() if k != "conv_id"} == expected(talks[r["conv_id"]]), talks[r["conv_id"]]


def test_repaired_messages_have_the_stated_digest_and_order(spark):
    rows = spark.createDataFrame([(i, *m, "x", "y") for i, talk in conversations().items() for m in talk], SCHEMA)
    repairs = find_repairs(rows)
    lines = {}
    for r in sorted(repaired_messages(rows, repairs).collect(), key=lambda r: (r["conv_id"], r["position"])):
        lines.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for r in repairs.collect():
        talk = lines.get(r["conv_id"], [])
        assert hashlib.sha256("\n".join(f"{who}:{x}" for who, x in talk).encode()).hexdigest() == r["repaired_sha256"]
        assert re.fullmatch("(s?(ua)+)?", "".join(who[0] for who, _ in talk))


def test_deleted_messages_only_show_that_a_conversation_existed(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "x", "y"), (2, 0, "user", "Hi.", "", ""), (2, 1, "assistant", "Yes.", "", "")], SCHEMA)
    found = {r["conv_id"]: r for r in find_repairs(rows, deleted=F.col("conv_id") == 1).collect()}
    assert found[1]["audit"] == "" and found[1]["cost"] == found[1]["gaps"] == 0
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[2]["audit"] == "KK"
    assert find_repairs(rows.limit(0)).count() == 0


def test_a_very_long_conversation_leaves_memory():
    repair, n = Repair("x"), max(BYTES_IN_MEMORY // 4, KEYS_IN_SET * 4) + 10
    for i in range(n):
        repair.add(i, "user" if i % 2 == 0 else "assistant", f"{i % (n - 5)}.")
    _, gaps, blank, duplicate, truncated, illegal, cost, audit, _ = repair.result()
    assert (gaps, blank, truncated, illegal) == (0, 0, 0, 0)
    assert duplicate == (5 if (n - 5) % 2 == 0 else 0)
    assert len(audit) >= n and audit.startswith("K" * (n - 6)) and cost == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R"))
