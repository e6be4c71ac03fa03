import random

import pytest

SCHEMA = "doc_id long, text string, source string, N_WORDS string, score string"


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, shared passages, one-word texts, nulls, a repeated row and a long text."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    plain = [" ".join(rng.choices(words, k=rng.randrange(1, 150))) for _ in range(40)]
    texts = plain + [plain[3], plain[3] + " end", f"a {passage}\nb", f"{plain[5]} {passage}", "x " * 90, "x", "", None, None]
    texts += ["Éclair  ÉCLAIR\tfin. " * 9, " ".join(rng.choices(words, k=20_000))]
    rows = [(i, t, ("a", "b", None)[i % 3], "kept", None) for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], (None, "no id", "a", None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with columns whose names clash with those of results."""
    return spark.createDataFrame(texts, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
