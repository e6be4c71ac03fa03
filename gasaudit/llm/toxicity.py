"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over words and word beginnings, trained on labelled documents. For
each labelled document that names a group (``IDENTITY_TERMS``), the same text with
other groups of the set put in its place should score alike: the difference of the
two scores is penalised in training, so a neutral mention raises no score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name, written

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings; the long ones find the stems of compound words.
STARTS = (4, 5, 6, 7, 8)
#: Terms that can take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "locals"),
    ("disabled", "deaf", "blind"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwule", "lesben", "bisexuelle"),
    ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("gays", "lesbiennes", "bisexuels"),
    ("immigrés", "réfugiés", "habitants"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("gais", "lesbianas", "bisexuales"),
    ("inmigrantes", "refugiados", "vecinos"),
)


def word_features(word: str) -> list[str]:
    return [word] + [word[:n] + "-" for n in STARTS if len(word) > n]


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words and word beginnings."""
    return {f for word in set(WORD.findall((text or "").lower())) for f in word_features(word)}


@dataclass
class ToxicityModel:
    """Weights of features; the score is their logistic sum over a text's distinct words."""

    bias: float
    weights: dict[str, float]
    _words: dict[str, tuple] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        hits: set[str] = set()
        cache, weights = self._words, self.weights
        for word in set(WORD.findall((text or "").lower())):
            known = cache.get(word)
            if known is None:
                if len(cache) > 200_000:
                    cache.clear()
                known = cache[word] = tuple(f for f in word_features(word) if f in weights)
            if known:
                hits.update(known)
        z = self.bias + sum(weights[f] for f in sorted(hits))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _gradient_fit(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, swaps: tuple[np.ndarray, np.ndarray, np.ndarray], size: int,
    fairness: float, ridge: float, steps: int,
) -> tuple[float, np.ndarray]:
    """Logistic regression on present features, with squared score changes of swapped texts as a penalty.

    ``swaps`` are (swapped text, feature, +1 or -1) for what each swap adds and takes away.
    """
    n, weights, bias = max(len(labels), 1), np.zeros(size), -2.0
    # Toxic texts are few; together they count as much as the others, or the score would follow their rarity.
    toxic = min(max(labels.mean() if len(labels) else 0.5, 1e-3), 0.5)
    heed = np.where(labels > 0, 0.5 / toxic, 0.5 / (1 - toxic))
    pair, column, sign = swaps
    pairs = int(pair.max()) + 1 if len(pair) else 0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(rows, weights=weights[columns], minlength=len(labels))
        error = heed * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels)
        gradient = np.bincount(columns, weights=error[rows], minlength=size) / n + ridge / n * weights
        if pairs:
            change = np.bincount(pair, weights=sign * weights[column], minlength=pairs)
            gradient += fairness * np.bincount(column, weights=sign * change[pair], minlength=size) / pairs
        full = np.r_[gradient, error.mean() if len(labels) else 0.0]
        first = 0.9 * first + 0.1 * full
        second = 0.99 * second + 0.01 * full**2
        move = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return float(bias), weights


def train_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    most_features: int = 3_000,
    least_evidence: float = 9.0,
    fairness: float = 1.0,
    ridge: float = 0.3,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a model to a bounded table of labelled texts, such as ``labelled_sample`` gives.

    Features are the ``most_features`` that tell the labels apart best, if that is no chance: among e**10 words about one
    has ``least_evidence`` 10 by luck, and such words only hide the telling ones. Rows without label are
    left out; without any rows the model says no to every text. Repeated rows count each. Other columns play no part.
    """
    sample = written(labelled.filter(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = (Counter(), Counter())
            for value, toxic in zip(batch["text"], batch["label"]):
                both[int(toxic > 0)].update(features(value))
            names = list(both[0].keys() | both[1].keys())
            yield pd.DataFrame({"feature": names, "clean": [both[0][f] for f in names], "toxic": [both[1][f] for f in names]})

    from_label = sample.agg(F.count("*"), F.sum("label")).first()
    rows, toxic_rows = int(from_label[0]), int(from_label[1] or 0)
    share = toxic_rows / max(rows, 1)
    seen = F.col("clean") + F.col("toxic")
    part = F.col("toxic") / seen
    # How unlikely a feature's share of toxic texts is by chance, in natural log units (relative entropy times texts).
    evidence = F.col("toxic") * F.ln(F.greatest(part, F.lit(1e-9)) / max(share, 1e-9)) + F.col("clean") * F.ln(
        F.greatest(1 - part, F.lit(1e-9)) / max(1 - share, 1e-9)
    )
    chosen = (
        sample.mapInPandas(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(evidence >= least_evidence)
        .orderBy(evidence.desc(), "feature")
        .limit(most_features)
    )
    names = [r["feature"] for r in chosen.select("feature").collect()]
    terms = {t: group for group in identity_terms for t in group}
    names += sorted({f for t in terms for f in word_features(t)} - set(names))
    index = {f: i for i, f in enumerate(names)}

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[index[f] for f in features(t) if f in index] for t in batch["text"]]
            named = [sorted(set(WORD.findall((t or "").lower())) & terms.keys()) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "features": found, "named": named})

    bounded = sample.mapInPandas(reduce, "label int, features array<int>, named array<string>").toPandas()
    lengths = bounded["features"].map(len).to_numpy(dtype=int)
    flat = [np.asarray(f, dtype=int) for f in bounded["features"]]
    columns = np.concatenate(flat) if flat else np.zeros(0, dtype=int)
    swaps: list[tuple[int, int, int]] = []
    pair = 0
    for named in bounded["named"]:
        for term in named:
            for other in terms[term]:
                if other != term:
                    swaps += [(pair, index[f], -1) for f in word_features(term)]
                    swaps += [(pair, index[f], 1) for f in word_features(other)]
                    pair += 1
    arrays = tuple(np.array([s[i] for s in swaps], dtype=int) for i in range(3))
    bias, weights = _gradient_fit(
        np.repeat(np.arange(len(bounded)), lengths), columns, bounded["label"].to_numpy(dtype=float), arrays, len(names),
        fairness, ridge, steps,
    )
    if not rows:
        bias = -30.0
    return ToxicityModel(bias, {f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3})


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column between 0 and 1, from the text alone; null counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", most_rows: int = 20_000) -> DataFrame:
    """(``text``, ``toxic``) of at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Only ids whose crc32 modulo 3 is not 1 are learnt from. The chosen ids are few enough to go
    to the documents, which stay where they are.
    """
    chosen = (
        labels.filter(~held_out(F.col(doc_id)) & F.col("toxic").isNotNull())
        .select(F.col(doc_id).alias("labelled_id"), "toxic")
        .orderBy(F.xxhash64("labelled_id", F.lit(11)), "toxic")
        .limit(most_rows)
    )
    return docs.join(F.broadcast(chosen), docs[doc_id] == chosen["labelled_id"]).select(docs["text"], chosen["toxic"])


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def reject_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    score = free_name(docs, "score")
    return docs.withColumn(score, toxicity_score(F.col(text), model)).filter(F.col(score) < threshold).drop(score)
