"""Language identification in two steps: the language family, then the language within it.

Texts become weights of hashed letter triples.  Linear support vector machines,
one per family against the rest, choose the family; within it, one for each pair
of languages tells the two apart, and the language with most votes wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Family of each language code; a language that is not listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
UNKNOWN = "und"
WIDTH = 4096
#: Bytes that cannot belong to a letter become spaces.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Unit vector of hashed byte triples of the lower-cased text; long texts count whole."""
    b = np.frombuffer((" " + text.lower() + " ").encode(errors="replace").translate(LETTERS), np.uint8).astype(np.uint32)
    triples = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(triples[(b[:-2] != 32) | (b[1:-1] != 32)], minlength=WIDTH)).astype(np.float32)
    return counts / max(1e-9, float(np.linalg.norm(counts)))


def separate(x: np.ndarray, y: np.ndarray, strength: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss, by accelerated descent."""
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]), y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1.0 / (1.0 / strength + 4.0)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead / strength / 100 - 2 * x.T @ (share * y * short))
        ahead, w = (new + step / (step + 3) * (new - w)).astype(np.float32), new
    return w


@dataclass
class Choice:
    """One machine per label against the other labels."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        names = sorted(set(labels))
        if len(names) == 1:
            return cls(names, np.zeros((1, x.shape[1] + 1)))
        machines = [separate(x, np.where(labels == name, 1.0, -1.0)) for name in names[len(names) == 2:]]
        return cls(names, np.array(machines if len(names) > 2 else [-machines[0], machines[0]]))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        odds = np.exp(3 * (margins - margins.max()))
        return self.labels[int(margins.argmax())], float(1 / odds.sum())


@dataclass
class Vote:
    """One machine for each pair of labels, learnt from the rows of those two only; a positive margin is a vote for the first."""

    labels: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        names = sorted(set(labels))
        pairs = list(combinations(range(len(names)), 2))
        machines = []
        for a, b in pairs:
            own = (labels == names[a]) | (labels == names[b])
            machines.append(separate(x[own], np.where(labels[own] == names[a], 1.0, -1.0)))
        return cls(names, np.array(pairs, np.int64).reshape(-1, 2), np.array(machines).reshape(-1, x.shape[1] + 1))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The label with most votes, of several the one with the larger margins, and how sure its machines are on average."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        first, second = self.pairs.T
        votes, sums = np.zeros(len(self.labels)), np.zeros(len(self.labels))
        np.add.at(votes, np.where(margins > 0, first, second), 1)
        np.add.at(sums, first, margins)
        np.add.at(sums, second, -margins)
        won = int(np.lexsort((sums, votes))[-1])
        own = np.concatenate([margins[first == won], -margins[second == won]])
        return self.labels[won], float(np.mean(1 / (1 + np.exp(-6 * own))))


@dataclass
class LanguageModel:
    families: Choice
    within: dict[str, Vote]

    @classmethod
    def learn(cls, texts: list[str], languages: list[str], families: dict[str, str]) -> LanguageModel:
        x, languages = np.array([features(t) for t in texts]), np.array(languages)
        family = np.array([families.get(lang, lang) for lang in languages])
        return cls(Choice.learn(x, family), {f: Vote.learn(x[family == f], languages[family == f]) for f in set(family)})

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self.families.best(x)
        language, surer = self.within[family].best(x)
        return language, sure * surer


def learn_languages(labelled: DataFrame, per_language: int = 400, families: dict[str, str] | None = None) -> LanguageModel | None:
    """Train on about ``per_language`` texts of each language, chosen by the hash of their text.

    Takes ``text`` and ``lang``; rows without either, or without a letter, are
    left out.  Returns None where no row is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, per_language / n)])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20) < F.element_at(share, F.col("lang"))
    sample = usable.where(drawn | F.element_at(share, F.col("lang")).__ge__(1.0)).distinct().collect()
    sample = sorted(sample, key=lambda r: (r["lang"], r["text"]))
    return LanguageModel.learn([r["text"] for r in sample], [r["lang"] for r in sample], families or FAMILIES)


def language_of(text: Column, model: LanguageModel | None, docs: DataFrame) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); null texts and texts without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) if shared.value else (UNKNOWN, 0.0) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify(docs: DataFrame) -> DataFrame:
    """Language of each document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row per input row."""
    model = learn_languages(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), language_of(F.col("text"), model, docs).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def with_language(docs: DataFrame) -> DataFrame:
    """The documents that have a language, with their columns unchanged.

    Those are the documents with a letter in their text, also where no labelled document is left to learn from.
    """
    model = learn_languages(docs.where(~F.coalesce(held_out(), F.lit(False))))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model, docs)["lang"] != UNKNOWN)
