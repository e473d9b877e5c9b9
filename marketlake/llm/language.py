"""Identify the language of texts with error-correcting output codes.

Each language has a codeword of bits. For each bit, a linear classifier on hashed
three-byte sequences tells the languages whose bit is set from the others. A text's
answers are compared with all codewords; the one with the smallest weighted loss wins,
so a few wrong bits do no harm. A close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.shingles import text_slices
from marketlake.llm.texts import free_other_stages, with_long_texts

FEATURES = 1 << 15
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6  # share of the belief that the chosen language holds


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1), and each bit's feature weights and reliability."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """Distinct codewords, as far apart as a fixed random search finds them.

    Up to five languages get every way to split them; more get 15 bits for each doubling.
    """
    if languages <= 5:
        splits = range(1, max(2, 1 << (languages - 1)))
        bits = [[1 if i and split >> (i - 1) & 1 else -1 for i in range(languages)] for split in splits]
        return np.array(bits, dtype=np.float32).T
    random, size = np.random.default_rng(3), 15 * int(np.ceil(np.log2(languages)))
    tried = (random.choice([-1.0, 1.0], (languages, size)).astype(np.float32) for _ in range(200))
    return min(tried, key=lambda c: np.max(c @ c.T - 2 * size * np.eye(languages)))


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed three-byte sequences of texts, and how many each text has."""
    plain = [b" " + (t or "").lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b"".join(plain) + b"  ", np.uint8).astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(17), np.array([len(p) for p in plain])


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled (text, lang)`` that have both.

    Only counts per language and feature reach the driver: FEATURES numbers for each
    language, whatever the number of texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_other_stages()
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                total = seen.setdefault(lang, np.zeros(FEATURES, np.int64))
                for part in text_slices(texts):
                    total += np.bincount(_features(texts[part])[0], minlength=FEATURES)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": at, "n": total[at]})

    rows = with_long_texts(labelled).select("text", "lang").where("text is not null and lang is not null")
    counts = (
        rows.mapInPandas(count, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.ones((len(languages), FEATURES))
    for row, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[row, own["feature"]] += own["n"]
    shares = table / table.sum(axis=1, keepdims=True)
    words = codewords(len(languages)) if languages else np.zeros((0, 1), np.float32)
    weights = np.zeros((FEATURES, words.shape[1]), np.float32)
    for bit, side in enumerate(words.T):
        if (side > 0).any() and (side < 0).any():
            weights[:, bit] = np.log(shares[side > 0].mean(axis=0) / shares[side < 0].mean(axis=0))
    # A bit counts by how far its languages lie from zero on their own side.
    answers = shares @ weights if languages else np.zeros((0, 1))
    spread = np.abs(answers).mean(axis=0) if languages else np.ones(1)
    scale = np.where(spread > 0, spread, 1)
    right = np.clip((answers * words / scale).min(axis=0), 0.05, 1) if languages else np.ones(1)
    return LanguageModel(languages, words, (weights / scale).astype(np.float32), right)


def identify(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text."""
    names = np.full(len(texts), UNKNOWN, dtype=object)
    scores = np.zeros(len(texts))
    if not model.languages:
        return names, scores
    for part in text_slices(texts):
        own = texts[part]
        features, sizes = _features(own)
        ends = np.cumsum(sizes)
        answers = np.add.reduceat(model.weights[features], ends - sizes, axis=0) / sizes[:, None]
        loss = (np.exp(-answers[:, None, :] * model.codewords) * model.reliability).sum(axis=2)
        belief = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        belief /= belief.sum(axis=1, keepdims=True)
        readable = np.array([any(map(str.isalpha, t or "")) for t in own])
        names[part] = np.where(readable, np.array(model.languages, dtype=object)[belief.argmax(axis=1)], UNKNOWN)
        scores[part] = np.where(readable, belief.max(axis=1), 0.0)
    return names, scores


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, ambiguous`` to each row, from its whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if nothing was learned. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        free_other_stages()
        names, scores = identify(text.where(text.notna(), None).tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return (
        with_long_texts(documents)
        .withColumn("lang_pred", predict("text"))
        .withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
        .withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW)
    )
