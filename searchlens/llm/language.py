"""Language of a text from averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (runs of three and four
bytes, hashed into buckets); a linear softmax over that mean gives the
language. Embeddings and softmax are trained together by stochastic gradient
descent on a bounded sample per language. A fifth of the sample calibrates the
scores and the limit under which a prediction is rejected.

Defined cases: texts that are null or hold no letter are ``und`` with score 0,
and so is everything if no labelled text exists; rows without a language are
not learned from; repeated rows get equal answers; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.arrow import pieces, with_columns

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
#: About so many labelled texts of each language are learned from.
ROWS_PER_LANGUAGE = 400
#: A text is read in stretches of so many bytes; the cuts between them count as word boundaries.
STRETCH_BYTES = 1 << 20
#: Share of right predictions that rejection may give up.
REJECTED_SHARE = 0.01

#: ASCII letters in lower case and all other scripts' bytes; everything else separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all runs of three and four bytes, word boundaries included."""
    b = np.frombuffer(b"  " + text.translate(_LETTERS) + b" ", dtype=np.uint8).astype(np.uint32)
    three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    both = np.concatenate([three, three[:-1] | b[3:] << 24])
    return (both * np.uint32(2654435761)) >> np.uint32(17)


def subword_counts(text: bytes) -> np.ndarray:
    """How often each bucket occurs, counted in stretches so that long texts need no more memory."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for i in range(0, max(1, len(text)), STRETCH_BYTES):
        counts += np.bincount(subwords(text[i : i + STRETCH_BYTES]), minlength=BUCKETS)
    return counts


@dataclass
class Model:
    """Scores of each bucket and language, the bias, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        counts = subword_counts(text)
        used = np.flatnonzero(counts)
        return (counts[used] / counts.sum()) @ self.scores[used] + self.bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(features: list[tuple[np.ndarray, np.ndarray]], languages: list[str], epochs: int = 12, rate: float = 4.0) -> Model:
    """Fit embeddings and softmax; ``features`` holds buckets and their shares for each text."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(0)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    place = np.arange(len(features))
    fit, check = place[place % 5 > 0], place[place % 5 == 0]

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            x[i, features[r][0]] = features[r][1]
        return x

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            if not len(rows):
                continue
            x = dense(rows)
            mean = x @ embed
            error = softmax(mean @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * 0.1 * error.sum(axis=0)
            embed -= step * 50 * (x.T @ back)
    model = Model(names, (embed @ weights).astype(np.float32), bias)
    if len(check):
        logits = np.concatenate([dense(r) @ model.scores for r in np.array_split(check, len(check) // 64 + 1)]) + bias
        truth = target[check]
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(check)), truth] + 1e-9).mean() for t in np.geomspace(1, 10, 21)}
        model.temperature = float(min(loss, key=loss.get))
        chance = softmax(logits / model.temperature)
        right = chance.max(axis=1)[chance.argmax(axis=1) == truth]
        model.least_score = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return model


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> Model | None:
    """Train on about ``ROWS_PER_LANGUAGE`` texts per language, chosen by a hash of their keys."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.where(F.col(language).isNotNull()).groupBy(language).count().collect()}
    if not counts:
        return None
    rate = F.lit(0.0)
    for name, n in counts.items():
        rate = F.when(F.col(language) == name, F.lit(min(1.0, ROWS_PER_LANGUAGE / n))).otherwise(rate)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / F.lit(2.0**53)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            counts = [subword_counts(t) for t in texts]
            new = {
                "buckets": pa.array([np.flatnonzero(c).astype(np.int32) for c in counts], pa.list_(pa.int32())),
                "shares": pa.array([(c[c > 0] / c.sum()).astype(np.float32) for c in counts], pa.list_(pa.float32())),
            }
            yield with_columns(batch, [language], new)

    schema = f"`{language}` string, buckets array<int>, shares array<float>"
    sample = usable.where(draw < rate).select(text, language).mapInArrow(run, schema).toArrow()
    if not sample.num_rows:
        return None
    features = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(sample["buckets"], sample["shares"], strict=True)]
    order = np.argsort([f"{len(b)}/{b[:9].tolist()}" for b, _ in features], kind="stable")
    names = sample[language].to_pylist()
    return train([features[i] for i in order], [names[i] for i in order])


def predict(docs: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to the documents."""
    results = ["lang_pred", "score", "accepted"]
    kept = [c for c in (keep or docs.columns) if c not in results]
    docs = docs.select(*dict.fromkeys([*kept, text]))
    if model is None:
        return docs.select(
            *kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch, texts in pieces(batches, text):
            chance = softmax(np.array([m.logits(t) for t in texts]) / m.temperature).astype(float)
            best = chance.max(axis=1)
            new = {
                "lang_pred": pa.array([m.languages[i] for i in chance.argmax(axis=1)], pa.string()),
                "score": pa.array(np.minimum(best, 1.0), pa.float64()),
                "accepted": pa.array(best >= m.least_score, pa.bool_()),
                "_letters": batch.column(batch.schema.get_field_index("_letters")),
            }
            yield with_columns(batch, kept, new)

    schema = T.StructType(
        [*[docs.schema[c] for c in kept]]
        + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
        + [T.StructField("accepted", T.BooleanType()), T.StructField("_letters", T.BooleanType())]
    )
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    scored = docs.withColumn("_letters", letters).mapInArrow(run, schema)
    return scored.select(
        *kept,
        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("_letters") & F.col("accepted")).alias("accepted"),
    )
