"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, hashed to a fixed
number of buckets, under a linear softmax; both are trained by stochastic gradient
descent in numpy.  As everything behind the average is linear, prediction adds up
one vector of class scores per n-gram.  Confidence is calibrated on labelled texts
kept out of training.

A softmax is sure of itself on languages it never saw, so rejection has a measure of its
own, linear as well: how familiar a text's n-grams are, as the mean log share that each has in
the language where it is most common.  Its limit comes from the texts kept out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ratefold.llm.textbytes import PIECE, column_bytes

UNKNOWN = "und"
BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
DIMENSIONS = 16
# Labelled texts of one language that training reads at most, on average.
TEXTS_PER_LANGUAGE = 600
# The limit of familiarity lies this far on the way from the least familiar labelled texts
# to random n-grams, and further for texts of few n-grams.
MARGIN = 0.3
SHORT_MARGIN = 1.0
# Share given to n-grams that training never saw.
UNSEEN = 1e-7

# Bytes as features: A-Z lowered, other ASCII outside letters as a blank.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256)], np.uint8)


def gram_buckets(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and which n-grams count (those that do
    not start with two blanks)."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    wide = data.astype(np.uint32)
    packed = np.full(n, size, np.uint32)
    for k in range(size):
        packed = packed * np.uint32(257) + wide[k:k + n]
    blank = data == 32
    return (packed * np.uint32(2654435769) >> np.uint32(18)).astype(np.int64), ~(blank[:n] & blank[1:n + 1])


@dataclass
class Model:
    classes: list[str]
    scores: np.ndarray  # bucket x class
    bias: np.ndarray
    log_shares: np.ndarray  # per bucket, in the language where it is largest
    sharpness: float = 1.0
    limit: float = -np.inf
    spread: float = 0.0

    def read(self, data: np.ndarray) -> tuple[np.ndarray, bool]:
        """Class scores of one whole text, read piece by piece, and whether its n-grams
        are familiar."""
        total, familiar, count = np.zeros(len(self.classes)), 0.0, 0
        data = LETTERS[data]
        for size in GRAMS:
            for at in range(0, len(data), PIECE):
                buckets, valid = gram_buckets(data[at:at + PIECE + size - 1], size)
                found = np.bincount(buckets[valid], minlength=BUCKETS)
                total += found @ self.scores
                familiar += found @ self.log_shares
                count += int(found.sum())
        count = max(count, 1)
        limit = self.limit - SHORT_MARGIN * self.spread / np.sqrt(count)
        return total / count + self.bias, familiar / count >= limit

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits * self.sharpness)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def text_profile(data: np.ndarray) -> np.ndarray:
    """Share of each bucket in a text's n-grams: its average one-hot gram."""
    data, counts = LETTERS[data], np.zeros(BUCKETS)
    for size in GRAMS:
        for at in range(0, len(data), PIECE):
            buckets, valid = gram_buckets(data[at:at + PIECE + size - 1], size)
            counts += np.bincount(buckets[valid], minlength=BUCKETS)
    return counts / max(counts.sum(), 1)


def fit(profiles: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: list[str],
        epochs: int = 30, batch: int = 32, rate: float = 2.0, seed: int = 5) -> Model:
    """Train on sparse profiles (buckets, shares) by stochastic gradient descent."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    n_check = len(labels) // 5
    check, train = order[:n_check], order[n_check:]
    embed = random.normal(0, 1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(classes))), np.zeros(len(classes))

    def dense(rows):
        x = np.zeros((len(rows), BUCKETS))
        for i, row in enumerate(rows):
            x[i, profiles[row][0]] = profiles[row][1]
        return x

    truth = np.eye(len(classes))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        shuffled = random.permutation(train)
        for at in range(0, len(shuffled), batch):
            rows = shuffled[at:at + batch]
            x = dense(rows)
            hidden = x @ embed
            error = (softmax(hidden @ weights + bias) - truth[labels[rows]]) / len(rows)
            used = np.flatnonzero(x.any(axis=0))
            # Shares are small numbers; embeddings take a longer step for that.
            embed[used] -= 50 * step * (x[:, used].T @ (error @ weights.T))
            weights -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0) * 0.1
    shares, texts = np.zeros((len(classes), BUCKETS)), np.bincount(labels[train], minlength=len(classes))
    for row in train:
        shares[labels[row], profiles[row][0]] += profiles[row][1] / texts[labels[row]]
    model = Model(classes, embed @ weights, bias, np.log2(shares.max(axis=0) + UNSEEN))
    if n_check:
        calibrate(model, [profiles[r] for r in check], labels[check])
    return model


def calibrate(model: Model, profiles: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
    """Set the softmax's sharpness to the most likely one, and the limit of familiarity
    from these labelled texts."""
    logits = np.array([shares @ model.scores[buckets] for buckets, shares in profiles]) + model.bias

    def loss(sharpness):
        p = softmax(logits * sharpness)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-12)).mean()
    model.sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
    familiar = np.array([shares @ model.log_shares[buckets] for buckets, shares in profiles])
    low = np.quantile(familiar, 0.01)
    model.spread = float(max(low - model.log_shares.mean(), 0))
    model.limit = float(low - MARGIN * model.spread)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", id_column: str = "doc_id",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit on a seeded sample of about ``texts_per_language`` whole texts each.

    Rows without a label or a letter are left out.  The sample is drawn by a hash
    of the id, so the same rows give the same model."""
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[label]: r["count"] for r in labelled.where(F.col(label).isNotNull())
              .groupBy(label).count().collect()}
    classes = sorted(counts)
    if not classes:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(BUCKETS))
    rate = F.create_map(*[F.lit(v) for c in classes for v in (c, min(1.0, texts_per_language / counts[c]))])
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(3), F.col(id_column)), 11) / float(1 << 53)
    sample = usable.where(drawn < rate[F.col(label)]).select(
        F.col(id_column).cast("string").alias("id"), F.col(label).alias("label"), F.col(text).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for value in batch.column(2).cast(pa.large_binary()):
                shared = text_profile(np.frombuffer(value.as_py(), np.uint8))
                buckets.append(np.flatnonzero(shared).astype(np.int16))
                shares.append(shared[buckets[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b.tobytes() for b in buckets], pa.binary()),
                 pa.array([s.tobytes() for s in shares], pa.binary())], ["id", "label", "buckets", "shares"])

    rows = sorted(sample.mapInArrow(profile, "id string, label string, buckets binary, shares binary")
                  .collect(), key=lambda r: (r["id"] or "", r["label"], r["buckets"], r["shares"]))
    classes = sorted({r["label"] for r in rows})
    if not classes:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros(BUCKETS))
    return fit([(np.frombuffer(r["buckets"], np.int16).astype(np.int64),
                 np.frombuffer(r["shares"], np.float32)) for r in rows],
               np.array([classes.index(r["label"]) for r in rows]), classes)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated probability ``score`` and
    ``rejected``.

    A text whose n-grams are unlike those of the labelled texts is rejected.  A NULL text
    or one without a letter is ``und`` with score 0 and rejected, and so is every text if
    the model knows no language.  Only the text is read: other
    columns may hold anything; the three added names replace columns so called.
    """
    added = ["lang_pred", "score", "rejected"]
    plain = docs.drop(*added)
    given = plain.select("*", F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("_read_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            readable = column.is_valid().to_numpy(zero_copy_only=False)
            data, ends = column_bytes(column)
            names, scores, rejected = [], [], []
            for row, ok in enumerate(readable):
                if not ok or not model.classes:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                logits, familiar = model.read(data[ends[row]:ends[row + 1]])
                p = model.probabilities(logits)
                rejected.append(not familiar)
                names.append(model.classes[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*batch.schema.names[:-1], *added])

    return given.mapInArrow(run, StructType([
        *plain.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("rejected", BooleanType())]))
