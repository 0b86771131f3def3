"""Quality scores from a small convolutional network over bytes, in numpy.

Input.  A text is its UTF-8 bytes.  Each byte is given by a learned vector and
one fixed channel that says whether the bytes around it repeat what stood a
few places earlier; stuttering text is otherwise invisible to filters that
see a few bytes at a time.

Network.  Learned filters look at overlapping chunks of ``WIDTH`` bytes,
``STRIDE`` apart, over the whole document.  Each filter keeps its strongest
response (max-pooling) and the share of chunks it responds to; a logistic
layer combines these into one probability.

Training.  The filters are fitted with Adam on ``sample`` labelled documents at most,
chosen by a seeded hash.  That sample and the fitted weights (some 3,000 numbers) are all that passes
the driver.  Training and scoring read whole texts, a bounded slice at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.llm.common import labelled_sample, prepare

WIDTH, STRIDE, EMBED, FILTERS = 8, 4, 6, 16
#: Distances, in bytes, at which repeats are looked for.
LAGS = range(2, 33)
#: Bytes scored at a time, so that a very long text needs no more memory than this.
SLICE = 1 << 20


@dataclass
class Network:
    embed: np.ndarray    # 256 x EMBED
    filters: np.ndarray  # WIDTH * (EMBED + 1) x FILTERS
    bias: np.ndarray     # FILTERS
    out: np.ndarray      # 2 * FILTERS + 1

    @classmethod
    def fresh(cls, seed: int) -> "Network":
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(size=shape).astype(np.float32)
        return cls(normal(256, EMBED) * 0.5, normal(WIDTH * (EMBED + 1), FILTERS) * 0.2, np.zeros(FILTERS, np.float32),
                   np.r_[normal(2 * FILTERS) * 0.1, np.float32(0)])

    def arrays(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out]


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where a byte and the three before it equal those at one fixed distance earlier, else 0."""
    found = np.zeros(len(data), bool)
    for lag in LAGS:
        if len(data) > lag + 3:
            same = data[lag:] == data[:-lag]
            pair = same[1:] & same[:-1]
            found[lag + 3:] |= pair[2:] & pair[:-2]
    return found


def chunks(data: np.ndarray, embed: np.ndarray) -> np.ndarray:
    """The overlapping chunks of a text as rows; short texts are filled up with zero bytes."""
    if len(data) < WIDTH or (len(data) - WIDTH) % STRIDE:
        fill = WIDTH - len(data) if len(data) < WIDTH else STRIDE - (len(data) - WIDTH) % STRIDE
        data = np.r_[data, np.zeros(fill, np.uint8)]
    values = np.empty((len(data), EMBED + 1), np.float32)
    np.take(embed, data, axis=0, out=values[:, :EMBED])
    values[:, EMBED] = repeats(data)
    windows = np.lib.stride_tricks.sliding_window_view(values.ravel(), WIDTH * (EMBED + 1))
    return windows[::STRIDE * (EMBED + 1)]


def features(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per filter, its strongest response and the share of chunks it responds to, over the whole text.

    Also returns the chunks that gave the strongest responses, and where they begin.
    """
    best, active, seen = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS), 0
    strongest, places = np.zeros((FILTERS, len(net.filters)), np.float32), np.zeros(FILTERS, np.int64)
    for at in range(0, max(len(data), 1), SLICE):
        start = max(0, at - STRIDE)
        rows = chunks(data[start:at + SLICE], net.embed)
        response = rows @ net.filters + net.bias
        top = response.argmax(axis=0)
        peak = response[top, np.arange(FILTERS)]
        more = peak > best
        best[more], strongest[more], places[more] = peak[more], rows[top[more]], start + top[more] * STRIDE
        active += (response > 0).sum(axis=0)
        seen += len(response)
    return np.r_[np.maximum(best, 0), active / seen, 1.0].astype(np.float32), strongest, places


def score(net: Network, text: str | None) -> float:
    """Probability from 0 to 1 that the text is good; NULL counts as an empty text."""
    z = features(net, np.frombuffer((text or "").encode("utf-8"), np.uint8))[0] @ net.out
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> Network:
    """Train on whole byte strings and their labels (0 or 1)."""
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the share of good labels, a half without any
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        net.out[:] = 0
        net.out[-1] = np.log(share / (1 - share))
        return net
    data = [np.frombuffer(t, np.uint8) for t in texts]
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in net.arrays()]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            grads = [np.zeros_like(a) for a in net.arrays()]
            for i in batch:
                x, strongest, top = features(net, data[i])
                error = 1 / (1 + np.exp(-np.clip(x @ net.out, -30, 30))) - labels[i]
                grads[3] += error * x
                back = error * net.out[:FILTERS] * (x[:FILTERS] > 0)
                grads[1] += strongest.T * back
                grads[2] += back
                into = (net.filters * back).T.reshape(FILTERS, WIDTH, EMBED + 1)[:, :, :EMBED]
                places = np.minimum(top[:, None] + np.arange(WIDTH), max(len(data[i]) - 1, 0))
                if len(data[i]):
                    np.add.at(grads[0], data[i][places], into)
            step += 1
            for a, g, (m, v) in zip(net.arrays(), grads, moments):
                g = g / len(batch) + 1e-4 * a
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, keep: Column | None = None, sample: int = 3000, seed: int = 0,
          id_column: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """Fit a network on labelled documents.

    ``labels`` has the id and a 0/1 label; rows with NULL in either are left
    out, and so are documents for which ``keep`` (a condition on the id) is not
    true.  At most ``sample`` documents are used, half of each label at most, each with its whole text.
    """
    prepare(docs.sparkSession)
    marked = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if keep is not None:
        marked = marked.withColumnRenamed("id", id_column).where(keep).withColumnRenamed(id_column, "id")
    rows = labelled_sample(docs, marked, sample // 2, seed, id_column, text).orderBy("id").collect()
    return fit([r.text.encode("utf-8") for r in rows], np.array([r.label for r in rows], np.float32), seed=seed)


def quality_score(text: Column, net: Network) -> Column:
    """Score of every text, read whole."""
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([score(net, t) for t in texts], dtype="float64")

    return run(text)
