"""Toxic spans by a linear-chain conditional random field, summed up to a score for each document.

Labels exist for whole documents. For training, a word of a toxic document counts as toxic if the word or
one of its beginnings is far more frequent in toxic documents than in clean ones; the field then learns from
these labelled tokens. Forward-backward gives every token its marginal probability, and a logistic
function of their sum, largest value and density gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenline.llm.words import WordBlock, word_blocks

# Feature weights are kept in a table of this size, by hash.
SLOTS = 1 << 18
# Beginnings of words, in bytes, that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
# Labelled documents read for training, at most, of each label: those whose ids have the lowest hashes.
TOXIC_ROWS, CLEAN_ROWS = 1500, 3000
# A token is labelled toxic if one of its features is this many times as frequent in toxic documents.
LIFT = 6.0
_CHAINS = 512


def token_features(block: WordBlock) -> np.ndarray:
    """Slots of each word's features, one column per kind."""
    kinds = [block.hashes(), *(block.prefix_hashes(n) for n in BEGINNINGS)]
    return np.stack([(k % np.uint64(SLOTS)).astype(np.int32) for k in kinds], axis=1)


@dataclass
class ToxicityModel:
    """Emission weights by slot, the bias, moves between clean (0) and toxic (1), and the document's logistic weights."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    start: np.ndarray
    document: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each token is toxic; ``first`` are the places where texts begin."""
        odds = np.exp(np.clip(self.weights[features].sum(axis=1) + self.bias, -30, 30))
        return chain_marginals(odds, first, self.moves, self.start)

    def document_scores(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_summary(p, first) @ self.document, -30, 30)))


def chain_marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marginals of a two-state chain that starts anew at every place in ``first``.

    The tokens are cut into equal stretches that are worked on side by side: their transfer matrices link the
    stretches, so the result is exact for texts of any length.
    """
    n = len(odds)
    if not n:
        return np.zeros(0)
    steps = -(-n // _CHAINS)
    size = steps * _CHAINS
    fresh = np.zeros(size, dtype=bool)
    fresh[first[first < n]] = True
    fresh[n:] = True
    odds = np.concatenate((odds, np.ones(size - n))).reshape(_CHAINS, steps).T
    fresh = fresh.reshape(_CHAINS, steps).T
    # step[t][i][j]: from state i to state j, with token t's emission.
    step = [[np.where(fresh, start[j], moves[i, j]) * (odds if j else 1.0) for j in (0, 1)] for i in (0, 1)]

    whole = np.zeros((2, 2, _CHAINS))
    whole[0, 0] = whole[1, 1] = 1
    for t in range(steps):
        whole = np.stack((whole[:, 0] * step[0][0][t] + whole[:, 1] * step[1][0][t],
                          whole[:, 0] * step[0][1][t] + whole[:, 1] * step[1][1][t]), axis=1)
        whole /= whole.sum(axis=(0, 1))
    ahead, behind = np.full((2, _CHAINS), 0.5), np.full((2, _CHAINS), 0.5)
    for k in range(1, _CHAINS):
        v = ahead[:, k - 1] @ whole[:, :, k - 1]
        ahead[:, k] = v / v.sum()
        v = whole[:, :, _CHAINS - k] @ behind[:, _CHAINS - k]
        behind[:, _CHAINS - k - 1] = v / v.sum()
    forward = np.empty((steps, 2, _CHAINS))
    a, b = ahead
    for t in range(steps):
        a, b = a * step[0][0][t] + b * step[1][0][t], a * step[0][1][t] + b * step[1][1][t]
        total = a + b
        a, b = a / total, b / total
        forward[t, 0], forward[t, 1] = a, b
    found = np.empty((steps, _CHAINS))
    a, b = behind
    for t in range(steps - 1, -1, -1):
        toxic = forward[t, 1] * b
        found[t] = toxic / (toxic + forward[t, 0] * a)
        a, b = a * step[0][0][t] + b * step[0][1][t], a * step[1][0][t] + b * step[1][1][t]
        total = a + b
        a, b = a / total, b / total
    return found.T.ravel()[:n]


def _summary(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the score of a document is made of; ``first`` has one place more than there are documents."""
    n = np.diff(first)
    sums = np.concatenate(([0.0], np.cumsum(p)))
    expected = np.maximum(sums[first[1:]] - sums[first[:-1]], 0)
    top = np.zeros(len(n))
    if len(p):
        some = n > 0
        top[some] = np.maximum.reduceat(p, first[:-1][some])
    return np.stack([np.ones(len(n)), top, np.log1p(expected), np.log1p(100 * expected / np.maximum(n, 1))], axis=1)


def train(texts: pa.ChunkedArray, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Fit the field and the document weights on labelled texts. Without texts of both labels, scores are the share of label 1.

    Whatever covers all texts is worked out block by block, so that little more than the features is in memory at a time.
    """
    features, first, blocks = [np.zeros((0, 1 + len(BEGINNINGS)), np.int32)], [np.zeros(1, np.int64)], []
    for block in word_blocks(texts):
        features.append(token_features(block))
        first.append(block.first[1:] + first[-1][-1])
        blocks.append(block.rows)
    features, first = np.concatenate(features), np.concatenate(first)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    positive = int(toxic.sum())
    if not positive or positive == len(texts):
        share = (positive + 0.5) / (len(texts) + 10)
        return ToxicityModel(np.zeros(SLOTS, np.float32), -10.0, np.ones((2, 2)), np.ones(2),
                             np.array([np.log(share / (1 - share)), 0, 0, 0]))

    # Documents of each label that hold a feature.
    held = np.zeros((2, SLOTS))
    for start, stop in blocks:
        own = slice(first[start], first[stop])
        for kind in features[own].T:
            pairs = np.unique(owner[own] * SLOTS + kind)
            for label in (0, 1):
                held[label] += np.bincount(pairs[toxic[pairs // SLOTS] == label] % SLOTS, minlength=SLOTS)
    lift = ((held[1] + 0.1) / positive) / ((held[0] + 0.5) / (len(texts) - positive))
    telling = (lift >= LIFT) & (held[1] >= max(3, 0.01 * positive))
    labels = telling[features].any(axis=1) & (toxic[owner] == 1)

    # Short stretches around toxic tokens, around the same words in clean texts, and all over the texts.
    rng = np.random.default_rng(5)
    like = np.flatnonzero(telling[features].any(axis=1))
    centres = np.concatenate([rng.permutation(like)[:12_000], rng.integers(0, len(labels), 12_000)])
    width = 9
    places = np.clip(centres[:, None] + np.arange(-(width // 2), width // 2 + 1), 0, len(labels) - 1)
    same = owner[places] == owner[centres][:, None]
    x, y = features[places], labels[places].astype(np.int64)
    weights, bias, moves = np.zeros(SLOTS), 0.0, np.zeros((2, 2))
    square, bias_square, move_square = np.full(SLOTS, 1e-3), 1e-3, np.full((2, 2), 1e-3)
    pairs = same[:, 1:] & same[:, :-1]
    wanted = np.array([[(pairs & (y[:, :-1] == i) & (y[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)]) / len(x)
    for _ in range(rounds):
        odds = np.exp(np.clip(weights[x].sum(axis=2) + bias, -30, 30))
        p, expected = _stretch_marginals(odds, same, np.exp(moves))
        error = np.where(same, p - y, 0.0) / len(x)
        slope = np.bincount(x.ravel(), np.repeat(error.ravel(), x.shape[2]), SLOTS) + 1e-6 * weights
        square += slope ** 2
        weights -= 0.5 * slope / np.sqrt(square) * (slope != 0)
        bias_square += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
        slope = expected / len(x) - wanted
        move_square += slope ** 2
        moves -= 0.2 * slope / np.sqrt(move_square)
    model = ToxicityModel(weights.astype(np.float32), float(bias), np.exp(moves), np.ones(2), np.zeros(4))
    parts = []
    for start, stop in blocks:
        places = first[start:stop + 1] - first[start]
        parts.append(_summary(model.marginals(features[first[start]:first[stop]], places[:-1]), places))
    model.document = _logistic(np.concatenate(parts), toxic)
    return model


def _stretch_marginals(odds: np.ndarray, same: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of many short chains at once, and how often each move is expected in all of them."""
    n, width = odds.shape
    emit = np.stack([np.ones_like(odds), odds], axis=2)
    step = np.where((same[:, 1:] & same[:, :-1])[:, :, None, None], moves, 1.0)
    forward, back = np.empty((n, width, 2)), np.ones((n, width, 2))
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        v = np.einsum("ni,nij->nj", forward[:, t - 1], step[:, t - 1]) * emit[:, t]
        forward[:, t] = v / v.sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        v = np.einsum("nij,nj->ni", step[:, t], back[:, t + 1] * emit[:, t + 1])
        back[:, t] = v / v.sum(axis=1, keepdims=True)
    both = forward * back
    joint = forward[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(axis=2), joint[same[:, 1:] & same[:, :-1]].sum(axis=0)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held towards zero."""
    w = np.zeros(x.shape[1])
    keep = np.diag([1e-3, *[0.05] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
    return w


def train_on(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic") -> ToxicityModel:
    """Train on labelled rows that ``learn_from`` admits: ``TOXIC_ROWS`` toxic and ``CLEAN_ROWS`` clean ones at most.

    Where these bounds leave out more of one label than of the other, the document scores are set back to the ratio
    of all admitted rows, so a score means the same chance for inputs of any size.
    """
    admitted = labels.where(learn_from & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("y"))
    picked = None
    for label, most in ((1, TOXIC_ROWS), (0, CLEAN_ROWS)):
        part = admitted.where(F.col("y") == label).orderBy(F.xxhash64(id_col), id_col).limit(most)
        picked = part if picked is None else picked.union(part)
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(picked), id_col).select(
        "text", "y").distinct().orderBy("y", F.xxhash64("text")).toArrow()
    model = train(rows["text"], np.asarray(rows["y"]).astype(np.int64))
    held = dict(admitted.groupBy("y").count().collect())
    toxic, clean = held.get(1, 0), held.get(0, 0)
    # Rows that each sampled one stands for, toxic against clean.
    model.document[0] += np.log(max(1.0, toxic / TOXIC_ROWS) / max(1.0, clean / CLEAN_ROWS))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(batch.num_columns - 1)):
            first = block.first
            p = model.marginals(token_features(block), first[:-1])
            # Runs of toxic tokens within a text, in characters from the text's beginning.
            hit = np.flatnonzero(p >= 0.5)
            owner = block.owner[hit]
            new = np.ones(len(hit), dtype=bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
            last = np.append(new[1:], True) if len(hit) else new
            chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            origin = chars[block.text_starts][owner]
            starts = (chars[block.starts[hit]] - origin)[new]
            ends = (chars[block.ends[hit]] - origin[:])[last]
            offsets = np.searchsorted(owner[new], np.arange(len(first)))
            spans = pa.StructArray.from_arrays([pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], ["start", "end"])
            kept = [batch.column(i).slice(block.rows[0], len(first) - 1) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(model.document_scores(p, first)), pa.ListArray.from_arrays(offsets.astype(np.int32), spans)],
                names=[*batch.schema.names[:-1], "_score", "_spans"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with _score (0 to 1) and _spans, the toxic stretches as character offsets of each text.

    Null and empty texts have no spans and the score of a text without toxic words.
    """
    given = docs.withColumn("_read", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    schema = docs.withColumns({"_score": F.lit(0.0), "_spans": F.expr("array(named_struct('start', 0, 'end', 0))")}).schema
    return given.mapInArrow(lambda batches: _score(batches, model), schema)
