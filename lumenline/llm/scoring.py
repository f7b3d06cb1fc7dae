"""Language-model scores of whole texts from a weighted backoff automaton.

States are words (and the start of a text). An arc follows each pair of words seen in training and
carries the pair's smoothed log-probability; a failure arc leaves each state for all other words, with
the state's backoff weight on top of the word's own probability. A text is read once from left to right:
every token takes its arc, or the failure arc, from the state that the token before it left.

Probabilities sum to one: a word w after a state v has (pairs + m * p(w)) / (seen + m), with the pairs
(v, w) and the words v seen in training and p(w) = (count + 1) / (tokens + different + 1).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenline.llm.blocks import SENT, SENT_SCHEMA, answers_of, send_keys, text_blocks, to_table, totals
from lumenline.llm.words import mix, word_blocks

_END = np.uint64(0xD1B54A32D192ED03)
WORDS, PAIRS = 1, 2
# How many observations of a state weigh as much as the words' own probabilities.
BACKOFF = 200.0

_SCORED = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, each text closed by its end, and where each text begins."""
    parts, firsts, at = [], [], 0
    for block in word_blocks(table["text"]):
        counts = block.counts + 1
        first = np.concatenate(([0], np.cumsum(counts)))
        tokens = np.full(int(first[-1]), _END, dtype=np.uint64)
        tokens[np.arange(len(block.starts)) + block.owner] = block.hashes()
        parts.append(tokens)
        firsts.append(first[:-1] + at)
        at += len(tokens)
    return np.concatenate(parts), np.concatenate(firsts)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    before = np.concatenate(([_END], tokens[:-1]))
    return mix(before * np.uint64(0xA0761D6478BD642F) + tokens)


def _send(table: pa.Table, buckets: int) -> pa.Table:
    block = table["block"][0].as_py()
    tokens, first = _tokens(table)
    learnt = np.repeat(~np.asarray(table["held_out"]), np.diff(np.append(first, len(tokens))))
    rows = []
    for kind, keys in ((WORDS, tokens), (PAIRS, _pairs(tokens))):
        values, places = np.unique(keys, return_inverse=True)
        rows += send_keys(block, kind, values, np.bincount(places[learnt], minlength=len(values)), buckets)
    return to_table(rows, SENT_SCHEMA)


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(texts):
        return _SCORED.empty_table()
    n, different = answers["n"][0].as_py(), answers["v"][0].as_py()
    tokens, first = _tokens(texts)
    _, places = np.unique(tokens, return_inverse=True)
    seen = answers_of(answers, WORDS)[places]
    own = (seen + 1.0) / (n + different + 1.0)
    log_own = np.log10(own)
    _, places = np.unique(_pairs(tokens), return_inverse=True)
    arcs = answers_of(answers, PAIRS)[places]
    ends = answers_of(answers, WORDS)[np.searchsorted(np.unique(tokens), _END)]
    state = np.concatenate(([ends], seen[:-1]))
    failure = np.log10(BACKOFF / (state + BACKOFF)) + log_own
    weights = np.where(arcs > 0, np.log10((arcs + BACKOFF * own) / (state + BACKOFF)), failure)
    return pa.Table.from_arrays([
        texts["id"], texts["held_out"], pa.array(np.diff(np.append(first, len(tokens)))),
        pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)), pa.array(np.full(len(first), n, dtype=np.int64)), pa.array(np.add.reduceat(log_own, first)),
        pa.array(np.add.reduceat(weights, first))], schema=_SCORED)


def backoff_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The automaton learns from all rows for which ``held_out`` (an expression of ``id``) is not true. Letters A-Z
    count as lower case; a null text is an empty one, which still has its end as a token. base_score is the
    log-probability by the words' own counts; score is the automaton's.
    """
    texts, blocks = text_blocks(docs, id_col, text_col)
    texts = texts.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    # One plan, so that Spark shuffles the texts and the keys once and uses both again.
    answers = totals(texts.groupBy("block").applyInArrow(lambda t: _send(t, blocks), SENT))
    corpus = answers.where(F.col("kind") == WORDS).agg(F.sum("total").alias("n"), F.sum("different").alias("v"))
    scored = texts.groupBy("block").cogroup(answers.join(F.broadcast(corpus)).groupBy("block")).applyInArrow(
        _score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
