"""Token counts of whole texts under a byte-level BPE tokenizer, without making the tokens of any text.

Such a tokenizer first splits a text into pre-tokens (a word with the space before it, a number, a run of signs)
and then cuts every pre-token into pieces by itself. So the pieces of each different pre-token are counted once,
joined to how often each document holds it, and added up.

Documents travel in slices of some megabytes. A slice sends each different pre-token once to the bucket that it
hashes to, however many documents hold it, and keeps its documents' frequencies as packed numbers.
"""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from lumenline.llm.storing import stored

# Text characters of a slice; a longer text is a slice of its own.
SLICE = 8 << 20
# Longer texts are split in parts of about this many characters, so that few pre-tokens exist at a time.
PART = 1 << 20
# Text bytes whose different pre-tokens make up one bucket.
BUCKET = 32 << 20

# How byte-level BPE splits texts.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two words always begins a pre-token.
_CUT = regex.compile(r"(?<=\S)(?= \S)")
# Characters that may be newer than the tokenizer library's Unicode tables: single ones below U+10000, and all beyond
# except emoji and common ideographs. The library itself splits texts that hold them.
_NEW = regex.compile(r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
                     r"\uab6c\uab6d\U00010000-\U0001efff\U0001fb00-\U0001ffff\U0002a6e0-\U0010ffff]")


class PreTokenizer:
    """Splits texts as the tokenizer's library does; special strings are pre-tokens of their own."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        specials = parts["added_tokens"]
        if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or parts["normalizer"] or any(t[k] for t in specials for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only byte-level tokenizers without normalizer and prefix space can be counted by pre-token")
        self.library = Tokenizer.from_str(definition).pre_tokenizer
        strings = sorted((t["content"] for t in specials), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None

    def frequencies(self, text: str) -> Counter:
        found: Counter = Counter()
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                found[part] += 1
            elif not part.isascii() and _NEW.search(part):
                found.update(part[s:e] for _, (s, e) in self.library.pre_tokenize_str(part))
            else:
                at = 0
                while at < len(part):
                    cut = _CUT.search(part, at + PART) if len(part) - at > PART else None
                    end = cut.start() if cut else len(part)
                    found.update(PRE_TOKENS.findall(part[at:end]))
                    at = end
        return found


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of numbers below 2**32, byte by byte of equal weight, compressed."""
    planes = np.array(columns, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, columns: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * columns * n, codec="zstd", asbytes=True), dtype=np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(columns, n).astype(np.int64)


def _send(words: list[str], buckets: int) -> tuple[list[dict], np.ndarray]:
    """Different pre-tokens packed for each bucket that they hash to, and the place of each one in that order."""
    bucket = np.fromiter((crc32(w.encode()) % buckets for w in words), dtype=np.int64, count=len(words))
    order = np.argsort(bucket, kind="stable")
    column = pa.array(words, pa.large_string()).take(pa.array(order))
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[:len(words) + 1]
    used, first = np.unique(bucket[order], return_index=True)
    sent = []
    for b, s, e in zip(used.tolist(), first.tolist(), [*first[1:].tolist(), len(words)]):
        letters = column.buffers()[2].slice(int(offsets[s]), int(offsets[e] - offsets[s]))
        sent.append({"bucket": b, "words": e - s, "bytes": letters.size, "lengths": _pack(np.diff(offsets[s:e + 1])),
                     "letters": pa.compress(letters, codec="zstd", asbytes=True)})
    places = np.empty(len(words), dtype=np.int64)
    places[order] = np.arange(len(words))
    return sent, places


def _slices(batches: Iterator[pa.RecordBatch], definition: str, buckets: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per slice: its documents, its different pre-tokens, and packed (place of the pre-token, count) pairs."""
    splitter, partition, made = PreTokenizer(definition), TaskContext.get().partitionId(), 0
    for batch in batches:
        lengths = np.concatenate(([0], np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False))))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(lengths, lengths[row] + SLICE, side="right")) - 1)
            words: defaultdict = defaultdict()
            words.default_factory = words.__len__
            first_met, counts, held, sizes = [], [], [], []
            for text in batch.column(1).slice(row, stop - row):
                text = text.as_py()
                found = splitter.frequencies(text)
                first_met.extend(map(words.__getitem__, found))
                counts.extend(found.values())
                held.append(len(found))
                sizes.append(len(text.encode()))
            sent, places = _send(list(words), buckets) if words else ([], np.zeros(0, dtype=np.int64))
            made += 1
            values = [(partition << 32) + made, batch.column(0).slice(row, stop - row).to_pylist(), sizes, held, sent, len(counts),
                      _pack(places[np.array(first_met, dtype=np.int64)], counts)]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)
            row = stop


def _count_pieces(sent: pa.Table, definition: str) -> pa.Table:
    """How many pieces each pre-token of a bucket has, packed for every slice that sent it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(definition)
    sizes = sent["words"].to_pylist()
    lengths = np.concatenate([_unpack(p, 1, n)[0] for p, n in zip(sent["lengths"].to_pylist(), sizes)])
    letters = b"".join(pa.decompress(p, n, codec="zstd", asbytes=True) for p, n in zip(sent["letters"].to_pylist(), sent["bytes"].to_pylist()))
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    pieces = []
    for at in range(0, len(words.dictionary), 2000):
        pieces += [len(e) for e in tokenizer.encode_batch_fast(words.dictionary.slice(at, 2000).to_pylist(), add_special_tokens=False)]
    pieces = np.array(pieces)[words.indices.to_numpy()]
    packed = [_pack(part) for part in np.split(pieces, np.cumsum(sizes)[:-1])]
    return pa.table({"slice": sent["slice"], "bucket": sent["bucket"], "words": sent["words"], "pieces": pa.array(packed, pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, held, pairs, packed, answers in zip(*batch.columns):
            answers = sorted((a["bucket"], a["words"], a["pieces"]) for a in answers.as_py() or [])
            pieces = np.concatenate([np.zeros(0, np.int64), *(_unpack(p, 1, n)[0] for _, n, p in answers)])
            places, counts = _unpack(packed.as_py(), 2, pairs.as_py())
            sums = np.concatenate(([0], np.cumsum(pieces[places] * counts)))
            held = held.values.to_numpy()
            ends = np.cumsum(held)
            yield pa.RecordBatch.from_arrays([ids.values, sizes.values, pa.array(sums[ends] - sums[ends - held])], names=names)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, _n_bytes (UTF-8) and _n_tokens of the whole text.

    ``tokenizer_file`` is a byte-level BPE definition of the tokenizers library; the counts equal those of its ``encode``
    without added begin or end tokens. Special strings inside a text are one token, as by its default. A null text
    counts as an empty one, with no tokens. Null and repeated ids are rows like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    buckets = max(1, (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BUCKET)
    layout = (f"slice long, ids array<{kind}>, sizes array<long>, held array<int>, "
              "sent array<struct<bucket: int, words: int, bytes: int, lengths: binary, letters: binary>>, pairs int, packed binary")
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], layout).schema)
    slices = stored(texts.mapInArrow(lambda b: _slices(b, definition, buckets, schema), layout), "pre-tokens")
    pieces = slices.select("slice", F.inline("sent")).groupBy("bucket").applyInArrow(
        lambda t: _count_pieces(t, definition), "slice long, bucket int, words int, pieces binary")
    answers = pieces.groupBy("slice").agg(F.collect_list(F.struct("bucket", "words", "pieces")).alias("answers"))
    return slices.drop("sent").join(answers, "slice", "left").select("ids", "sizes", "held", "pairs", "packed", "answers").mapInArrow(
        lambda b: _add_up(b, [id_col, "_n_bytes", "_n_tokens"]), f"`{id_col}` {kind}, _n_bytes long, _n_tokens long")
