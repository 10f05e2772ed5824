"""A text quality classifier with subword embeddings.

Every word, every pair of near words and every run of three or four bytes has a
learned vector, found by hash.  A document is the mean of its vectors, and a softmax layer gives the
probability of each label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from linkrank.context import bound_batches
from linkrank.llm.words import CHUNK_BYTES, mix, pieces, split_words

BUCKETS = 1 << 18

#: Words this far apart form pairs, which have vectors as single words do.
PAIRS = (1, 2)


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and byte runs, and the number of the text of each."""
    words = split_words(texts)
    hashes = words.hashes()
    found, owner = [(hashes % np.uint64(BUCKETS)).astype(np.int64)], [words.text]
    for apart in PAIRS:
        near = words.text[apart:] == words.text[:-apart]
        pair = mix(hashes[apart:][near] + mix(hashes[:-apart][near], apart), apart)
        found.append((pair % np.uint64(BUCKETS)).astype(np.int64))
        owner.append(words.text[apart:][near])
    raw = np.frombuffer(words.buffer, np.uint8).astype(np.uint64)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(raw)]
    run = raw.copy()
    for size in (2, 3, 4):
        run = run[:-1] | raw[size - 1 :] << np.uint64(8 * size - 8)
        if size > 2 and len(run):
            inside = text[: len(run)] == text[size - 1 :]
            found.append((mix(run[inside], size) % np.uint64(BUCKETS)).astype(np.int64))
            owner.append(text[: len(run)][inside])
    return np.concatenate(found), np.concatenate(owner)


def train(texts: list[bytes], labels: list[int], size: int = 8, epochs: int = 12, rate: float = 3.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit vectors and output layer by stochastic gradient descent.

    Returns the model folded into one number for each bucket and a constant:
    the mean of a text's numbers plus the constant is its log-odds of label 1,
    because everything after the mean is linear up to the softmax.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output, constant = np.zeros((2, size)), np.zeros(2)
    bags = []
    for text in texts:
        ids, count = np.unique(features([text])[0], return_counts=True)
        bags.append((ids.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
    steps, done = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            ids, share = bags[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[ids]
            odds = output @ mean + constant
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            constant -= step * 0.1 * error
            vectors[ids] -= step * np.outer(share * len(ids) ** 0.5, back)
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(constant[1] - constant[0])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", most: int = 6000, usual: int = 10_000) -> tuple[np.ndarray, float]:
    """Train on the whole texts of at most ``most`` labelled documents, picked by a
    hash of ``doc_id``.  Texts of more than ``usual`` bytes are picked last, the shortest
    first, so that training stays small.  Rows with a label other than 0 and 1 are left out."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = docs.where(F.col(text).isNotNull()).select("doc_id", F.greatest(F.octet_length(text), F.lit(usual)).alias("size"), F.xxhash64("doc_id").alias("pick"))
    chosen = sizes.join(known, "doc_id").orderBy("size", "pick", "doc_id", "label").limit(most)
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").where("text is not null").select("pick", "label", "text").collect()
    rows.sort()
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows])


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``CHUNK_BYTES``, cut at spaces."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def quality_score(text: str | Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability, from 0 to 1, that each whole text has label 1.  A null or
    empty text gets what the model says without evidence.  Texts of many megabytes are
    read in parts, without the pairs and runs across their few borders."""
    bound_batches()
    weights, constant = model

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, run in pieces(texts):
            count, total = np.zeros(len(run)), np.zeros(len(run))
            # A long text is a run of its own.
            for part in [run] if len(run) > 1 else ([p] for p in _parts(run[0] or b"")):
                ids, owner = features(part)
                count += np.bincount(owner, minlength=len(run))
                total += np.bincount(owner, weights[ids], len(run))
            odds = total / np.maximum(count, 1) + constant
            out.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        return pa.array(np.concatenate(out))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, DoubleType()).asNondeterministic()(text)
