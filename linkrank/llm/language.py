"""Telling the language of a text by cross-parsing.

A text is cut into the fewest phrases that a sample of a language contains:
each phrase is the longest match from where the last one ended.  The language
whose sample needs the fewest phrases wins.  A suffix automaton of the sample
gives the matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.context import bound_batches
from linkrank.llm.words import kept_in_worker

UNKNOWN = "und"
SEGMENT = 512
BATCH_CHARS = 1 << 21

#: The score is the winner's probability if this many characters had to decide.
SCORED_CHARS = 20

_RESULT = StructType().add("lang", "string").add("score", "double")


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _normal(text: str) -> np.ndarray:
    """Code points of a text in lower case, with single spaces for all that is
    no letter, and one before and after."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = kept_in_worker("letters", _letters)[points]
    points = np.where(letter, points, 32)
    return points[letter | np.concatenate([[True], letter[:-1]])]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``symbols``, by state; 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = steps[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(steps)
        steps.append(dict(steps[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[new] = link[target] = copy
        while at >= 0 and steps[at].get(symbol) == target:
            steps[at][symbol] = copy
            at = link[at]
    return steps


class Transitions:
    """Transitions of an automaton in one flat hash table, so that their number counts
    and not that of states times letters."""

    def __init__(self, steps: list[dict[int, int]]):
        """Symbols are numbers from 1 to 2**31 - 1."""
        sizes = np.fromiter(map(len, steps), np.int64, len(steps))
        keys = np.repeat(np.arange(len(steps)), sizes) << 31 | np.fromiter((s for known in steps for s in known), np.int64, sizes.sum())
        to = np.fromiter((t for known in steps for t in known.values()), np.int64, sizes.sum())
        bits = len(keys).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        # A key that finds its slot taken goes to the next free one behind it.
        self.keys = np.full((1 << bits) + len(keys) + 1, -1, np.int64)
        self.to = np.zeros(len(self.keys), np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.to[slot[placed]] = to[placed]
            keys, to, slot = keys[~placed], to[~placed], slot[~placed] + 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def after(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state for each state and symbol, or 0 if there is none."""
        keys = states << 31 | symbols
        slot = self._slot(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.to[slot], 0)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slot[open_] += 1
            held = self.keys[slot[open_]]
            found = held == keys[open_]
            out[open_[found]] = self.to[slot[open_[found]]]
            open_ = open_[~found & (held >= 0)]
        return out


class CrossParser:
    """Phrase counts of texts under the samples of several languages."""

    def __init__(self, samples: dict[str, str]):
        normal = {language: _normal(text) for language, text in sorted(samples.items())}
        letters = np.unique(np.concatenate([np.zeros(0, np.uint32), *normal.values()]))
        self.classes = np.zeros(0x110000, np.int32)  # 0: in no sample
        self.classes[letters] = np.arange(1, len(letters) + 1)
        self.languages = list(normal)
        self.tables = [Transitions(suffix_automaton(self.classes[p].tolist())) for p in normal.values()]
        every = np.arange(len(letters) + 1)
        self.begins = [table.after(np.zeros(len(every), np.int64), every) for table in self.tables]
        self.bits = np.array([np.log2(len(p) + 1) for p in normal.values()])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns).

        All segments of :data:`SEGMENT` characters advance together, so a
        phrase also ends where a segment does.  A letter that the sample of a
        language lacks counts as two phrases, one that it has as one at most.
        """
        codes = self.classes[np.concatenate(texts)]
        sizes = np.array([len(t) for t in texts])
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), parts)
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
        start = np.repeat(np.cumsum(sizes) - sizes, parts) + inside
        length = np.minimum(sizes[owner] - inside, SEGMENT)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        counts = np.zeros((len(texts), len(self.tables)), np.int64)
        for i, (table, begin) in enumerate(zip(self.tables, self.begins)):
            # No step leads on from state -1, so the next letter begins a phrase.
            state, begun = np.full(len(owner), -1, np.int64), np.zeros(len(owner), np.int64)
            for step, n in enumerate(active):
                code = codes[start[:n] + step]
                after = table.after(state[:n], code)
                stuck = np.flatnonzero(after == 0)
                after[stuck] = begin[code[stuck]]
                begun[stuck] += 1
                missing = stuck[after[stuck] == 0]
                begun[missing] += 1
                after[missing] = -1
                state[:n] = after
            counts[:, i] = np.bincount(owner, begun, len(texts))
        return counts

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """The language and score of each text of an Arrow array."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            points = _normal(text.as_py() or "")
            if self.languages and len(points) > 1:
                held.append((i, points))
                size += len(points)
            if held and (size > BATCH_CHARS or i == len(texts) - 1):
                cost = self.phrases([p for _, p in held]) * self.bits / np.array([[len(p)] for _, p in held])
                best = cost.argmin(1)
                share = 1 / np.exp2(SCORED_CHARS * (cost.min(1, keepdims=True) - cost)).sum(1)
                for (j, _), b, s in zip(held, best, share):
                    out[j] = (self.languages[b], float(s))
                held, size = [], 0
        return out


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang", texts: int = 20, usual: int = 10_000) -> dict[str, str]:
    """Sample text of each language in ``docs``: ``texts`` whole documents a
    language, picked by a hash of their ``doc_id``.  Documents of more than
    ``usual`` characters are picked last, the shortest first, so that samples stay
    small.  Rows without a language or text are left out."""
    known = docs.where(F.col(lang).isNotNull() & (F.col(text) != ""))
    order = Window.partitionBy("language").orderBy("size", "pick", "doc_id")
    picked = (
        known.select("doc_id", F.col(lang).alias("language"), F.greatest(F.length(text), F.lit(usual)).alias("size"), F.xxhash64("doc_id").alias("pick"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    )
    rows = known.select("doc_id", F.col(text).alias("text")).join(F.broadcast(picked), "doc_id").select("language", "pick", "text").collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row["language"], []).append(row["text"])
    return {language: " ".join(parts) for language, parts in samples.items()}


def predicted_language(text: str | Column, samples: dict[str, str]) -> Column:
    """Struct of the language of each whole text and a score from 0 to 1.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if there are no samples.
    """
    bound_batches()

    def predict(texts: pa.Array) -> pa.Array:
        parser = kept_in_worker(f"parser {hash(tuple(samples.items()))}", lambda: CrossParser(samples))
        languages, scores = zip(*parser.predict(texts)) if len(texts) else ([], [])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Spark may run a deterministic function again for a filter on its result.
    return F.arrow_udf(predict, _RESULT).asNondeterministic()(text)
