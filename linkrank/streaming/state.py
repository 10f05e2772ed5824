"""Per-document state of the streaming in-link counter.

Kept free of this package's imports and shipped to executors by value, so
Python workers need only pandas.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELTA_SCHEMA = "url string, delta int"
STATE_SCHEMA = "fetched_us long, targets array<string>"


def current_fetch_deltas(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Turn a document's fetches into in-link count changes.

    The state holds the document's current fetch (greatest fetch time seen)
    and its distinct targets.  A strictly newer fetch replaces it: targets it
    adds count +1, targets it drops count -1.  Older or repeated fetches
    change nothing.
    """
    rows = pd.concat(list(batches), ignore_index=True)
    newest = rows.loc[rows["fetched_us"].idxmax()]
    if state.exists:
        old_time, old_targets = state.get
        old = set(old_targets or [])
    else:
        old_time, old = None, set()
    if old_time is not None and int(newest["fetched_us"]) <= int(old_time):
        yield pd.DataFrame({"url": pd.Series([], dtype=object), "delta": pd.Series([], dtype="int32")})
        return
    new = set(newest["targets"]) if newest["targets"] is not None else set()
    added = sorted(new - old)
    removed = sorted(old - new)
    state.update((int(newest["fetched_us"]), sorted(new)))
    yield pd.DataFrame(
        {"url": added + removed, "delta": pd.Series([1] * len(added) + [-1] * len(removed), dtype="int32")}
    )
