"""Decoding of stored crawl payloads: base64 text of a zlib stream.

Spark SQL has no inflate function, so this is the one Arrow-batched pandas UDF
of the library.  It is a small per-row helper over the standard library's
``base64``, ``zlib`` and ``codecs``; Spark partitions and schedules the work.

A payload that does not decode completely never fails the job: the row keeps
the text of whatever inflated before the failure and is flagged.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.context import bound_batches

DECODED_TYPE = T.StructType(
    [
        T.StructField("html", T.StringType(), False),
        T.StructField("decode_ok", T.BooleanType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)

# Ship this module's functions to the executors by value, so Python workers
# need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compressed bytes fed to the inflater at a time.  A failing piece is replayed
# byte by byte, so an error keeps every byte that inflated before it.
_PIECE = 1 << 16


def inflate_payload(payload: str | None) -> tuple[str, bool, str | None]:
    """Decode one payload to ``(html, decode_ok, reason)``.

    ``reason`` is NULL for a complete stream, otherwise the first of
    ``empty_payload``, ``not_base64``, ``bad_header``, ``corrupt`` and
    ``truncated`` that applies.  Text is UTF-8 with every invalid sequence
    replaced by U+FFFD; for a partial stream an unfinished character at the
    end is left out, so the text is a prefix of the page's full text.
    """
    if payload is None or payload == "":
        return "", False, "empty_payload"
    try:
        raw = base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return "", False, "not_base64"

    inflater = zlib.decompressobj()
    pieces: list[bytes] = []
    failed_at = -1
    pos = 0
    while pos < len(raw) and not inflater.eof:
        chunk = raw[pos : pos + _PIECE]
        saved = inflater.copy()
        try:
            pieces.append(inflater.decompress(chunk))
        except zlib.error:
            inflater = saved
            for i in range(len(chunk)):
                try:
                    pieces.append(inflater.decompress(chunk[i : i + 1]))
                except zlib.error:
                    failed_at = pos + i
                    break
            break
        pos += len(chunk)

    data = b"".join(pieces)
    if failed_at < 0 and inflater.eof:
        return data.decode("utf-8", errors="replace"), True, None
    text = codecs.getincrementaldecoder("utf-8")(errors="replace").decode(data, final=False)
    if failed_at < 0:
        return text, False, "truncated"
    # The first two bytes are the zlib header; an error there means the bytes
    # never began a zlib stream.
    return text, False, ("bad_header" if failed_at < 2 else "corrupt")


@F.pandas_udf(DECODED_TYPE)
def _decode_batch(payloads: pd.Series) -> pd.DataFrame:
    rows = [inflate_payload(p) for p in payloads]
    return pd.DataFrame(rows, columns=["html", "decode_ok", "reason"])


def decode_payload(payload: Column) -> Column:
    """Struct ``(html, decode_ok, reason)`` of a base64 zlib payload column.

    Pages are many times larger than their payloads, so these reach Python in
    small batches.
    """
    bound_batches()
    # Spark would run a deterministic function again for a filter on its result.
    return _decode_batch.asNondeterministic()(payload)
