"""Dashboard delivery over HTTP, from the executors.

Rows are posted as JSON arrays in bounded chunks, one request per chunk,
with retries on failure; a non-2xx reply that persists raises so
the batch fails visibly and is retried from its checkpoint.
"""

from __future__ import annotations

import time
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _post(url: str, payload: bytes, retries: int, backoff: float, timeout: float) -> None:
    last = None
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(url, data=payload, headers={"Content-Type": "application/json"})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                if 200 <= resp.status < 300:
                    return
                last = RuntimeError(f"HTTP {resp.status}")
        except OSError as exc:
            last = exc
        time.sleep(backoff * (2 ** attempt))
    raise RuntimeError(f"delivery to dashboard failed: {last}")


def http_post(retries: int = 3, backoff: float = 0.5, timeout: float = 10.0):
    """The default transport: POST with retries, raising when delivery fails."""
    def transport(url: str, payload: bytes) -> None:
        _post(url, payload, retries, backoff, timeout)
    return transport


def push_rows(df: DataFrame, url: str, batch_rows: int = 500, transport=None) -> None:
    """Send the rows of ``df`` as JSON arrays of at most ``batch_rows`` objects.

    Runs on the executors, one transport per partition; nothing is sent for
    an empty frame.
    """
    send_one = transport or http_post()
    rows = df.select(F.to_json(F.struct(*df.columns)).alias("j"))

    def send(partition):
        chunk = []
        for r in partition:
            chunk.append(r["j"])
            if len(chunk) >= batch_rows:
                send_one(url, ("[" + ",".join(chunk) + "]").encode("utf-8"))
                chunk = []
        if chunk:
            send_one(url, ("[" + ",".join(chunk) + "]").encode("utf-8"))

    rows.foreachPartition(send)


def http_sink(url: str, batch_rows: int = 500, transport=None):
    """A dashboard sink for PushUpdates that sends each changed batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        push_rows(batch, url, batch_rows, transport)
    return sink




def post_payloads(payloads: DataFrame, urls: dict[str, str], feed_col: str = "feed",
                  payload_col: str = "payload", transport=None) -> None:
    """POST each payload row (already a JSON array text) to its feed's endpoint.

    ``urls`` maps a feed name to its endpoint; a frame without ``feed_col``
    uses the single entry of ``urls``. An empty frame sends nothing, and
    counts are absolute, so a repeated delivery is harmless.
    """
    has_feed = feed_col in payloads.columns
    if not has_feed and len(urls) != 1:
        raise ValueError("payloads without a feed column need exactly one endpoint")
    default = next(iter(urls.values())) if not has_feed else None
    send_one = transport or http_post()
    rows = payloads.select(F.col(feed_col) if has_feed else F.lit(None).alias(feed_col), payload_col)

    def send(partition):
        for r in partition:
            url = urls.get(r[feed_col]) if has_feed else default
            if url is None:
                raise KeyError(f"no endpoint for feed {r[feed_col]!r}")
            send_one(url, r[payload_col].encode("utf-8"))

    rows.foreachPartition(send)
