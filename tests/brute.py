"""Plain-Python restatements of the job definitions, used as test oracles.

They are deliberately naive (row at a time, whole table in memory) and only
run on the small test tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

WIRE = ["author_id", "created_at", "edit_history_tweet_ids", "geo", "lang",
        "source", "text", "matching_rules", "tag"]

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")


def as_string(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(value)


def decode(body: bytes):
    """(reason, envelope) for one message body; reason None when accepted."""
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, strict=False)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if not isinstance(obj.get("data"), dict):
        return "no_data", None
    return None, obj


def repair(text):
    if text is None:
        return None
    if any(ord(c) > 0xFF for c in text):
        return text
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return text


def event_ts(created_at):
    if created_at is None:
        return None
    m = _ISO.match(created_at)
    if not m:
        return None
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                        int(m.group(5)), int(m.group(6)), micros, tzinfo=timezone.utc)
    except ValueError:
        return None


def bronze_row(obj):
    data = obj["data"]
    row = {k: as_string(data.get(k)) for k in WIRE}
    row["text"] = repair(row["text"])
    for k in ("matching_rules", "tag"):
        if row[k] is None:
            row[k] = as_string(obj.get(k))
    row["id"] = as_string(data.get("id"))
    row["event_ts"] = event_ts(row["created_at"])
    row["event_date"] = row["event_ts"].date() if row["event_ts"] else None
    return row


def letter_runs(text):
    out, cur = [], []
    for ch in text.lower():
        if ch.isalpha():
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def translate(lang, text, words):
    if text is None:
        return None
    if lang == "en":
        return text
    table = words.get(lang, {})
    return " ".join(table.get(t, t) for t in letter_runs(text))


def scores(text_en, lexicon):
    totals = {}
    for t in letter_runs(text_en):
        for label, weight in lexicon.get(t, []):
            totals[label] = totals.get(label, 0) + weight
    return totals


def sentiment(text_en, lexicon):
    if text_en is None:
        return None
    s = scores(text_en, lexicon)
    pos, neg = s.get("POS", 0), s.get("NEG", 0)
    return "POS" if pos > neg else "NEG" if pos < neg else "NEU"


def top(text_en, lexicon, fallback):
    if text_en is None:
        return None
    s = {k: v for k, v in scores(text_en, lexicon).items() if v > 0}
    if not s:
        return fallback
    best = max(s.values())
    return min(k for k, v in s.items() if v == best)


def load(path, columns=None):
    import pyarrow.parquet as pq

    return pq.read_table(path, columns=columns).to_pylist()


def bronze(folder, keep=()):
    """All accepted bronze rows of a folder, with optional message columns."""
    rows = []
    for m in load(f"{folder}/post_messages.parquet"):
        reason, obj = decode(m["body"])
        if reason:
            continue
        row = bronze_row(obj)
        for k in keep:
            row[k] = m[k]
        rows.append(row)
    return rows


def word_tables(folder):
    words = {}
    for r in load(f"{folder}/word_map.parquet"):
        words.setdefault(r["lang"], {})[r["word"]] = r["word_en"]
    return words


def lexicons(folder):
    lex = {}
    for r in load(f"{folder}/label_lexicon.parquet"):
        lex.setdefault(r["task"], {}).setdefault(r["word"], []).append((r["label"], r["weight"]))
    return lex


def first_per_key(rows):
    """Reject null keys; keep the smallest id per (author_id, created_at), nulls last."""
    best = {}
    for r in rows:
        if r["author_id"] is None or r["created_at"] is None:
            continue
        key = (r["author_id"], r["created_at"])
        rank = (r["id"] is None, r["id"] or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return [v[1] for v in best.values()]


def gold_enriched(folder):
    words, lex = word_tables(folder), lexicons(folder)
    out = []
    for r in first_per_key(bronze(folder)):
        r = dict(r)
        r["text_en"] = translate(r["lang"], r["text"], words)
        r["sentiment_analysis"] = sentiment(r["text_en"], lex["sentiment"])
        r["emotion_analysis"] = top(r["text_en"], lex["emotion"], "neutral")
        r["topic_detector"] = top(r["text_en"], lex["topic"], "other")
        out.append(r)
    return out


def top_prediction(preds):
    scored = [p for p in (preds or []) if p["score"] is not None]
    if not scored:
        return None, None
    best = max(p["score"] for p in scored)
    label = min(p["label"] for p in scored if p["score"] == best)
    return label, best


def latest_runs(folder):
    runs = {}
    for r in load(f"{folder}/model_outputs.parquet"):
        key = (r["scored_at"], r["model_version"])
        if r["post_id"] not in runs or key > (runs[r["post_id"]]["scored_at"], runs[r["post_id"]]["model_version"]):
            runs[r["post_id"]] = r
    return runs


def gold_predicted(folder):
    runs = latest_runs(folder)
    out = []
    for r in first_per_key(bronze(folder)):
        r = dict(r)
        run = runs.get(r["id"]) if r["id"] is not None else None
        r["text_en"] = None
        for model, col in (("sentiment", "sentiment_analysis"), ("emotion", "emotion_analysis"),
                           ("topic", "topic_detector")):
            r[col] = top_prediction(run[model])[0] if run else None
        out.append(r)
    return out
