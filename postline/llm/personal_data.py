"""Personal data in text: e-mail and IP addresses, payment cards, phone numbers, account ids.

One Aho-Corasick pass finds the anchors (at-signs, digits, plus signs, URL
schemes, identifier cues). A small parser per kind then expands each anchor to
the whole item and validates it, so text without anchors costs one scan.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import SPANS, SPANS_DDL, open_table, per_value, span_report

BASE_KINDS = ["email", "ip", "card", "phone"]
#: Kinds in the order that breaks ties between spans with one start.
KINDS = [*BASE_KINDS, "account", "login_url", "hidden_email"]
RANK = {kind: i for i, kind in enumerate(KINDS)}

#: Words that announce an account or identity number.
CUES = ["account", "acct", "iban", "passport", "ssn", "social security"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What follows a cue: the separator, if there is one, and the number.
ACCOUNT = re.compile(r"(?i: ?(?:no|nr|number|id))?\.?(?: is)?( ?[:=#])? ?([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
SSN = re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![A-Za-z0-9])")
IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}")
LOGIN = re.compile(r"://[^\s/?#@]++@[A-Za-z0-9.-]+")
HIDDEN = re.compile(r" ?([A-Za-z0-9-]+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]+)+)")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def valid_iban(code: str) -> bool:
    """The checksum of an international bank account number."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the longest valid account number that starts at ``start`` ends; words in capitals may follow it."""
    code, valid = "", None
    if not IBAN_START.match(text, start):
        return None
    for at in range(start, end):
        if text[at] not in " -":
            code += text[at]
            if len(code) >= 15 and not text[at + 1:at + 2].isalnum() and valid_iban(code):
                valid = at + 1
    return valid


def lower_in_place(text: str) -> str:
    """The text in lower case, each character at its old position."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(low if len(low := c.lower()) == 1 else c for c in text)


class Finder:
    """Finds the spans of one text at a time; built once per task."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        for text, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), ("[at]", "hidden"), ("(at)", "hidden"),
                           *((d, "digit") for d in "0123456789"),
                           *((cue, "cue") for cue in CUES)]:
            self.anchors.add_word(text, (kind, len(text)))
        self.anchors.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """Spans (kind, start, end) in code points, by start, then kind.

        E-mail, IP, card and phone spans are leftmost and do not overlap
        within their kind. A candidate that fails validation still uses up
        its characters.
        """
        found: list[tuple[str, int, int]] = []
        email_end = ip_from = card_end = phone_end = 0
        for last, (kind, length) in self.anchors.iter(lower_in_place(text)):
            at = last - length + 1
            if kind == "digit":
                if at >= card_end and (m := CARD.match(text, at)):
                    card_end = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", at, card_end))
                if at >= ip_from:
                    if m := IP.match(text, at):
                        ip_from = m.end()
                        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                               for part in m[0].split(".")):
                            found.append(("ip", at, ip_from))
                    else:
                        ip_from = DIGITS.match(text, at).end()
            elif kind == "at":
                start = at
                while start > email_end and text[start - 1] in LOCAL:
                    start -= 1
                if start < at and (m := DOMAIN.match(text, at + 1)):
                    email_end = m.end()
                    found.append(("email", start, email_end))
            elif kind == "plus":
                if at >= phone_end and (m := PHONE.match(text, at)):
                    phone_end = m.end()
                    if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                        found.append(("phone", at, phone_end))
            elif kind == "cue":
                if (at == 0 or not text[at - 1].isalnum()) and (m := ACCOUNT.match(text, last + 1)):
                    start, end = m.span(2)
                    cue = text[at:last + 1].lower()
                    if cue == "iban":
                        end = iban_end(text, start, end)
                    elif cue in ("ssn", "social security") and (ssn := SSN.match(text, start)):
                        end = ssn.end()
                    elif not m[1] or sum(map(str.isdigit, m[2])) < 5:  # only a separator tells that this is the number
                        end = None
                    if end:
                        found.append(("account", start, end))
            elif kind == "scheme":
                start = at
                while start > 0 and at - start < 16 and text[start - 1].isalpha():
                    start -= 1
                if start < at and (m := LOGIN.match(text, at)):
                    found.append(("login_url", start, m.end()))
            elif m := HIDDEN.match(text, last + 1):
                end_of_name = at - (at > 0 and text[at - 1] == " ")
                start = end_of_name
                while start > 0 and text[start - 1] in LOCAL and end_of_name - start < 64:
                    start -= 1
                if start < end_of_name:
                    found.append(("hidden_email", start, m.end()))
        return sorted(set(found), key=lambda s: (s[1], RANK[s[0]], s[2]))


def _prepare():
    find = Finder()

    def apply(texts: list) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] if t else [] for t in texts], SPANS)
    return apply


find_spans = per_value(_prepare, SPANS_DDL)


def add_personal_data(df: DataFrame, text: str = "text", result: str = "spans") -> DataFrame:
    """Add the personal data of each text as an array of (kind, start, end).

    Offsets are code points, the end is exclusive. Whole texts are searched; a
    null or empty text has an empty array. An existing column named
    ``result`` is replaced; repeated rows each keep their own result.
    """
    return df.withColumn(result, find_spans(F.col(text)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of items per kind and where they stand."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    return span_report(add_personal_data(docs), BASE_KINDS)
