"""Finding personal data in texts by expanding around anchors.

An Aho-Corasick automaton passes over each text once and stops at anchors: the
at-sign, the plus sign, digits, URL schemes and the words that announce an
account or a street. A small parser for each kind then grows the span from its
anchor and validates it. No parser scans the text on its own, so the cost
follows the number of anchors.

Kinds, in the order in which spans with the same start are listed:

* email, ip (four parts of at most 255), card (14 to 19 digits with a right
  Luhn sum) and phone (international, 10 to 15 digits);
* iban (right mod-97 sum), account (a number after a word such as "account"),
  login (user information inside a URL) and address (a house number beside a
  street word).
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.words import per_text

KINDS = ("email", "ip", "card", "phone", "iban", "account", "login", "address")

#: Words that announce an account number, and words for a street before or after its name.
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta")
STREET_BEFORE = ("rue ", "avenue ", "boulevard ", "calle ", "avenida ")
STREET_AFTER = (" street", " avenue", " road", " lane", "straße", "strasse")
SCHEMES = ("http://", "https://", "ftp://")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"s?(?: (?:number|no\.?|nr\.?|n°))?[ :#=]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.I)
LOGIN = re.compile(r"([^\s/@:]+(?::[^\s/@]*)?)@[A-Za-z0-9.-]+")
HOUSE_BEFORE = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5}(?: ?(?:bis|ter))?,? $")
HOUSE_AND_NAME = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5} (?:[A-Z][\w'-]* ?){1,4}$")
HOUSE_AFTER = re.compile(r" [0-9]{1,5}[a-z]?(?![0-9A-Za-z])")
STREET_NAME = re.compile(r"(?:(?:de|du|des|la|le|les|del|los) |[ld]')*[A-Z]\w*(?:[ -][A-Z]\w*)*")


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for text, kind in (("@", "at"), ("+", "plus")):
        found.add_word(text, (kind, 1))
    for kind, cues in (("account", ACCOUNT_CUES), ("before", STREET_BEFORE), ("after", STREET_AFTER), ("scheme", SCHEMES)):
        for cue in cues:
            for form in {cue, cue.title(), cue.upper()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def valid_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in text.split("."))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and luhn(digits)


def valid_phone(text: str) -> bool:
    return 10 <= sum(c.isdigit() for c in text) <= 15


def valid_iban(text: str) -> bool:
    packed = text.replace(" ", "")
    return 15 <= len(packed) <= 34 and int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Spans of personal data as (start, end, kind), code points, end exclusive.

    Matches of one kind never overlap and the leftmost wins; a match that
    fails its validation is dropped and its characters are not tried again.
    Spans of different kinds may overlap.
    """
    if not text:
        return []
    spans: list[tuple[int, int, str]] = []
    # Where the next match of each kind may start.
    email_from = ip_from = card_from = phone_from = iban_from = 0
    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= ip_from:
                if m := IP.match(text, at):
                    ip_from = m.end()
                    if valid_ip(m.group()):
                        spans.append((at, ip_from, "ip"))
                else:
                    ip_from = DIGITS.match(text, at).end()
            if at >= card_from:
                if m := CARD.match(text, at):
                    card_from = m.end()
                    if valid_card(m.group()):
                        spans.append((at, card_from, "card"))
                else:
                    card_from = at + 1
            if at >= iban_from and at >= 2 and text[at - 1].isupper() and text[at - 2].isupper() and (at == 2 or not text[at - 3].isalnum()):
                if (m := IBAN.match(text, at - 2)) and valid_iban(m.group()):
                    iban_from = m.end()
                    spans.append((at - 2, iban_from, "iban"))
        elif anchor == "at":
            start = at
            while start > email_from and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := EMAIL.match(text, start)):
                email_from = m.end()
                spans.append((start, email_from, "email"))
        elif anchor == "plus":
            if at >= phone_from and (m := PHONE.match(text, at)):
                phone_from = m.end()
                if valid_phone(m.group()):
                    spans.append((at, phone_from, "phone"))
        elif anchor == "account":
            if (at == 0 or not text[at - 1].isalnum()) and (m := ACCOUNT.match(text, last + 1)):
                spans.append((m.start(1), m.end(1), "account"))
        elif anchor == "scheme":
            if m := LOGIN.match(text, last + 1):
                spans.append((m.start(1), m.end(1), "login"))
        elif anchor == "before":
            near = max(0, at - 12)
            if (house := HOUSE_BEFORE.search(text[near:at])) and (name := STREET_NAME.match(text, last + 1)):
                spans.append((near + house.start(), name.end(), "address"))
        elif anchor == "after" and (last + 1 == len(text) or not text[last + 1].isalnum()):
            near = max(0, at - 80)
            if house := HOUSE_AND_NAME.search(text[near:at]):
                spans.append((near + house.start(), last + 1, "address"))
            elif text[at] != " " and (house := HOUSE_AFTER.match(text, last + 1)):
                start = text.rfind(" ", near, at) + 1 or near
                spans.append((start, house.end(), "address"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data of each text.

    Returns one row per row of `documents`: the id and `found`, an array of
    (start, end, kind) ordered by start and kind. A null or empty text has an
    empty array; repeated rows are each answered.
    """
    out = per_text(
        documents, id_col, text_col,
        lambda texts: {"found": [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)] for t in texts]},
        "found array<struct<start:int,end:int,kind:string>>",
    )
    return out


def redact(text: str | None) -> str | None:
    """`text` with each span (or run of overlapping spans) replaced by its first kind in brackets."""
    if not text:
        return text
    parts, done, shown = [], 0, 0
    for start, end, kind in find_spans(text):
        if start >= done:
            parts += [text[shown:start], f"[{kind.upper()}]"]
        done = shown = max(done, end)
    return "".join(parts) + text[shown:]


def redacted(text: Column) -> Column:
    """A text column with personal data replaced by placeholders (null stays null)."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return replaced(text)
