"""Find personal data in texts, also where it is disguised.

Plain e-mail addresses, IPv4 addresses, payment card and phone numbers are found by
their form.  Each text is then rewritten by transducers:
look-alike characters become ASCII, "(at)" and "dot" become signs, spelled digits
become digits.  Each rewriting keeps where its output came from, so what the same
detectors find in the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.texts import blocks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other alphabets that look like ASCII ones, in pairs.
LOOK_ALIKES = (
    "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw һh АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ "
    "αa εe ιi κk νv οo ρp τt υu χx ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX"
)
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
# Endings that make "name at host dot com", written without brackets, an address.
ENDINGS = "com org net edu gov info io co uk de fr es it eu"
_SPELLED = "|".join(DIGIT_WORDS)
# A match begins where its white space begins, so a long run of it is read only once.
_SPACE = r"(?<!\s)\s++"
_OPEN, _CLOSE = rf"(?:{_SPACE})?[\[({{<]\s*+", r"\s*+[\])}>]\s*+"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|{_SPACE}dot\s++)"
_DISGUISE = re.compile(
    # "[at]" and "[dot]" with any white space around them, then " at " and " dot ".
    rf"(?:{_SPACE}|(?=[\[({{<]))(?:[\[({{<]\s*+(?:(?P<at>at|@)|(?P<dot>dot|\.)){_CLOSE}|(?<=\s)(?:"
    rf"(?P<bare_at>at)\s++(?=[a-z0-9-]++(?:(?:{_DOT}|\.)[a-z0-9-]++)*{_DOT}(?:{'|'.join(ENDINGS.split())})\b)"
    r"|(?P<bare_dot>dot)\s++))"
    rf"|(?P<digit>\b(?:{_SPELLED})\b)"
    rf"|(?P<gap>(?<=[a-z])[ -](?=(?:{_SPELLED})\b))"
    r"|(?P<plus>\bplus\s++(?=[0-9]|(?:" + _SPELLED + r")\b))"
    r"|(?P<zero>(?<=[0-9])o(?=[0-9]))|(?P<one>(?<=[0-9])[il](?=[0-9]))"
    r"|(?P<hidden>[​-‍⁠﻿­])", re.IGNORECASE)
_SIGNS = {"at": "@", "dot": ".", "bare_at": "@", "bare_dot": ".", "gap": "", "plus": "+", "zero": "0", "one": "1", "hidden": ""}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What is written openly, by start and kind; within a kind the first match from
    the left wins and a match that fails its check is dropped."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class _LookAlikes(dict):
    """Maps characters for ``str.translate``, one to one: look-alikes, full-width
    forms and the digits of all scripts."""

    def __missing__(self, code: int) -> int:
        new = code
        if code > 0x7F:
            digit = unicodedata.decimal(chr(code), None)
            if digit is not None:
                new = ord("0") + digit
            elif 0xFF01 <= code <= 0xFF5E:
                new = code - 0xFEE0
        self[code] = new
        return new


_TO_ASCII = _LookAlikes({ord(pair[0]): ord(pair[1]) for pair in LOOK_ALIKES.split()})


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The rewritten text, and for each rewriting its place there and in ``text``."""
    text = text.translate(_TO_ASCII)
    parts, places, source, size = [], [], 0, 0
    for m in _DISGUISE.finditer(text):
        kind = m.lastgroup
        new = str(DIGIT_WORDS.index(m[0].lower())) if kind == "digit" else _SIGNS[kind]
        if kind == "gap" and not (places and places[-1][3] == m.start()):
            continue  # the word before is no digit
        parts += text[source:m.start()], new
        size += m.start() - source
        places.append((size, size + len(new), m.start(), m.end()))
        size += len(new)
        source = m.end()
    return "".join([*parts, text[source:]]), places


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """What only the rewritten text shows: spans with a character outside the ``plain`` ones."""
    rewritten, places = undisguised(text)
    if rewritten == text:
        return []
    begins = [p[0] for p in places]

    def source(at: int, side: int) -> int:
        """Where the character at ``at`` begins (``side`` 0) or ends (1) in the source."""
        k = bisect_right(begins, at) - 1
        if k < 0:
            return at + side
        _, end, first, last = places[k]
        return (first, last)[side] if at < end else at - end + last + side

    spans = [(source(a, 0), kind, source(b - 1, 1)) for a, kind, b in plain_spans(rewritten)]
    found, reach, k = [], 0, 0
    for span in spans:
        while k < len(plain) and plain[k][0] <= span[0]:
            reach = max(reach, plain[k][2])
            k += 1
        covered, following = reach, k
        while following < len(plain) and plain[following][0] <= covered < span[2]:
            covered = max(covered, plain[following][2])
            following += 1
        if covered < span[2]:
            found.append(span)
    return found


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all their columns in ``document``, with the spans found in them.

    ``plain`` holds what is written openly, ``spans`` also what is disguised; where a
    disguise goes on after an open part, ``spans`` has both that part and the whole.  A span
    has ``kind``, ``start`` and ``end`` (code points, end exclusive); spans are in the
    order of their start, then of ``KINDS``.  NULL and empty texts have none.
    """
    span = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("plain", T.ArrayType(span)), T.StructField("spans", T.ArrayType(span))])
    arrow = to_arrow_schema(schema)
    place = docs.columns.index(text_col)

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(place)
            for first, end, data, offsets in blocks(texts):
                # An identifier needs a digit or an @ sign, unless it is disguised.
                signs = np.flatnonzero((data == 0x40) | ((data >= 0x30) & (data <= 0x39)))
                marked = set((np.searchsorted(offsets, signs, "right") - 1).tolist())
                plain, spans = [], []
                for i, value in enumerate(texts.slice(first, end - first)):
                    text = value.as_py() or ""
                    own = plain_spans(text) if i in marked else []
                    plain.append(rows(own))
                    spans.append(rows(sorted(own + disguised_spans(text, own))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array(plain, arrow.field(1).type), pa.array(spans, arrow.field(2).type)],
                    names=arrow.names)

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).mapInArrow(find, schema)
