"""Personal data in texts, also when it is disguised."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start long, end long, value string, disguised boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The possessive and anchored forms find the same matches as plain ones, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters and signs that look like an ASCII one; NFKC adds the full-width and styled forms.
_LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-",
}
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_NUMBER = re.compile(rf"(?:\bplus\s+(?=[0-9]|{_DIGIT}))?\b{_DIGIT}(?:[\s-]+{_DIGIT}){{2,}}\b|\bplus\s+(?=[0-9])", re.I)
# Begins with a bracket, so that a search skips other characters fast.
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|punkt|point|punto|\.)\s*[\])}>]", re.I)
# White space is only tried from its first character on, which keeps long runs of it linear.
_SIGN = re.compile(r"""(?:(?<!\s)\s++)?[\[({<]\s*(?:(?P<at>at|@)|dot|punkt|point|punto|\.)\s*[\])}>]\s*
                     | (?<=\w)\s+(?P<word>at)\s+(?=[\w-]+\s+dot\s+[\w-])
                     | (?<=\w)\s+dot\s+(?=\w)""", re.I | re.X)
_UNUSUAL = re.compile(r"[Ͱ-ԯ٠-٩۰-۹‐-–․−。！-～\U0001d400-\U0001d7ff]")
_PART = re.compile(rf"\bplus\s+|[\s-]*\b({_DIGIT})\b", re.I)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data as written: by kind, then start; from each end on the search goes on."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        if domain:
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


@cache
def _ascii_form(letter: str) -> str:
    """The ASCII character that a letter or sign looks like, or itself."""
    plain = unicodedata.normalize("NFKC", letter)
    found = _LOOKALIKES.get(letter.lower()) or _LOOKALIKES.get(plain.lower(), plain)
    return found if found.isascii() else letter


def undisguised(text: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with disguises replaced, and the replacements as (start, end, new) in the source.

    Look-alikes are replaced first, as they also stand in spelled signs and
    digits.  They are not listed: each gives one character for one.
    """
    edits: list[tuple[int, int, str]] = []
    if not text.isascii():
        text = _UNUSUAL.sub(lambda m: _ascii_form(m[0]), text)
    lowered = text.lower()
    if "dot" in lowered or _BRACKETED.search(text):
        edits += ((m.start(), m.end(), "@" if m["at"] or m["word"] else ".") for m in _SIGN.finditer(text))
    if "plus" in lowered or sum(word in lowered for word in _DIGITS) > 0:
        for number in _NUMBER.finditer(text):
            edits += ((m.start(), m.end(), _DIGITS[m[1].lower()] if m[1] else "+")
                      for m in _PART.finditer(text, *number.span()))
    kept, last, pieces = [], 0, []
    for start, end, new in sorted(edits):
        if start >= last:
            kept.append((start, end, new))
            pieces += (text[last:start], new)
            last = end
    return "".join([*pieces, text[last:]]), kept


def private_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans by kind and start; disguised ones are added unless they lie within a plain one."""
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    changed, edits = undisguised(text)
    if changed != text:
        # where each replacement begins in the changed text
        grown = [0, *accumulate(len(new) - (end - start) for start, end, new in edits)]
        begins = [start + grown[k] for k, (start, _, _) in enumerate(edits)]

        def source(position: int, last: bool) -> int:
            """The source position of a changed character: of its begin, or of its end."""
            k = bisect_right(begins, position) - 1
            if k >= 0 and position < begins[k] + len(edits[k][2]):
                return edits[k][1] if last else edits[k][0]
            return position - grown[k + 1] + last

        for kind, low, high in plain_spans(changed):
            start, end = source(low, False), source(high - 1, True)
            while start < end and text[start].isspace():
                start += 1
            while end > start and text[end - 1].isspace():
                end -= 1
            if not any(b <= start and end <= e for _, b, e in plain):
                found.append((kind, start, end, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1:]))


def find_private(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its e-mail and IP addresses, payment card and phone numbers.

    ``found`` lists kind, start and end (in code points, end exclusive), the
    value as it stands in the text and whether it was disguised: written with
    look-alike letters, spelled digits or ``at`` and ``dot``.  Such text is
    rewritten by rules that remember what they replaced, searched again, and
    the new finds are mapped back to the source.  Null texts hold nothing.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                rows.append([{"kind": kind, "start": start, "end": end, "value": text[start:end], "disguised": disguised}
                             for kind, start, end, disguised in private_spans(text)])
            yield pa.record_batch([batch[id_column], pa.array(rows, _ARROW_SPANS)], [id_column, "found"])
    return (docs.select(id_column, F.col(text_column).alias("text"))
            .mapInArrow(find, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, found {SPANS}"))


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("value", pa.string()), ("disguised", pa.bool_())]))


def redact_private(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with each piece of personal data replaced by its kind, as ``<EMAIL>``.

    Overlapping finds are replaced together, by the kind of the first.
    """
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [None if t is None else redacted(t) for t in (text.as_py() for text in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return docs.mapInArrow(redact, docs.schema)


def redacted(text: str) -> str:
    """The text with its personal data replaced."""
    pieces, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in private_spans(text)):
        if start >= last:
            pieces += (text[last:start], f"<{kind.upper()}>")
        last = max(last, end)
    return "".join([*pieces, text[last:]])
