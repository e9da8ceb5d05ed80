"""Finding personal data: strict patterns, plus likely spans chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card numbers that pass
the check digit and international phone numbers; these are always reported.
Looser generators then propose further spans, which may overlap: spelled-out
e-mail addresses, defanged and version 6 IP addresses, and digit groups of any
layout. Gradient-boosted trees score each proposal from its format and the
words around it. Per kind, a threshold set on other passages decides, and of
overlapping spans the likeliest stays.

The trees learn when a job starts: made-up personal data and look-alikes (order
numbers, dates, versions, ...) are placed into passages of the corpus itself, so the
context is real. The passages come from a sample of at most `SAMPLE` documents,
chosen by a hash of their ids, so reruns agree. Half of them train the trees, the
other half sets the thresholds.

Rules for odd input: a null or empty text has no findings; any doc_id, null
or repeated, yields one row per input row; other columns are ignored. Without any
text to learn from, the examples stand alone.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.tables import Tables

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SAMPLE, PASSAGE = 600, 400  # documents to learn from, and characters taken of each

_AT_SIGN = re.compile(r"[\[({<]\s?at\s?[\])}>]\s?", re.I)
_DOT = r"(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s|\.)"
_LOOSE_DOMAIN = re.compile(rf"[\w-]{{1,64}}(?:{_DOT}[\w-]{{1,64}}){{1,4}}", re.I)
_WORDS_ONLY = re.compile(r"[\w.+-]{1,64} at [\w-]{1,64}(?: dot [\w-]{1,64}){1,4}", re.I)
_DEFANGED = re.compile(r"(?<![\w.])[0-9]{1,3}(?:\s?(?:[\[(](?:\.|dot)[\])]|\.)\s?[0-9]{1,3}){3}(?![\w.]*[0-9])")
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_HEX = frozenset("0123456789abcdefABCDEF:")
_DIGITS = re.compile(r"(?<![\w.+(/-])[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,18}(?![\w/]|[.-][0-9])")
_CUES = (
    re.compile(r"mail|contact|write|reach|send", re.I),
    re.compile(r"\bip\b|host|server|address|\blog|client|connect|ping", re.I),
    re.compile(r"card|credit|visa|payment|paid|charge|debit", re.I),
    re.compile(r"phone|call|tel\b|mobile|fax|dial|ring|\bcell\b|whatsapp|\bsms\b|text me", re.I),
)
_OTHER_CUE = re.compile(
    r"order|invoice|version|is[bs]n|date|total|number|serial|\bid\b|part|lot\b|ref|article|item|model|batch|ticket|page|release",
    re.I,
)
_DATE = re.compile(r"(?:19|20)[0-9]{2}[-/. ][01]?[0-9][-/. ][0-3]?[0-9]|[0-3]?[0-9][-/. ][0-3]?[0-9][-/. ](?:19|20)[0-9]{2}")

Span = tuple[int, int, int]  # start, end, index into KINDS


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by start and kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL_PART:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            found.append((begin, domain.end(), EMAIL))
        free = domain.end() if begin < at and domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(int(p) <= 255 for p in (part.lstrip("0")[:4] or "0" for part in m[0].split("."))):
            found.append((m.start(), m.end(), IP))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), m.end(), CARD))
    if "+" in text:
        found += [(m.start(), m.end(), PHONE) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _spelled_addresses(text: str) -> Iterator[Span]:
    for m in _AT_SIGN.finditer(text):
        end = m.start() - (text[m.start() - 1 : m.start()] == " ")
        begin = end
        while begin and text[begin - 1] in _LOCAL_PART and end - begin < 64:
            begin -= 1
        domain = _LOOSE_DOMAIN.match(text, m.end())
        if begin < end and domain:
            yield begin, domain.end(), EMAIL
    if " dot " in text:
        yield from ((m.start(), m.end(), EMAIL) for m in _WORDS_ONLY.finditer(text))


def _loose_addresses(text: str) -> Iterator[Span]:
    if any(sign in text for sign in ("[.]", "(.)", "[dot]", "(dot)", " . ")):
        yield from ((m.start(), m.end(), IP) for m in _DEFANGED.finditer(text) if max(map(int, re.findall("[0-9]+", m[0]))) < 256)
    free = 0
    for m in _COLONS.finditer(text):
        if m.start() < free:
            continue
        begin, free = m.start(), m.end()
        while begin and text[begin - 1] in _HEX and m.start() - begin < 40:
            begin -= 1
        while free < len(text) and text[free] in _HEX:
            free += 1
        word_around = text[begin - 1 : begin].isalnum() or text[free : free + 1].isalnum()
        if not word_around and 4 <= free - begin <= 39:
            try:
                ipaddress.IPv6Address(text[begin:free])
            except ValueError:
                continue
            yield begin, free, IP


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; one stretch can be proposed as several kinds."""
    found = [*_spelled_addresses(text), *_loose_addresses(text)]
    for m in _DIGITS.finditer(text):
        n = len(_digits(m[0]))
        found += [(m.start(), m.end(), CARD)] * (12 <= n) + [(m.start(), m.end(), PHONE)] * (n <= 15)
    return found


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    start, end, kind = span
    inside, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 20]
    groups = [len(g) for g in re.findall("[0-9]+", inside)] or [0]
    digits = _digits(inside)
    cues = [m.end() for m in _CUES[kind].finditer(before)]
    others = [m.end() for m in _OTHER_CUE.finditer(before)]
    return [
        kind,
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        groups[-1],
        inside[0] in "+(",
        digits[:1] == "0",
        *[inside.count(sign) for sign in "./- :"],
        bool(_DATE.fullmatch(inside)),
        kind == CARD and passes_luhn(digits),
        # The nearer cue tells what a number is.
        (max(cues, default=-1) > max(others, default=-1)) - (max(others, default=-1) > max(cues, default=-1)),
        bool(_CUES[kind].search(after)),
        sum("0" <= c <= "9" for c in before + after) // 5,
    ]


def made_up_value(rng: np.random.Generator) -> tuple[int | None, str, str]:
    """A made-up lead-in and value, and the value's kind, or None for a look-alike."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(pick(*"bdfglmnprst") + pick(*"aeiou") for _ in range(rng.integers(1, 4)))

    def card(valid: bool) -> str:
        body = pick("4", "5", "37", "6011") + number(14)
        body = body[:15]
        digits = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)) == valid)
        sign = pick(".", "/", " - ", "-", " ", "")
        return sign.join(digits[i : i + 4] for i in range(0, 16, 4))

    def email() -> str:
        left, right = pick(("(", ")"), ("[", "]"), ("{", "}"))
        gap = pick("", " ")
        dot = pick(".", f"{gap}{left}dot{right}{gap}", " dot ")
        return f"{word()}{pick('', '.', '_')}{word()}{gap}{left}at{right}{gap}{word()}{dot}{pick('org', 'com', 'net', 'de')}"

    def phone() -> str:
        sign = pick("-", " ", ".", "/")
        return pick(
            f"({number(3)}) {number(3)}{sign}{number(4)}",
            f"{number(3)}{sign}{number(3)}{sign}{number(4)}",
            f"0{number(int(rng.integers(2, 5)))}{pick(' ', '/', '-')}{number(int(rng.integers(5, 9)))}",
            f"0{number(3)} {number(2)} {number(2)} {number(2)}",
        )

    def address() -> str:
        dot = pick("[.]", "(.)", "[dot]", " . ")
        return pick(
            dot.join(str(n) for n in rng.integers(0, 256, 4)),
            ":".join(f"{n:x}" for n in rng.integers(0, 65536, 8)),
            f"2001:db8:{rng.integers(1, 65536):x}::{rng.integers(1, 65536):x}",
        )

    other = lambda: pick(
        number(int(rng.integers(7, 20))),
        f"20{number(2)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}",
        f"{rng.integers(1, 29):02}.{rng.integers(1, 13):02}.20{number(2)}",
        f"{number(1)}.{number(2)}.{number(4)}.{number(2)}",
        f"{number(5)}-{number(5)}-{number(5)}",
        f"{number(3)}-{number(3)}-{number(4)}",
        f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        f"{number(3)} {number(3)} {number(3)}",
        f"{number(4)}/{number(5)}",
        f"{pick('a', 'be', 'dead')}::{pick('b', 'add', 'f')}",
        card(False),
    )
    plain = pick("", "and ", "see ", "is ", "with ")
    leads = {
        EMAIL: pick("mail me at ", "contact: ", "write to ", "reach us: "),
        IP: pick("ip ", "host ", "server at ", "client ", "log from "),
        CARD: pick("my card is ", "credit card ", "visa ", "paid with "),
        PHONE: pick("call ", "phone: ", "tel ", "mobile ", "fax ", "ring us on "),
    }
    if rng.random() < 0.5:
        return None, pick("order ", "invoice ", "part ", "isbn ", "version ", "ref. ", "lot ", "serial no ", "item ", plain), other()
    kind = int(rng.integers(len(KINDS)))
    value = (email, address, lambda: card(True), phone)[kind]()
    # A bare ten-digit group is personal only if the words say so; spelled-out addresses speak for themselves.
    return kind, leads[kind] if kind == PHONE or rng.random() < 0.6 else plain, value


def training_examples(passages: list[str], count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the spans proposed where made-up values stand in real passages."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for n in range(count):
        kind, lead, value = made_up_value(rng)
        passage = passages[n % len(passages)] if passages else ""
        at = passage.find(" ", int(rng.integers(len(passage) + 1))) + 1
        start = at + len(lead)
        text = f"{passage[:at]}{lead}{value} {passage[at:]}"
        for span in proposals(text):
            if span[0] < start + len(value) and start < span[1]:
                rows.append(span_features(text, span))
                labels.append(span == (start, start + len(value), kind))
    return np.array(rows, float), np.array(labels, float)


def sample_passages(documents: DataFrame, count: int = SAMPLE, length: int = PASSAGE) -> list[str]:
    """A passage of at most `length` characters from each of `count` documents, both chosen by a hash of the id.

    Only documents whose hash lies in the lowest range, sized to hold about twice as
    many as needed, are sorted, so the driver receives as much from any number of tasks.
    """
    share = min(1.0, 2 * count / max(1, documents.count()))
    highest = min(2**63 - 1, int(share * 2**64) - 2**63)
    place = f"cast(1 + pmod(xxhash64(doc_id), greatest(char_length(text) - {length}, 1)) as int)"
    passages = documents.where("text <> ''").select(
        F.xxhash64("doc_id", F.lit("sample")).alias("order"), F.expr(f"substring(text, {place}, {length})").alias("passage")
    ).where(F.col("order") <= F.lit(highest))
    return [row.passage for row in passages.orderBy("order", "passage").limit(count).collect()]


class BoostedTrees:
    """Logistic gradient boosting with small regression trees."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 3, rate: float = 0.3):
        self.rate, self.trees = rate, []
        score = np.zeros(len(rows))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(self._grow(rows, labels - p, p * (1 - p), depth))
            score += rate * self._values(self.trees[-1], rows)

    def _grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
        """A leaf value, or (feature, threshold, tree up to it, tree above it)."""
        gain = lambda s, c: s * s / (c + 1)
        best = (gain(slope.sum(), curve.sum()) + 1e-6, None, None)
        for f in range(rows.shape[1] if depth else 0):
            for cut in np.unique(rows[:, f])[:-1]:
                low = rows[:, f] <= cut
                total = gain(slope[low].sum(), curve[low].sum()) + gain(slope[~low].sum(), curve[~low].sum())
                best = max(best, (total, f, cut), key=lambda b: b[0])
        _, f, cut = best
        if f is None:
            return slope.sum() / (curve.sum() + 1)
        low = rows[:, f] <= cut
        return f, cut, *(self._grow(rows[side], slope[side], curve[side], depth - 1) for side in (low, ~low))

    def _values(self, tree, rows: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(rows), tree)
        f, cut, low, high = tree
        return np.where(rows[:, f] <= cut, self._values(low, rows), self._values(high, rows))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate * sum(self._values(t, rows) for t in self.trees)))


class SpanModel:
    """Trees and, per kind, the least score whose selection is right in `precision` of examples in other passages."""

    def __init__(self, passages: Iterable[str] = (), examples: int = 4000, precision: float = 0.98, seed: int = 23):
        passages = list(passages)
        self.trees = BoostedTrees(*training_examples(passages[::2], examples, seed))
        rows, labels = training_examples(passages[1::2], examples, seed + 1)
        scores = self.trees.probability(rows)
        self.least = {}
        for kind in range(len(KINDS)):
            own = rows[:, 0] == kind
            order = np.argsort(-scores[own])
            right = np.cumsum(labels[own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= precision)
            if len(good) and good[-1] == own.sum() - 1:
                self.least[kind] = 0.5  # right even with everything selected
            else:
                self.least[kind] = max(0.5, scores[own][order][good[-1]]) if len(good) else np.inf

    def select(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposed spans that pass and overlap neither `taken` nor a likelier one."""
        spans = [s for s in proposals(text) if all(s[1] <= t[0] or t[1] <= s[0] for t in taken)]
        if not spans:
            return []
        scores = self.trees.probability(np.array([span_features(text, s) for s in spans], float))
        chosen: list[Span] = []
        for score, span in sorted(zip(scores, spans), key=lambda x: (-x[0], x[1])):
            if score >= self.least[span[2]] and all(span[1] <= c[0] or c[1] <= span[0] for c in chosen):
                chosen.append(span)
        return chosen


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def _span_frames(frames: Iterable[pd.DataFrame], model: SpanModel) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame["text"]]
        strict = [strict_spans(t) for t in texts]
        every = [sorted(s + model.select(t, s), key=lambda x: (x[0], x[2])) for t, s in zip(texts, strict)]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                **{f"n_{k}": [sum(s[2] == i for s in spans) for spans in strict] for i, k in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(span_text(s).encode()).hexdigest() for s in strict],
                "spans": [span_text(s) for s in every],
            }
        )


def personal_spans(documents: DataFrame) -> DataFrame:
    """One row per document with its findings.

    `n_<kind>` counts strict findings, `base_sha256` is the hash of their
    `kind:start:end` list, `spans` lists all findings. Positions are code
    points of the text, end exclusive.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    model = SpanModel(sample_passages(documents))
    return documents.select("doc_id", "text").mapInPandas(partial(_span_frames, model=model), schema)


def personal_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of `documents`, with its positions."""
    return personal_spans(Tables(spark, tables_dir).table("documents"))
