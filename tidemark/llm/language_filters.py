"""The language of a text, from n-gram filters of all languages in one.

An n-gram belongs to a language when it makes up at least a given share of
the n-grams of the language's training texts. That share bounds the number of
n-grams per language, however much text there is. All languages keep their
n-grams in Bloom filters of one size and with the same hashes, stored side by
side: a cell holds one bit per language. The cells of an n-gram, combined by
AND, are then a mask of the languages that have it, found by one look-up.

A text is judged by the number of its n-grams that each language has. A filter
also answers yes to some n-grams that it never saw; the share of its set bits
tells how many, and they are taken off. The language with the most wins.

Rules for odd input: a text that is null or has no letter is `und` with score
0, as is every text when there is no training text; a text without any known
n-gram goes to the language with the most training n-grams, with score 0;
ties go to the language with more training n-grams, then to the first by name;
rows that repeat a doc_id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.tables import Tables

UNDETERMINED = "und"
GRAM = 3  # letters per n-gram; the gap between two words counts as one
SLICE = 1 << 20  # characters of a text that are worked on at once
PENDING = 1 << 22  # n-grams that a task gathers before it counts them


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a text as integers, slice by slice; none if it has no letter.

    Case does not count, and every stretch of other characters is one gap.
    """
    before = np.zeros(1, np.uint32)  # the text begins with a gap
    for start in range(0, len(text) + 1, SLICE):
        codes = np.frombuffer(text[start : start + SLICE].lower().encode("utf-32-le", "replace"), np.uint32)
        if start + SLICE > len(text):
            codes = np.append(codes, np.uint32(0))
        codes = np.concatenate([before, np.where(_letters()[codes], codes, 0)])
        kept = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))].astype(np.uint64)
        if len(kept) >= GRAM:
            found = np.zeros(len(kept) - GRAM + 1, np.uint64)
            for i in range(GRAM):
                found = (found << np.uint64(21)) | kept[i : len(found) + i]
            yield found
        before = kept[-(GRAM - 1) :].astype(np.uint32)


def _count_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of the n-grams of each language."""
    pending: dict[str, list[np.ndarray]] = {}
    size = 0

    def counted() -> Iterator[pd.DataFrame]:
        for lang, parts in pending.items():
            gram, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            for found in grams(text):
                pending.setdefault(lang, []).append(found)
                size += len(found)
                if size > PENDING:
                    yield from counted()
                    pending, size = {}, 0
    yield from counted()


def _mixed(grams_: np.ndarray, hashes: int, cells: int) -> np.ndarray:
    """The cells of every n-gram, one row per hash."""
    x = grams_.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.stack([(x + np.uint64(i) * step) % np.uint64(cells) for i in range(hashes)]).astype(np.int64)


class LanguageFilters:
    """Bloom filters of several languages, one bit per language in each cell."""

    def __init__(self, languages: list[str], cells: int, hashes: int):
        self.languages, self.hashes = languages, hashes
        self.masks = np.zeros((cells, -(-len(languages) // 8)), np.uint8)
        self.false_share = np.zeros(len(languages))

    def add(self, language: int, found: np.ndarray) -> None:
        cells = _mixed(found, self.hashes, len(self.masks)).ravel()
        self.masks[cells, language // 8] |= np.uint8(1 << language % 8)
        filled = np.mean(self.masks[:, language // 8] >> (language % 8) & 1)
        self.false_share[language] = filled**self.hashes

    def containing(self, found: np.ndarray) -> np.ndarray:
        """For every n-gram the mask of the languages that have it."""
        return np.bitwise_and.reduce(self.masks[_mixed(found, self.hashes, len(self.masks))], axis=0)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its lead over the next one, from 0 to 1."""
        total, hits = 0, np.zeros(len(self.languages))
        for found in grams(text or ""):
            total += len(found)
            bits = np.unpackbits(self.containing(found), axis=1, count=len(hits), bitorder="little")
            hits += bits.sum(axis=0, dtype=np.int64)
        if not total or not len(hits):
            return UNDETERMINED, 0.0
        own = np.clip((hits - total * self.false_share) / (1 - self.false_share), 0, None)
        best = int(own.argmax())
        rest = np.delete(own, best).max(initial=0)
        return self.languages[best], float(1 - rest / own[best]) if own[best] else 0.0


def fit(labelled: DataFrame, least_share: float = 2e-5, hashes: int = 4, bits: int = 10) -> LanguageFilters:
    """Filters from rows of text and lang.

    A language keeps the n-grams that make up `least_share` of its own or more,
    thus 1 / least_share at most; only these reach the driver. A filter has
    `bits` cells per n-gram of the largest language.
    """
    ship_package(labelled.sparkSession)
    counts = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInPandas(_count_frames, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").toPandas()
    known = counts.join(F.broadcast(labelled.sparkSession.createDataFrame(totals, "lang string, total long")), "lang")
    kept = known.where(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas()
    by_lang = dict(iter(kept.groupby("lang")["gram"]))
    largest = max(map(len, by_lang.values()), default=1)
    filters = LanguageFilters(totals["lang"].tolist(), bits * largest, hashes)
    for i, lang in enumerate(filters.languages):
        filters.add(i, by_lang[lang].to_numpy())
    return filters


def _judge_frames(frames: Iterable[pd.DataFrame], filters: LanguageFilters) -> Iterator[pd.DataFrame]:
    for frame in frames:
        judged = [filters.judge(text) for text in frame["text"]]
        yield pd.DataFrame(
            {"doc_id": frame["doc_id"], "lang_pred": [lang for lang, _ in judged], "score": [score for _, score in judged]}
        )


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by id, whose language is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from the languages of those not held out."""
    filters = fit(documents.where(~held_out(F.col("doc_id"))))
    return (
        documents.select("doc_id", "text")
        .mapInPandas(partial(_judge_frames, filters=filters), "doc_id long, lang_pred string, score double")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
    )


def predicted_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text alone."""
    return predicted_languages(Tables(spark, tables_dir).table("documents"))
