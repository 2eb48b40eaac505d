"""Identify the language of a text, words first.

A known word scores by its log frequency in each language. An unseen word backs
off to the longest character n-grams of it that are known, then to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.storage import write_table

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass
class Frequencies:
    """How much likelier each entry is, per language, than one never seen there; only pairs that were seen are held."""

    rows: dict[str, int]
    starts: np.ndarray  # per row, where its languages begin in `languages` and `gains`
    languages: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray  # log frequency, per language, of an entry never seen there

    @classmethod
    def of(cls, table: pd.DataFrame, totals: np.ndarray, distinct: int) -> Frequencies:
        """From counts `n` per `entry` and `language` number; half a count is added to each of the `distinct` entries."""
        rows = {entry: i for i, entry in enumerate(dict.fromkeys(table.entry))}
        at = table.entry.map(rows).to_numpy(dtype=np.int64)
        order = np.argsort(at, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(rows)))])
        gains = np.log((table.n.to_numpy(dtype=np.float64)[order] + 0.5) / 0.5)
        return cls(rows, starts, table.language.to_numpy(dtype=np.int32)[order], gains, np.log(0.5 / (totals + 0.5 * distinct)))

    def score(self, rows: list[int], times: list[float]) -> np.ndarray:
        """Log likelihood, per language, of the given rows as often as `times` says."""
        row, weight = np.array(rows, dtype=np.int64), np.array(times, dtype=np.float64)
        sizes = self.starts[row + 1] - self.starts[row]
        places = np.repeat(self.starts[row] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        gained = np.bincount(self.languages[places], self.gains[places] * np.repeat(weight, sizes), minlength=len(self.unseen))
        return gained + weight.sum() * self.unseen


@dataclass
class LanguageModel:
    """Frequencies of words, and of n-grams by their length from 1 on."""

    languages: list[str]
    words: Frequencies | None = None
    grams: tuple[Frequencies, ...] = ()

    def back_off(self, word: str) -> tuple[int, list[int]]:
        """The greatest length of which an unseen word has known n-grams, and their rows; 0 and none if there is no such length."""
        marked = f"<{word}>"
        for n in range(min(len(self.grams), len(marked)), 0, -1):
            known = self.grams[n - 1].rows
            if rows := [r for i in range(len(marked) - n + 1) if (r := known.get(marked[i : i + n])) is not None]:
                return n, rows
        return 0, []

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and its share of the likelihood; `und` and 0 for a text without letters."""
        counts = Counter(WORD.findall((text or "").lower()))
        if not self.languages or not any(map(str.isalpha, counts)) and not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        found: dict[int, tuple[list[int], list[float]]] = {}
        for word, n in counts.items():
            if (row := self.words.rows.get(word)) is not None:
                rows, times = found.setdefault(0, ([], []))
                rows.append(row)
                times.append(n)
            else:  # an unseen word scores the mean of its n-grams
                size, grams = self.back_off(word)
                if grams:
                    rows, times = found.setdefault(size, ([], []))
                    rows += grams
                    times += [n / len(grams)] * len(grams)
        total = np.zeros(len(self.languages))
        for size, (rows, times) in found.items():
            total += (self.grams[size - 1] if size else self.words).score(rows, times)
        share = np.exp(total - total.max())
        best = int(np.argmax(share))
        return self.languages[best], float(share[best] / share.sum())


def commonest(counts: DataFrame, most: int) -> pd.DataFrame:
    """About the `most` commonest entries per language of `counts` (`lang`, `entry`, `n`), those of equal rank together; all if there are no more."""
    sized = counts.withColumn("size", F.floor(F.log2("n") * 8))
    least: dict[str, int] = {}
    kept: Counter = Counter()
    for r in sized.groupBy("lang", "size").count().orderBy(F.desc("size")).collect():
        if kept[r.lang] + r["count"] <= most or r.lang not in least:
            kept[r.lang] += r["count"]
            least[r.lang] = r.size
        else:
            kept[r.lang] = most
    if not least:
        return pd.DataFrame({"lang": [], "entry": [], "n": []})
    bound = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    return sized.where(F.col("size") >= bound[F.col("lang")]).select("lang", "entry", "n").toPandas()


def train_language_model(docs: DataFrame, max_words: int = 50_000, longest: int = 4) -> LanguageModel:
    """Learn from every row with a `lang`: count all words, and in them all character n-grams up to `longest`, with the word's ends marked.

    The model holds about `max_words` of the commonest words per language, and as many n-grams of each
    length, words seen once included where there is room; so one short text is enough to learn a language.
    """

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                found.setdefault(lang.as_py(), Counter()).update(WORD.findall((text.as_py() or "").lower()))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            yield to_batch(rows)

    def split(batches):
        for batch in batches:
            found: Counter = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                marked = f"<{word}>"
                for size in range(1, longest + 1):
                    for i in range(len(marked) - size + 1):
                        found[lang, marked[i : i + size]] += n
            yield to_batch([(lang, gram, n) for (lang, gram), n in found.items()])

    def to_batch(rows):
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "entry", "n"])

    schema = "lang string, entry string, n long"
    labelled = docs.where("lang is not null").select("lang", "text")
    words = write_table(labelled.mapInArrow(count, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n")), "word-counts")
    grams = write_table(words.mapInArrow(split, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n")), "n-gram-counts")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([])
    number = {lang: i for i, lang in enumerate(languages)}

    def frequencies(counts: DataFrame) -> Frequencies:
        totals = np.zeros(len(languages))
        for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect():
            totals[number[r.lang]] = r.n
        table = commonest(counts, max_words)
        return Frequencies.of(table.assign(language=table.lang.map(number)), totals, table.entry.nunique())

    by_length = [frequencies(grams.where(F.length("entry") == n)) for n in range(1, longest + 1)]
    return LanguageModel(languages, frequencies(words), tuple(by_length))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every row's language from its whole `text`: `doc_id`, `lang_pred`, `score` (0 to 1).

    A missing text, or one without letters, is `und` with score 0, as is every
    text if the model knows no language. Equal scores go to the language first in
    the alphabet. Repeated rows are predicted each for itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            rows = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of `docs`, unchanged, whose language is identified with at least `min_score`."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(place)]
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
