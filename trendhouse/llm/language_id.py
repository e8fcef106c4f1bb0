"""Tell the language of a text by character language models.

Each language gets an interpolated Kneser-Ney model of four letters, kept as sorted arrays of packed
n-grams.  A text's language is the one whose model gives the lowest cross-entropy for each letter.  A
text that is harder to predict than nearly all known texts of that language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches, small_batches

ORDER = 4
#: N-grams kept for all languages together: the size of the model, not of what is counted.
MODEL_NGRAMS = 1_000_000
#: Share of known texts within the limit, and how far beyond it a text is still accepted.
KNOWN_SHARE, SLACK = 0.999, 1.3
#: Distinct n-grams that a task gathers before it hands them on.
_TASK_NGRAMS = 2_000_000
_GAP = 0x20
PREDICTED = "doc_id long, lang string, score double, cross_entropy double, rejected boolean"


def _letter_table() -> np.ndarray:
    """For each character of the basic plane its lower-case letter; a space for what is no letter."""
    table = np.full(0x10000, _GAP, np.uint64)
    for code in range(0x10000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


_LETTERS = _letter_table()


def letters(text: str | None) -> np.ndarray:
    """16-bit codes of the letters in lower case, with one space for each gap and around them.

    Letters beyond the basic plane share the codes of the private use area.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    out = _LETTERS[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]).tolist():
        out[codes == code] = 0xE000 + code % 0x1900 if chr(code).isalpha() else _GAP
    out = np.concatenate([[_GAP], out, [_GAP]]).astype(np.uint64)
    return out[(out != _GAP) | (np.roll(out, 1) != _GAP) | (np.arange(len(out)) == 0)]


def ngrams(text: str | None) -> np.ndarray:
    """Each run of four letters, packed into 64 bits; the last letter lowest."""
    codes = letters(text)
    if len(codes) < 3:  # no letter
        return np.zeros(0, np.uint64)
    codes = np.concatenate([np.full(ORDER - 2, _GAP, np.uint64), codes])
    packed = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for place in range(ORDER):
        packed = packed << np.uint64(16) | codes[place : place + len(packed)]
    return packed


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts of each language: ``lang, ngram, n``."""
    schema = pa.schema([("lang", pa.string()), ("ngram", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for lang, (keys, counts) in met.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int32))), pa.array(keys.view(np.int64)),
                     pa.array(counts)], schema=schema)
            met.clear()

        for batch in (small for large in batches for small in small_batches(large)):
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(ngrams(text))
            for lang, parts in texts.items():
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                if lang in met:
                    keys = np.concatenate([met[lang][0], keys])
                    counts = np.concatenate([met[lang][1], counts])
                met[lang] = _summed(keys, counts.astype(np.int64))
            if sum(len(keys) for keys, _ in met.values()) > _TASK_NGRAMS:
                yield from hand_on()
        yield from hand_on()

    counted = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return counted.mapInArrow(run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` most frequent n-grams, as many for each language.

    The least count to keep comes from a histogram over powers of 2^(1/4), a few rows for each
    language, so that nothing is sorted.
    """
    level = F.floor(4 * F.log2("n")).cast("int")
    levels = counts.groupBy("lang", level.alias("level")).agg(F.count(F.lit(1)).alias("ngrams"))
    above = levels.withColumn("above", F.sum("ngrams").over(Window.partitionBy("lang").orderBy(F.desc("level"))))
    share = F.lit(limit) / F.lit(max(1, levels.select("lang").distinct().count()))
    top = F.max("level").over(Window.partitionBy("lang"))
    kept = above.withColumn("top", top).where((F.col("above") <= share) | (F.col("level") == F.col("top")))
    least = kept.groupBy("lang").agg(F.min("level").alias("least"))
    return counts.join(F.broadcast(least), "lang").where(level >= F.col("least")).select("lang", "ngram", "n")


@dataclass
class KneserNey:
    """Interpolated Kneser-Ney model; each order has sorted n-grams and contexts with their figures."""

    letters: int
    tables: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(float)
        model = cls(letters=len(np.unique(grams & np.uint64(0xFFFF))) + 1)
        for length in range(ORDER, 0, -1):
            once, twice = np.sum(counts == 1), np.sum(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, where, kinds = np.unique(grams >> np.uint64(16), return_inverse=True, return_counts=True)
            totals = np.bincount(where, counts)
            model.tables.append((grams, (counts - discount) / totals[where], contexts, discount * kinds / totals))
            # Lower orders count in how many contexts an n-gram appears, not how often.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)
            counts = counts.astype(float)
        return model

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each n-gram's last letter after the others."""
        total, weight = np.zeros(len(grams)), np.ones(len(grams))
        for length, (known, direct, contexts, rest) in zip(range(ORDER, 0, -1), self.tables):
            grams = grams & np.uint64((1 << 16 * length) - 1)
            at, found = _look_up(known, grams)
            total += np.where(found, weight * direct[at], 0)
            at, found = _look_up(contexts, grams >> np.uint64(16))
            weight = np.where(found, weight * rest[at], weight)
        return total + weight / self.letters


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """Models of all languages, with the bits that each known n-gram costs in each of them."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(counts)
        self.models = [KneserNey.fit(*counts[name]) for name in self.names]
        self.known = np.unique(np.concatenate([model.tables[0][0] for model in self.models]))
        self.bits = self._cost(self.known).astype(np.float32)
        self.limits = np.full(len(self.names), np.inf)

    def _cost(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(model.probability(grams)) for model in self.models], axis=1)

    def cross_entropy(self, text: str | None) -> np.ndarray | None:
        """Bits a letter in each language; None without letters."""
        grams = ngrams(text)
        if not len(grams):
            return None
        at, found = _look_up(self.known, grams)
        total = self.bits[at[found]].sum(axis=0, dtype=float)
        if not found.all():
            total += self._cost(grams[~found]).sum(axis=0)
        return total / len(grams)

    def calibrate(self, labelled: DataFrame) -> None:
        """Set each language's limit from all texts known to be in it."""
        shared = labelled.sparkSession.sparkContext.broadcast(self)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            models, langs = shared.value, batch.column(0).to_pylist()
            found = [models.cross_entropy(text) if lang in models.names else None
                     for lang, text in zip(langs, batch.column(1).to_pylist())]
            own = [None if all_bits is None else float(all_bits[models.names.index(lang)]) for lang, all_bits in zip(langs, found)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.float64())], names=["lang", "bits"])

        known = map_batches(labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL"), run, "lang string, bits double")
        limits = known.where("bits IS NOT NULL").groupBy("lang").agg(F.percentile_approx("bits", KNOWN_SHARE, 100_000))
        for lang, limit in limits.collect():
            self.limits[self.names.index(lang)] = SLACK * limit

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, how clearly it beats the others (0 to 1), its cross-entropy, and if it is rejected."""
        entropy = self.cross_entropy(text)
        if entropy is None:
            return "und", 0.0, None, True
        best = int(np.argmin(entropy))
        score = 1 / np.exp2(10 * (entropy[best] - entropy)).sum()
        return self.names[best], float(score), float(entropy[best]), bool(entropy[best] > self.limits[best])


def train_language_models(labelled: DataFrame, model_ngrams: int = MODEL_NGRAMS) -> LanguageModels | None:
    """Fit a model for each ``lang`` on the n-grams of all its texts; None if nothing is labelled."""
    kept = most_frequent(count_ngrams(labelled), model_ngrams).toPandas()
    if kept.empty:
        return None
    models = LanguageModels({
        lang: (rows["ngram"].to_numpy().view(np.uint64), rows["n"].to_numpy()) for lang, rows in kept.groupby("lang")})
    models.calibrate(labelled)
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id, lang, score, cross_entropy, rejected`` of each text.

    Reads ``doc_id`` and ``text``; other columns are left out.  A text that is null or has no letter
    is ``und``, with score 0, and rejected; so is every text without models.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text) if shared.value else ("und", 0.0, None, True)
                 for text in batch.column(1).to_pylist()]
        lang, score, entropy, rejected = zip(*found)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
             pa.array(entropy, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["doc_id", "lang", "score", "cross_entropy", "rejected"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, PREDICTED)


def keep_known_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` without rejected texts, and with the language found in ``lang``; rows need no id.

    Without models nothing can be rejected, and all rows stay as they are.
    """
    if not models:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
        columns = dict(zip(batch.schema.names, batch.columns)) | {"lang": pa.array([one[0] for one in found], pa.string())}
        return pa.RecordBatch.from_pydict(columns).filter(pa.array([not one[3] for one in found], pa.bool_()))

    return map_batches(docs, run, docs.schema)
