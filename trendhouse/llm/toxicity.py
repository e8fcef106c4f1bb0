"""Score texts for toxicity by how well toxic and ordinary text help to compress them.

Two zstandard dictionaries are made from labelled texts.  Both hold common ordinary words; one goes on
with the word beginnings that mark toxic texts, the other with more ordinary ones.  A window of text
that the toxic dictionary makes shorter holds something toxic, and a small logistic model, fitted on the
labelled texts, turns the differences of all windows of a text into a score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches

#: Labelled texts of each class that are used at most.
SAMPLE_TEXTS = 3_000
WINDOW, STEP = 200, 180
DICTIONARY_BYTES = 65536
#: A beginning marks a class if its texts have it so many times as often as others.
MARK_RATIO = 12
_BEGINNINGS = (5, 6, 7, 9)
TOXIC_FROM = 0.3


def _words(text: bytes) -> set[bytes]:
    return {b" " + word + b" " for word in text.split()}


def _beginnings(text: bytes) -> set[bytes]:
    words = _words(text)
    return words | {word[:size] for word in words for size in _BEGINNINGS if len(word) > size}


def marks(own: Counter, own_texts: int, others: Counter, other_texts: int) -> list[bytes]:
    """Beginnings typical of a class, the most telling last; of those that extend each other, the
    longest that most of the texts still have.

    However rare a beginning is, it counts if chance would hardly bring one of all beginnings so often
    into texts of this class.
    """
    share, least = own_texts / (own_texts + other_texts), np.log(len(own) + 1)

    def evidence(n: int, rest: int) -> float:
        """Logarithm of how much better the counts fit a share of their own than that of all texts."""
        return n * np.log(n / (n + rest) / share) + (rest * np.log(rest / (n + rest) / (1 - share)) if rest else 0)

    odds = {part: (n + 0.5) / (own_texts + 1) * (other_texts + 1) / (others[part] + 0.5)
            for part, n in own.items() if n > 1 and evidence(n, others[part]) > least}
    groups: dict[bytes, list[bytes]] = {}
    for part in sorted(part for part, value in odds.items() if value > MARK_RATIO):
        groups.setdefault(part[: _BEGINNINGS[0]], []).append(part)
    best = [max((part for part in parts if own[part] >= 0.7 * max(own[p] for p in parts)), key=len)
            for parts in groups.values()]
    return sorted(best, key=lambda part: own[part] * np.log(odds[part]))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=17, search_log=4, min_match=3, strategy=zstandard.STRATEGY_BTOPT,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _normal(text: str | None) -> bytes:
    return (text or "").lower().encode()


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    _compressors: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def savings(self, text: bytes) -> np.ndarray:
        """For each window, the bytes that the toxic dictionary saves more than the ordinary one."""
        self._compressors = self._compressors or (_compressor(self.ordinary), _compressor(self.toxic))
        windows = [text[start : start + WINDOW] for start in range(0, max(len(text) - WINDOW + STEP, 1), STEP)]
        sizes = [np.fromiter(map(len, one.multi_compress_to_buffer(windows)), int, len(windows)) if text else np.zeros(1)
                 for one in self._compressors]
        return (sizes[0] - sizes[1]).astype(float)

    def features(self, text: bytes) -> np.ndarray:
        saved = np.sort(self.savings(text))[::-1]
        top = saved[: len(saved) // 10 + 1]
        return np.array([1, saved[0], top.mean(), saved.mean(), (saved >= 3).mean(), np.log1p(len(saved))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(_normal(text)) @ self.weights, -30, 30))))


def _logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - labels) + penalty * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(texts: list[str], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Make the dictionaries and calibrate the score on labelled texts; equal texts count once.

    ``toxic_share`` is that of all texts to score, which may differ from that of the sample.
    """
    known = {_normal(text): int(label) for text, label in zip(texts, toxic)}
    labels = np.array(list(known.values()))
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in known.items():
        seen[label].update(_beginnings(text))
    n_toxic, n_ordinary = int(labels.sum()), int(len(labels) - labels.sum())
    telling = b"".join(marks(seen[1], n_toxic, seen[0], n_ordinary))[-DICTIONARY_BYTES // 2 :]
    common = b"".join(word for word, _ in reversed(seen[0].most_common(DICTIONARY_BYTES)) if word.endswith(b" "))
    shared, more = common[-DICTIONARY_BYTES:], common[-DICTIONARY_BYTES - len(telling) : -DICTIONARY_BYTES]
    model = ToxicityModel(shared + telling, more + shared, np.zeros(6))
    model.weights = _logistic(np.array([model.features(text) for text in known]), labels)
    model.weights[0] += np.log(toxic_share / (1 - toxic_share) * n_ordinary / n_toxic)
    return model


def train_toxicity(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel | None:
    """Fit on up to ``sample_texts`` texts of each class of ``doc_id, text, toxic``.

    The sample goes by a hash of the id.  Rows without text or label are left out; None is returned
    unless there are texts of both classes.
    """
    known = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    rows = []
    for label, count in sorted(counts.items()):
        # A little more than the share is taken, so that the limit is nearly always reached.
        share = min(1.0, 1.2 * sample_texts / count)
        part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)
        rows += known.where((F.col("toxic") == label) & part).select("text", "toxic").limit(sample_texts).collect()
    share = counts[1] / (counts[0] + counts[1])
    return fit_toxicity([row.text for row in rows], [row.toxic for row in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` of each text, from 0 to 1 (likely toxic).

    Reads ``doc_id`` and ``text``; other columns are left out.  A null text is scored as an empty one.
    Without a model every score is 0.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(text) if shared.value else 0.0 for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
