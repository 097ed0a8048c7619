"""Quality rules: surface counts, then two learned verdicts with fixed thresholds.

The surface counts (words, symbols, repeated lines and word windows) reject
fragments and spun text.  What is left is scored by logistic regression on
hashed words, beginnings of words and character n-grams, once for quality and once for toxicity,
each trained on labelled rows and calibrated so that its score is a
probability, for toxicity among rows as mixed as its sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import LOWER, NEWLINE, SPACE, Chunk, Runs, chunks, mix, run_hashes, schema_with, split_runs
from wordtide.llm.features import SparseRows, about, byte_ngrams, row_counts, small_chunks, text_features
from wordtide.session import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
WORD_BUCKETS = 8192
CHAR_BUCKETS = 2048
START_BUCKETS = 8192
START_BYTES = (4, 5, 6)
TRAINING_ROWS = 3000
MIN_QUALITY = 0.5
MAX_TOXICITY = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: has an equal key before it; has an equal key anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def measure(chunk: Chunk) -> dict[str, np.ndarray]:
    """Surface counts of every row of a chunk, by the names in ``MEASURES``."""
    words, lines = split_runs(chunk), split_runs(chunk, NEWLINE)
    characters = ((chunk.data & 0xC0) != 0x80) & ~SPACE[chunk.data]

    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = mix(lines.row_of.astype(np.uint64) + np.uint64(1))
    repeated_line = np.zeros(len(with_word), bool)
    repeated_line[with_word] = _repeats((lines.hashes ^ line_rows)[with_word])[0]

    in_repeat = np.zeros(len(words.starts), bool)
    windows = run_hashes(words.hashes, WINDOW_WORDS)
    rows = words.row_of
    whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, int)
    twice = whole[_repeats(windows[whole] ^ mix(rows[whole].astype(np.uint64) + np.uint64(1)))[1]]
    for i in range(WINDOW_WORDS):
        in_repeat[twice + i] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_row(characters, chunk.offsets),
        "n_symbols": _per_row(_SYMBOL[chunk.data], chunk.offsets),
        "n_dup_lines": _per_row(repeated_line, lines.first),
        "n_repeat_words": _per_row(in_repeat, words.first),
    }


def word_starts(chunk: Chunk, words: Runs) -> np.ndarray:
    """Counts of the hashed first 4, 5 and 6 bytes of words, which inflected forms of a word share."""
    data, rows = LOWER[chunk.data], words.row_of
    code, counts = np.zeros(len(rows), np.uint64), np.zeros((chunk.rows, START_BUCKETS), np.float32)
    for i in range(max(START_BYTES)):
        long = words.ends - words.starts > i
        code[long] = (code[long] << np.uint64(8)) | data[words.starts[long] + i]
        if i + 1 in START_BYTES:
            buckets = (mix(code[long]) % np.uint64(START_BUCKETS)).astype(np.int64)
            counts += row_counts(rows[long], buckets, chunk.rows, START_BUCKETS)
    return counts


def features(chunk: Chunk) -> np.ndarray:
    """Counts of hashed words, byte 4-grams and beginnings of words, side by side."""
    words: Runs = split_runs(chunk, lower=True)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    whole = row_counts(words.row_of, buckets, chunk.rows, WORD_BUCKETS)
    return np.hstack([whole, byte_ngrams(chunk, 4, CHAR_BUCKETS), word_starts(chunk, words)])


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Damp the counts and scale each kind of n-gram to unit length, in place."""
    np.sqrt(counts, out=counts)
    for part in np.split(counts, [WORD_BUCKETS, WORD_BUCKETS + CHAR_BUCKETS], axis=1):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-6)
    return counts


@dataclass
class Scorer:
    """A calibrated logistic model: probability = sigmoid(slope * (x . weights) + offset)."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, scaled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * (scaled @ self.weights) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_scorer(scaled: SparseRows, target: np.ndarray, without: float, rounds: int = 400, penalty: float = 1e-4) -> Scorer:
    """Fit on four fifths of the rows and calibrate on the rest; both classes weigh the same in fitting.

    The weights are a sum of training rows, so the accelerated descent works on
    one factor for each row instead of one for each bucket; all it needs are the
    inner products of the rows, added up over blocks of buckets.  Rows of one class
    only teach nothing: the model then always answers with the probability ``without``.
    """
    if not len(target) or target.min() == target.max():
        return Scorer(np.zeros(scaled.width, np.float32), 1.0, 50.0 if without else -50.0)
    products = np.zeros((scaled.n_rows, scaled.n_rows), np.float32)
    for _, block in scaled.blocks():
        products += block @ block.T
    fold = np.arange(len(target)) % 5 == 4
    y = target.astype(np.float32)
    weight = np.where(target, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    weight[fold] = 0
    weight /= weight.sum()
    factors = ahead = np.zeros(len(y), np.float32)
    momentum = 1.0
    # a constant feature of value 1 serves as the bias; squared row lengths are 4 with it
    step = 1
    for _ in range(rounds):
        error = weight * (_sigmoid(products @ ahead + ahead.sum()) - y)
        new = ahead - step * (error + penalty * ahead)
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, factors, momentum = new + np.float32((momentum - 1) / grown) * (new - factors), new, grown
    bias = float(factors.sum())
    slope, offset = _calibrate((products @ factors + bias)[fold], target[fold].astype(float))
    weights = np.zeros(scaled.width, np.float32)
    for columns, block in scaled.blocks():
        weights[columns] = factors @ block
    return Scorer(weights, slope, slope * bias + offset)


def _calibrate(margin: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (damped Newton steps on smoothed targets)."""
    positive, negative = truth.sum(), len(truth) - truth.sum()
    goal = np.where(truth == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, fit = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ fit)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit - 0.5 * np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * (fit - [1.0, 0.0]))
    return max(float(fit[0]), 1e-3), float(fit[1])


@dataclass
class QualityModel:
    quality: Scorer
    toxicity: Scorer


def train_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit both scorers on documents that have labels ``quality`` and ``toxic`` (0 or 1).

    About ``max_rows`` labels are picked for quality.  Toxic rows are few, so
    they fill up to half of a sample of their own.  The labels are picked first, so
    a single pass over the texts finds the few that are needed.  Rows with a null
    text or label are left out.  Without labels of both kinds there is no verdict of that
    kind: every text then counts as good, or as harmless, and the surface counts decide alone.
    """
    marks = labels.select(key, "quality", "toxic").dropna().dropDuplicates([key])
    toxic = F.col("toxic") == 1
    sizes = marks.agg(F.count(F.lit(1)).alias("all"), F.count_if(toxic).alias("toxic")).first()
    of_toxic = F.when(toxic, about(key, max_rows // 2, sizes.toxic)).otherwise(about(key, max_rows // 2, sizes.all - sizes.toxic))
    picked = marks.withColumns({"_quality": about(key, max_rows, sizes.all), "_toxicity": of_toxic}).filter("_quality or _toxicity")
    # at most about 2 * max_rows labels, however many there are
    labelled = documents.select(key, "text").dropna().join(F.broadcast(picked), key)
    scaled, truth = text_features(labelled, "text", ["quality", "toxic", "_quality", "_toxicity"], lambda chunk: _scaled(features(chunk)))

    def fit(sample: str, target: str, without: float) -> Scorer:
        rows = np.random.default_rng(0).permutation(np.flatnonzero(truth[sample].to_numpy(bool)))
        return fit_scorer(scaled.take(rows), (truth[target] == 1).to_numpy()[rows], without)

    return QualityModel(fit("_quality", "quality", 1.0), fit("_toxicity", "toxic", 0.0))


def judge_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add the surface counts, ``base_failed``, both probabilities and ``kept`` to every row.

    A null text counts as empty, and an empty text fails for want of words.
    Columns of ``df`` that carry one of the new names are replaced.
    """
    new = {name: "bigint" for name in MEASURES}
    new |= {"base_failed": "boolean", "p_quality": "double", "p_toxic": "double", "kept": "boolean"}
    rest = df.drop(*new)
    names = [*rest.columns, *new]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            measured = [measure(chunk) for chunk in chunks(texts)]
            counts = {name: np.concatenate([m[name] for m in measured] or [np.zeros(0, int)]) for name in MEASURES}
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            quality, toxicity = np.zeros(len(texts)), np.zeros(len(texts))
            for chunk in small_chunks(texts):
                rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
                scaled = _scaled(features(chunk))
                quality[rows] = shared.value.quality.probability(scaled)
                toxicity[rows] = shared.value.toxicity.probability(scaled)
            kept = ~failed & (quality >= MIN_QUALITY) & (toxicity < MAX_TOXICITY)
            columns = [*(pa.array(counts[n], pa.int64()) for n in MEASURES), pa.array(failed)]
            columns += [pa.array(quality), pa.array(toxicity), pa.array(kept)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=names)

    return rest.mapInArrow(judge, schema_with(rest, **new))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface counts and verdict of every document, with a model trained on the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(documents, read_table(spark, tables_dir, "labels"))
    return judge_quality(documents, model).drop("text")
