"""Language identification by nearest centroids of character n-grams.

A text becomes a normalised TF-IDF vector of hashed byte trigrams.  Each
language has several centroids, found by clustering its training texts, so
that registers such as prose and lists do not blur into one average.  A text
gets the language of the centroid with the largest cosine; a text that is far
from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import LOWER, Chunk, schema_with
from wordtide.llm.features import byte_ngrams, sample_features, small_chunks
from wordtide.session import read_table

UNKNOWN = "und"
BUCKETS = 8192
TRAINING_ROWS = 2000
CLUSTERS = 4
# texts of LONG_TEXT bytes or more score 0.16 or more in a known language, and 0.1 or less in
# other languages or as random characters; shorter texts share too few n-grams to tell
MIN_COSINE = 0.13
LONG_TEXT = 256
MIN_SHORT_COSINE = 0.05

# digits and ASCII punctuation say nothing about a language: all count as a space
_LETTERS = LOWER.copy()
_LETTERS[:65] = 32
_LETTERS[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def _counts(chunk: Chunk) -> np.ndarray:
    return byte_ngrams(chunk, 3, BUCKETS, _LETTERS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids and the language of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and its cosine for every row."""
        cosine = self.vectors(_counts(chunk)) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def train_languages(
    labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", max_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Fit centroids on about ``max_rows`` rows of ``labelled``; rows without text or language are left out.

    With no usable row the model has no centroid, and every text is rejected.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts, labels = sample_features(usable, key, text, [lang], _counts, max_rows)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(idf, np.zeros((0, BUCKETS), np.float32), [])
    vectors = model.vectors(counts)
    centroids = []
    for name in sorted(labels[lang].unique()):
        own = vectors[(labels[lang] == name).to_numpy()]
        for centroid in _cluster(own, CLUSTERS):
            centroids.append(centroid)
            model.languages.append(name)
    if centroids:
        model.centroids = np.stack(centroids)
    return model


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from far-apart starting points; clusters left empty are dropped."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)]))
    return centroids


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_rejected`` to every row.

    A null text and one without a letter get ``und`` and score 0.  A text whose
    cosine lies below ``min_cosine`` (below ``MIN_SHORT_COSINE``, if that is less, for one of fewer than
    ``LONG_TEXT`` bytes) keeps its nearest language but is marked as rejected, as is every ``und``.  Columns of ``df`` that carry one of the
    three names are replaced.
    """
    kept = df.drop("lang_pred", "score", "lang_rejected")
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    columns = [*kept.columns, "lang_pred", "score", "lang_rejected"]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for chunk in small_chunks(texts) if len(names) > 1 else ():
                rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
                best[rows], score[rows] = shared.value.nearest(chunk)
            lettered = np.fromiter((t.is_valid and any(map(str.isalpha, t.as_py())) for t in texts), bool, len(texts))
            best[~lettered], score[~lettered] = len(names) - 1, 0
            long = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) >= LONG_TEXT
            least = np.where(long, min_cosine, min(min_cosine, MIN_SHORT_COSINE))
            rejected = (score < least) | (best == len(names) - 1)
            new = [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=columns)

    return kept.mapInArrow(identify, schema_with(kept, lang_pred="string", score="double", lang_rejected="boolean"))


def held_out() -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(documents.filter(~held_out()), "doc_id")
    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(texts, model).select("doc_id", "held_out", "lang_pred", "score")
