"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns; the last stage returns the
pieces of the packed sequences.  ``run`` writes every stage's result to the
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import packing
from wordtide.llm.batches import written
from wordtide.llm.language import identify_languages, train_languages
from wordtide.llm.near_duplicates import link_near_duplicates
from wordtide.llm.quality import judge_quality, train_quality
from wordtide.llm.repeats import remove_passages, repeated_passages
from wordtide.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that lie near a known language; ``lang`` becomes the predicted one."""
    model = train_languages(docs, "doc_id")
    judged = identify_languages(docs, model).filter(~F.col("lang_rejected"))
    return judged.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs, model).filter("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, compared by runs of five words."""
    kept = link_near_duplicates(docs, words=5).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well; every document stays."""
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens, ids included."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack_documents(docs, ranks, keep_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
