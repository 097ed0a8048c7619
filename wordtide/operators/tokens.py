"""Word occurrences of messages: normalise, split, re-key and filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.config import DEFAULTS, KeywordSettings
from wordtide.functions.text import normalize, tokens_keep_empty, words


def normalized_text(messages: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Add the normalised text of ``value`` as ``out`` (null stays null)."""
    return messages.withColumn(out, normalize(F.col(value)))


def tokenize(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` and ``word``.

    ``pos`` is the 0-based index of the word among the message's words.  Null,
    empty, blank or letter-free messages give no rows.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != value]
    return messages.select(
        *keep, F.posexplode(words(normalize(F.col(value)))).alias("pos", "word")
    )


def tokenize_keep_empty(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Tokens as a regex split on non-word runs gives them, empty ones kept.

    Null messages give no rows; empty or letter-free text gives one empty
    token; a leading blank gives a leading empty token.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != value]
    return messages.filter(F.col(value).isNotNull()).select(
        *keep, F.posexplode(tokens_keep_empty(normalize(F.col(value)))).alias("pos", "word")
    )


def key_by_word(tokens: DataFrame, ts: str = "ts") -> DataFrame:
    """Re-key occurrences by the word: only (word, ts) is kept.

    The message key and position are dropped; the grouping that follows
    (``groupBy("word")``) supplies the shuffle that brings equal words together.
    """
    return tokens.select("word", ts)


def drop_stop_words(rows: DataFrame, settings: KeywordSettings = DEFAULTS, word: str = "word") -> DataFrame:
    """Remove exact, case-sensitive matches of the stop list.

    The list is a literal set, so Catalyst turns it into an ``InSet`` test and
    pushes it below aggregates and window expansion.
    """
    return rows.filter(~F.col(word).isin(settings.stop_list()))


def drop_empty_words(rows: DataFrame, word: str = "word") -> DataFrame:
    """Skip rows whose word is empty (or null); blank words stay."""
    return rows.filter(F.col(word) != "")
