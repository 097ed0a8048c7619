"""Column expressions for decoding, normalising and splitting message text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters a keyword may not keep: anything but ASCII letters and the
# plain space.  In Java regular expressions \p{Alpha} is the ASCII letter class
# [a-zA-Z] (Unicode classes are off by default); it is matched far faster than
# the spelled-out ranges, and deleting whole runs at once needs fewer
# replacements than deleting character by character, with the same result.
NOT_KEYWORD_RUN = "[^\\p{Alpha} ]+"


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes; each invalid sequence becomes U+FFFD.

    ASCII bytes always decode to themselves, so a Latin-1 or damaged value
    still yields its ASCII letters.  Null stays null and empty bytes give "".
    """
    return F.make_valid_utf8(data.cast("string"))


def normalize(text: Column) -> Column:
    """Delete every character but ASCII letters and the space, then lower-case.

    Characters are deleted, not replaced: line breaks and tabs vanish, so the
    words on either side fuse ("end\\nStart" gives "endstart").
    """
    return F.lower(F.regexp_replace(text, NOT_KEYWORD_RUN, ""))


def words(normalized: Column) -> Column:
    """The non-empty pieces of normalised text between spaces, in order."""
    return F.array_remove(F.split(normalized, " "), "")


def tokens_keep_empty(normalized: Column) -> Column:
    """Split normalised text on runs of non-word characters, keeping empties.

    This is the behaviour of a regex split on ``\\W+`` that keeps a leading
    empty token and drops trailing ones: empty text gives one empty token,
    blank text gives none, and a leading space gives a leading empty token.
    """
    trimmed = F.rtrim(normalized)
    return (
        F.when(normalized == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " +"))
    )


def report_line(word: Column, cnt: Column) -> Column:
    """One report line: ``word ==> count`` and a line feed."""
    return F.concat(word, F.lit(" ==> "), cnt.cast("string"), F.lit("\n"))


def ordered_concat(order: Column, line: Column) -> Column:
    """Aggregate: concatenate ``line`` values in ascending ``order``.

    Meant for bounded groups such as one leaderboard (at most top-k rows).
    """
    ordered = F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("l"))))
    return F.coalesce(F.array_join(F.transform(ordered, lambda x: x["l"]), ""), F.lit(""))
