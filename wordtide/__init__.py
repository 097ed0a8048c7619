"""wordtide: trending keywords of text streams and document folders on Spark.

Sub-packages:

- ``functions``: column expressions (decoding, normalising, splitting, codecs)
- ``sources``: topic records and text files, batch and streaming
- ``operators``: DataFrame -> DataFrame steps (tokens, windows, ranking,
  quotas, lateness, balanced running scans, approximate counting)
- ``plans``: end-to-end jobs over a folder of tables
- ``streaming``: the same jobs as restartable Structured Streaming queries
"""

from wordtide.config import DEFAULTS, STOP_WORDS, KeywordSettings

__all__ = ["DEFAULTS", "STOP_WORDS", "KeywordSettings"]
