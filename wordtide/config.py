"""Default settings of the trending-keyword jobs.

Every job takes a :class:`KeywordSettings`; the defaults describe the service
as it runs: 4-second windows hopping by 1 second with a 1-second grace period,
a minimum count of 3 per window, a fixed stop list, leaderboards of 1000
keywords, and a consumer queue of 10000 rows with a 10 % reserve.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from math import floor

# Stop words of the keyword service, as listed by the service itself.  The
# digits and the upper-case "I" can never match a normalised word (those
# characters are deleted or lower-cased first), so "i" stays a keyword.
STOP_WORDS: tuple[str, ...] = (
    "a", "the", "of", "for", "on", "at", "as", "it", "is", "are", "am", "have",
    "has", "all", "in", "be", "do", "0", "1", "2", "3", "4", "5", "6", "7", "8",
    "9", "will", "shall", "and", "to", "you", "I", "he", "she", "we", "they",
    "he", "him", "her",
)


@dataclass(frozen=True)
class KeywordSettings:
    """Parameters of the keyword jobs (durations in whole seconds)."""

    window_size: int = 4
    window_hop: int = 1
    grace: int = 1
    min_count: int = 3
    stop_words: tuple[str, ...] = field(default=STOP_WORDS)
    top_k: int = 1000
    queue_capacity: int = 10000
    queue_reserve: float = 0.1
    report_interval: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.window_hop <= self.window_size:
            raise ValueError("window hop must be positive and at most the window size")
        if self.grace < 0 or self.min_count < 1 or self.top_k < 1:
            raise ValueError("grace must be >= 0, min_count and top_k >= 1")
        if not 0 <= self.queue_reserve < 1 or self.queue_capacity < 1:
            raise ValueError("queue reserve must be in [0, 1) and capacity positive")
        if self.report_interval < 1:
            raise ValueError("report interval must be positive")

    @property
    def windows_per_record(self) -> int:
        return -(-self.window_size // self.window_hop)

    @property
    def queue_soft_limit(self) -> int:
        """Rows admitted unconditionally before the reserve applies."""
        reserved = Fraction(self.queue_capacity) * Fraction(str(self.queue_reserve))
        return floor(self.queue_capacity - reserved) + 1

    def stop_list(self) -> list[str]:
        return sorted(set(self.stop_words))


DEFAULTS = KeywordSettings()
