"""Rules for classifying requests as robot traffic or page views."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.text import ascii_lower


@dataclass(frozen=True)
class TrafficRules:
    """Predicates over the log columns ``request``, ``status`` and ``user_agent``."""

    # Substrings that identify the site's hit counter and pop-up script, which pages fetch automatically.
    excluded_requests: tuple[str, ...] = ("ctp080113", "popwin_js")
    # User-agent keywords that identify robots; None treats every client as human. The lookahead on their first
    # letters halves the matching cost.
    robot_pattern: str | None = "(?i)(?=[bcs])(?:bot|spider|crawl|slurp)"
    # Optional (substring, is_robot) pairs that override the pattern. Substrings must be distinct and in ASCII
    # lowercase. The first signature in the list that matches the user agent takes precedence.
    signatures: tuple[tuple[str, bool], ...] | None = None

    @property
    def digest(self) -> str:
        """A short hash that identifies these rules."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]

    def is_excluded(self) -> Column:
        return reduce(
            or_,
            [F.col("request").contains(text) for text in self.excluded_requests],
            F.lit(False),
        )

    def is_successful(self) -> Column:
        """Return whether the status is 200. A null status is treated as successful."""
        return F.coalesce("status", F.lit(200)) == 200

    def is_robot(self) -> Column:
        if self.signatures is not None:
            return _first_signature_is_robot(self.signatures)
        return (
            F.lit(False)
            if self.robot_pattern is None
            else F.col("user_agent").rlike(self.robot_pattern)
        )

    def is_page_view(self) -> Column:
        return ~self.is_excluded() & self.is_successful() & ~self.is_robot()


DEFAULT_RULES = TrafficRules()


def _first_signature_is_robot(signatures: Sequence[tuple[str, bool]]) -> Column:
    """Return whether the first signature that matches ``user_agent`` identifies a robot.

    A single regex matches all signatures without a join, so this works row by row in batch loads and streams.
    """
    if not signatures:
        return F.lit(False)
    # Lower ranks take precedence, and robot signatures have odd ranks.
    ranks = {
        substring: 2 * index + is_robot
        for index, (substring, is_robot) in enumerate(signatures)
    }
    # The regex finds only the longest substring at each position, so give each the lowest rank among its prefixes.
    min_ranks = [
        min(ranks.get(substring[:end], rank) for end in range(1, len(substring) + 1))
        for substring, rank in ranks.items()
    ]
    rank_map = F.from_json(
        F.lit(json.dumps(dict(zip(ranks, min_ranks)))), "map<string, int>"
    )
    matches = F.regexp_extract_all(
        ascii_lower("user_agent"), F.lit(f"(?=({_build_trie_regex(sorted(ranks))}))")
    )
    return F.coalesce(
        F.array_min(F.transform(matches, lambda substring: rank_map[substring])) % 2
        == 1,
        F.lit(False),
    )


def _build_trie_regex(strings: Sequence[str]) -> str:
    """Build a regex for the longest match among the sorted ``strings``, testing each common prefix only once."""
    prefix = commonprefix(strings)
    suffixes = [text[len(prefix) :] for text in strings]
    branches = [
        _build_trie_regex(list(group))
        for _, group in groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    ]
    return re.escape(prefix) + (
        f"(?:{'|'.join(branches)}){'?' * ('' in suffixes)}" if branches else ""
    )
