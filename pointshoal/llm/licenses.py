"""Detect licenses and rights statements in text using prioritized signature rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from pointshoal.llm.columns import utf8_bytes
from pointshoal.llm.tasks import apply_arrow_udf, share

PATTERN_MACROS = {
    "<license>": "licen[cs]e[ds]?",
    "<v>": "(?:v|v |ver |version )?",
    "<0>": "(?: 0)?",
}
NO_LICENSE = "none"
TOP_PRIORITY = 100
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
# Matches UTF-8 no-break spaces, angle quotes, and typographic spaces, dashes and curly quotes.
TYPOGRAPHIC_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\xa0\xab\xbb]|\xe2\x80[\x80-\xaf]")
SPDX_TAG = [b"spdx", b"license", b"identifier"]
SPDX_OPERATORS = (b"or", b"and")
SPDX_NAME_WORDS = 5
DETECTION_SCHEMA = (
    "struct<label: string, pattern: string, priority: int, whole_words: boolean, start: long, stop: long, "
    "suppressed: boolean>"
)


class Rule(NamedTuple):
    """A regex over lowercase words, evaluated only on texts that contain one of its keywords."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


class _Match(NamedTuple):
    start: int
    stop: int
    rank: int


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority = [], 0
    for line in text.splitlines():
        if line.startswith("["):
            priority = int(line.strip("[] "))
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, priority))
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )


class LicenseScanner:
    """Applies rules in descending priority, breaking ties by input order."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = sorted(rules, key=lambda rule: -rule.priority)
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in self.rules
        ]
        self.ranks_by_keyword = defaultdict(list)
        for rank, rule in enumerate(self.rules):
            for keyword in rule.keywords:
                self.ranks_by_keyword[keyword.encode()].append(rank)
        self.keywords = frozenset(self.ranks_by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and all detections, ordered by position."""
        normalized = text.translate(WORD_TRANSLATION_TABLE)
        words = normalized.split()
        terms, word_indices = words, range(len(words))
        if (
            b"spdx" in normalized
            or (b"\xc2" in normalized or b"\xe2" in normalized)
            and TYPOGRAPHIC_PUNCTUATION_PATTERN.search(normalized)
        ):
            indexed_terms = list(iter_terms(words))
            terms, word_indices = [term for term, _ in indexed_terms], [
                index for _, index in indexed_terms
            ]
        ranks = {
            rank
            for keyword in self.keywords.intersection(terms)
            for rank in self.ranks_by_keyword[keyword]
        }
        padded_text = b" ".join([b"", *terms, b""]) if ranks else b""
        matches = sorted(
            match for rank in ranks for match in self._matches(rank, padded_text)
        )
        selected_matches = _resolve_overlaps(_outermost_matches(matches), len(terms))
        detections = []
        for match in matches:
            rule = self.rules[match.rank]
            start = word_indices[match.start]
            stop = word_indices[match.stop - 1] + 1
            whole_words = words[start:stop] == terms[match.start : match.stop]
            detections.append(
                (
                    rule.label,
                    rule.pattern,
                    rule.priority,
                    whole_words,
                    start,
                    stop,
                    match not in selected_matches,
                )
            )
        return len(words), [
            detection for detection in detections if detection[0] != NO_LICENSE
        ]

    def _matches(self, rank: int, padded_text: bytes) -> Iterator[_Match]:
        term_index, offset = -1, 0
        while match := self.patterns[rank].search(padded_text, offset):
            term_index += padded_text.count(b" ", offset, match.start() + 1)
            offset = match.start() + 1
            yield _Match(term_index, term_index + match[0].count(b" "), rank)


def iter_terms(words: Sequence[bytes]) -> Iterator[tuple[bytes, int]]:
    """Yield the terms that rules are matched against, each with the index of its source word.

    Words are split on typographic punctuation. In an SPDX expression, each operator is replaced with the SPDX tag
    so that every license name is tagged.
    """
    spdx_window_end = -1
    for index, word in enumerate(words):
        if (
            word in SPDX_OPERATORS
            and index <= spdx_window_end
            and words[index + 1 : index + 2] != [b"later"]
        ):
            terms = SPDX_TAG
        else:
            terms = (
                [word]
                if word.isascii()
                else filter(None, TYPOGRAPHIC_PUNCTUATION_PATTERN.split(word))
            )
        if (
            terms is SPDX_TAG
            or word == SPDX_TAG[-1]
            and words[index - 2 : index + 1] == SPDX_TAG
        ):
            spdx_window_end = index + SPDX_NAME_WORDS + 1
        yield from ((term, index) for term in terms)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` from each row's full ``text``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection has its rule's ``label``,
    ``pattern`` and ``priority`` and spans the word range [``start``, ``stop``). ``whole_words`` is false if the match
    relied on terms rewritten by ``iter_terms``. A detection is ``suppressed`` if it is nested in another, like
    "general public license" in "lesser general public license", or overlaps a match from a higher-ranked rule.

    ``licenses`` holds the sorted labels of the unsuppressed detections, and ``score`` is their highest priority
    scaled to [0, 1]. Null or empty text has no words and scores 0. Existing columns with these four names are
    overwritten, others pass through, and empty input returns no rows.
    """
    scanner = share(
        docs.sparkSession,
        LicenseScanner(load_default_rules() if rules is None else rules),
    )
    return_type = f"struct<n_words: long, detections: array<{DETECTION_SCHEMA}>>"
    scan_result = apply_arrow_udf(
        lambda text: scanner.value.scan(text), utf8_bytes("text"), return_type
    )
    unsuppressed = F.filter(
        scan_result["detections"], lambda detection: ~detection["suppressed"]
    )
    return docs.withColumns(
        {
            "n_words": scan_result["n_words"],
            "detections": scan_result["detections"],
            "licenses": distinct_labels(unsuppressed),
            "score": coalesce(array_max(unsuppressed["priority"]), lit(0))
            / TOP_PRIORITY,
        }
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels in an array of detections."""
    return sort_array(array_distinct(detections["label"]))


def _outermost_matches(matches: list[_Match]) -> Iterator[_Match]:
    max_stop = 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.stop, match.rank)
    ):
        if match.stop > max_stop:
            max_stop = match.stop
            yield match


def _resolve_overlaps(matches: Iterator[_Match], n_terms: int) -> set[_Match]:
    covered = bytearray(n_terms)
    selected_matches = set()
    for match in sorted(matches, key=lambda match: (match.rank, match.start)):
        if not any(covered[match.start : match.stop]):
            covered[match.start : match.stop] = b"\1" * (match.stop - match.start)
            selected_matches.add(match)
    return selected_matches
