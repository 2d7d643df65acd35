"""Detection of short license notices with fuzzy matching.

Texts and phrases are normalised to ASCII-lowercased words separated by single spaces. A phrase that
allows k edits is split into k + 1 seeds, so every match contains at least one seed exactly. An Aho-Corasick
automaton finds all seeds in one pass, and only the few word-aligned spans around each seed are verified
with the ``regex`` library's fuzzy matching. This takes a single scan and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from skyledger.llm.corpus import read_documents, text_or_empty
from skyledger.llm.workers import apply_row_udf


class Notice(NamedTuple):
    """A phrase that indicates a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The names of the three most common licenses.
BASE_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
# Additional names and boilerplate. Abbreviations must match exactly, since one edit can name a different license.
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mit", "spdx license identifier mit", 1),
    Notice("apache", "spdx license identifier apache", 2),
    Notice("gpl", "spdx license identifier gpl", 0),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("public-domain", "cc0 1 0", 0),
    Notice("rights-reserved", "all rights reserved", 2),
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<label: string, phrase: string, word: bigint,"
    " start: bigint, end: bigint, found: string, edits: int, score: double>>"
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices``, ordered by position.

    Each match has a ``label``, ``phrase``, first ``word`` index, ``start`` and ``end`` code point offsets in
    the original text, matched text (``found``), edit distance (``edits``), and a ``score`` of
    ``1 - edits / len(phrase)``. All exact matches are reported. A fuzzy match is dropped in favour of an
    overlapping match of the same phrase that has fewer edits or, on a tie, comes first.

    Null or empty text has no words and no notices. Duplicate rows each produce an output row. Extra
    columns are ignored.
    """
    unique_notices = tuple(
        dict.fromkeys(
            notice._replace(phrase=_normalize_words(notice.phrase))
            for notice in notices
        )
    )
    if not unique_notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in unique_notices
    ):
        raise ValueError(
            "Give at least one notice, each with fewer edits than characters"
        )
    scan_result = apply_row_udf(
        lambda text: _scan(text, unique_notices), _SCAN_SCHEMA, text_or_empty()
    )
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


def _normalize_words(text: str) -> str:
    return b" ".join(text.encode().translate(_WORD_TRANSLATION_TABLE).split()).decode()


def _scan(text: str, notices: tuple[Notice, ...]) -> tuple[int, list[tuple]]:
    normalized = f" {_normalize_words(text)} "
    matches = []
    for notice, spans in _candidates(normalized, notices).items():
        verified = [
            (edits, *span)
            for span in spans
            if (edits := _bounded_edit_distance(notice, normalized[slice(*span)]))
            is not None
        ]
        matches += [
            (start, end, edits, notice)
            for edits, start, end in _drop_overlapping_matches(verified)
        ]

    results, word_index, prev_start = [], 0, 1
    word_spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if matches else []
    )
    for start, end, edits, (label, phrase, _) in sorted(matches):
        word_index = word_index + normalized.count(" ", prev_start, start)
        prev_start = start
        raw_start = word_spans[word_index][0]
        raw_end = word_spans[word_index + normalized.count(" ", start, end)][1]
        results.append(
            (
                label,
                phrase,
                word_index,
                raw_start,
                raw_end,
                text[raw_start:raw_end],
                edits,
                1 - edits / len(phrase),
            )
        )
    return normalized.count(" ") - 1 if len(normalized) > 2 else 0, results


@lru_cache(maxsize=4)
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its notices and the offset of its last character in each phrase."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        n_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end - 1)])
    automaton.make_automaton()
    return automaton


def _candidates(
    normalized: str, notices: tuple[Notice, ...]
) -> dict[Notice, set[tuple[int, int]]]:
    """Find word-aligned spans whose boundaries are within ``max_edits`` of those implied by a seed match."""
    spans_by_notice: dict[Notice, set[tuple[int, int]]] = {}
    for seed_end, notice_offsets in _build_seed_automaton(notices).iter(normalized):
        for notice, offset in notice_offsets:
            start = seed_end - offset
            for space_pos in _spaces_near(normalized, start - 1, notice.max_edits):
                for end in _spaces_near(
                    normalized, start + len(notice.phrase), notice.max_edits
                ):
                    if space_pos < end:
                        spans_by_notice.setdefault(notice, set()).add(
                            (space_pos + 1, end)
                        )
    return spans_by_notice


def _spaces_near(text: str, pos: int, radius: int) -> list[int]:
    return [
        i
        for i in range(max(pos - radius, 0), min(pos + radius + 1, len(text)))
        if text[i] == " "
    ]


@lru_cache(maxsize=65_536)
def _bounded_edit_distance(notice: Notice, candidate: str) -> int | None:
    """Return the edit distance between the phrase and the candidate, or None if it exceeds ``max_edits``."""
    phrase = regex.escape(notice.phrase)
    edit_limits = range(notice.max_edits + 1)
    return next(
        (
            edits
            for edits in edit_limits
            if regex.fullmatch(f"(?:{phrase}){{e<={edits}}}", candidate)
        ),
        None,
    )


def _drop_overlapping_matches(
    matches: list[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    covered_positions: set[int] = set()
    for edits, start, end in sorted(matches):
        if edits == 0 or covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield edits, start, end


def _labels(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")


def query_license_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarise each document's license labels, best score and positions of exact base license matches."""
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(base_phrases),
    )
    return scan_licenses(read_documents(spark, root)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _labels(base_matches).alias("base_labels"),
        _labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        size("notices").cast("long").alias("n_notices"),
    )
