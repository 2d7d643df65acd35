"""Count tokens by section or field, encoding each full document once.

Encoding sections separately produces different tokens from those the model sees, and counts that do not
sum to the document total. Instead, token character spans are joined to section spans. Both lists are sorted
and belong to the same row, so the interval join runs as a merge within the scan task, without a shuffle.

A token that overlaps multiple sections is attributed to one of them according to ``rule``:

``most``
    the section with the largest character overlap, with ties going to the earliest;
``first``, ``last``
    the earliest or the latest section that it overlaps.

Every function returns one row per document and section: ``doc_id``, ``section`` (zero-based, in text order),
``name``, ``start`` and ``end`` (in code points, end exclusive), ``n_tokens`` (attributed by the rule), ``n_crossing``
(tokens that partially overlap the section), ``token_share`` (token count prorated by character overlap)
and the document total ``doc_tokens``. Tokens that overlap no section are counted in an extra row with a
null ``section``, so ``n_tokens`` always sums to ``doc_tokens``. A document without sections has only that
row. Null texts are treated as empty, duplicate rows are counted separately, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    struct,
)

from skyledger.llm.corpus import read_documents, text_or_empty
from skyledger.llm.tokenizer import Tokenizer
from skyledger.llm.workers import apply_row_udf

ATTRIBUTION_RULES = ("most", "first", "last")
PARAGRAPH_PATTERN = r"(?P<heading>#+ [^\n]*\s*)|(?P<paragraph>[^\n]+\s*)"

_COUNTS_SCHEMA = (
    "array<struct<section: int, name: string, start: bigint, end: bigint,"
    " n_tokens: bigint, n_crossing: bigint, token_share: double, doc_tokens: bigint>>"
)


def count_by_section(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    pattern: str = PARAGRAPH_PATTERN,
    rule: str = "most",
) -> DataFrame:
    """Count tokens per match of a Python regular expression. Each section is named after its last matched named group."""
    _validate_rule(rule)
    section_regex = re.compile(pattern)

    def count_tokens(text: str) -> list[tuple]:
        sections = [
            (*match.span(), match.lastgroup) for match in section_regex.finditer(text)
        ]
        return _attribute_tokens(tokenizer.spans(text), sections, rule)

    return _explode_counts(
        docs_df, apply_row_udf(count_tokens, _COUNTS_SCHEMA, text_or_empty())
    )


def count_by_span(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    spans_col: Column | str,
    rule: str = "most",
) -> DataFrame:
    """Count tokens per span, given an array column of (``name``, ``start``, ``end``) structs in any order.

    Spans are clipped to the text. Overlapping characters belong to the span that starts first. Null spans
    and spans with a null bound are ignored, and a span that ends before it starts is treated as empty.
    """
    _validate_rule(rule)

    def count_tokens(text: str, spans: list[dict] | None) -> list[tuple]:
        return _attribute_tokens(
            tokenizer.spans(text),
            list(_resolve_span_overlaps(spans or [], len(text))),
            rule,
        )

    return _explode_counts(
        docs_df, apply_row_udf(count_tokens, _COUNTS_SCHEMA, text_or_empty(), spans_col)
    )


def count_by_field(
    records_df: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Count tokens per column after concatenating ``fields`` with ``separator``. Null fields are treated as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    spans, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        end = start + length(value)
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs_df = records_df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*spans).alias("spans"),
    )
    return count_by_span(docs_df, tokenizer, "spans", rule)


def _validate_rule(rule: str) -> None:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")


def _explode_counts(docs_df: DataFrame, counts: Column) -> DataFrame:
    return docs_df.select("doc_id", counts.alias("counts")).select(
        "doc_id", inline("counts")
    )


def _resolve_span_overlaps(
    spans: list[dict | None], text_length: int
) -> Iterable[tuple[int, int, str | None]]:
    prev_end = 0
    valid_spans = [
        span
        for span in spans
        if span and span["start"] is not None and span["end"] is not None
    ]
    for span in sorted(valid_spans, key=lambda span: (span["start"], span["end"])):
        start = min(max(span["start"], prev_end), text_length)
        end = min(max(span["end"], start), text_length)
        yield start, end, span["name"]
        prev_end = end


def _attribute_tokens(
    token_spans: np.ndarray, sections: list[tuple[int, int, str | None]], rule: str
) -> list[tuple]:
    """Attribute one document's tokens to its sections and return the result rows. Sections must be sorted and disjoint."""
    section_spans = np.array([section[:2] for section in sections], np.int64).reshape(
        -1, 2
    )
    token_idx, section_idx, overlap = _interval_join(token_spans, section_spans)
    overlap_fraction = overlap / (token_spans[token_idx, 1] - token_spans[token_idx, 0])
    is_contained = overlap_fraction == 1

    # The sort is stable, so ties go to the earlier section.
    crossing_tokens = token_idx[~is_contained]
    crossed_sections = section_idx[~is_contained]
    sort_key = {
        "most": -overlap[~is_contained],
        "first": crossed_sections,
        "last": -crossed_sections,
    }[rule]
    sort_order = np.lexsort((sort_key, crossing_tokens))
    assigned_sections = crossed_sections[
        sort_order[np.diff(crossing_tokens[sort_order], prepend=-1) != 0]
    ]

    n_tokens = np.bincount(
        np.concatenate([section_idx[is_contained], assigned_sections]),
        minlength=len(sections),
    ).tolist()
    n_crossing = np.bincount(crossed_sections, minlength=len(sections)).tolist()
    token_shares = np.bincount(
        section_idx, overlap_fraction, minlength=len(sections)
    ).tolist()
    rows = [
        (
            index,
            name,
            start,
            end,
            n_tokens[index],
            n_crossing[index],
            token_shares[index],
            len(token_spans),
        )
        for index, (start, end, name) in enumerate(sections)
    ]
    n_unmatched = len(token_spans) - sum(n_tokens)
    if n_unmatched or not rows:
        rows.append(
            (
                None,
                None,
                None,
                None,
                n_unmatched,
                0,
                float(n_unmatched),
                len(token_spans),
            )
        )
    return rows


def _interval_join(
    tokens: np.ndarray, sections: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token index, section index and overlap in characters for each overlapping pair, in order."""
    first_section = np.searchsorted(sections[:, 1], tokens[:, 0], "right")
    match_counts = np.maximum(
        np.searchsorted(sections[:, 0], tokens[:, 1], "left") - first_section, 0
    )
    token_idx = np.repeat(np.arange(len(tokens)), match_counts)
    section_idx = (
        np.arange(len(token_idx))
        + (first_section + match_counts - match_counts.cumsum())[token_idx]
    )
    overlap = np.minimum(tokens[token_idx, 1], sections[section_idx, 1]) - np.maximum(
        tokens[token_idx, 0], sections[section_idx, 0]
    )
    return token_idx[overlap > 0], section_idx[overlap > 0], overlap[overlap > 0]


def query_paragraph_token_counts(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte-level BPE token counts for each document's headings and paragraphs."""
    return count_by_section(
        read_documents(spark, root),
        Tokenizer.load(spark, "byte_bpe_50k.json", tokenizer_dir),
    )
