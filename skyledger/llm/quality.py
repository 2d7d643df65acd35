"""Text quality metrics and per-host boilerplate detection, using only built-in Spark functions.

A line is boilerplate if it appears in too many documents from one host, as with menus, footers and cookie
notices. These lines are removed, and documents with too little remaining text are rejected. The texts are
scanned once; all aggregations and joins use line hashes.

A word is a run of characters other than ASCII whitespace, and lines are delimited by line feeds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.corpus import read_documents, text_or_empty
from skyledger.llm.expressions import bind
from skyledger.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules."""

    #: Minimum word count, both before and after boilerplate removal.
    min_words: int = 10
    #: Maximum percentage of words covered by repeated 5-grams.
    max_repeat_percent: int = 20
    #: A line is boilerplate only if it appears in more than this percentage of its host's documents.
    max_line_percent: int = 5
    #: A boilerplate line must also exceed this document count, so that small hosts do not lose every line.
    max_line_documents: int = 5
    #: Minimum percentage of words remaining after boilerplate removal.
    min_left_percent: int = 20


def assess_quality(
    docs_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, metrics of the original text and the quality rule results for each row.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once;
    * ``base_failed``: too few words or too much repetition; ``kept``: neither ``base_failed`` nor ``depleted``;
    * ``n_removed_lines`` and ``n_removed_words``: boilerplate counts; ``depleted``: too few words remain after removal.

    Lines are compared after lowercasing, replacing numbers with 0 and normalising whitespace. Duplicate texts
    within a host count as one document, so duplication alone does not make a text boilerplate. A null host is
    treated as an empty string. Null or empty texts have no words and fail. Duplicate rows each produce a result,
    and other columns are ignored.
    """
    return _evaluate_rules(docs_df, host_col, thresholds).select(
        "doc_id",
        *_MEASURES,
        "base_failed",
        "kept",
        size("removed").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    )


def apply_quality_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
    length: str | None = None,
) -> DataFrame:
    """Return the full rows that pass :func:`assess_quality`, with boilerplate lines removed from ``text``.

    ``length`` names a character count column to update with the text. Rows without boilerplate are unchanged.
    """
    changes_df = _evaluate_rules(docs_df, host_col, thresholds).filter(
        "NOT kept OR size(removed) > 0"
    )
    changes_df = materialize(
        changes_df.select("host", "digest", "kept", "removed").distinct()
    )

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    def replace_text(text: Column) -> Column:
        doc = col("doc").withField("text", text)
        return doc.withField(length, F.length(text)) if length else doc

    cleaned_doc = bind(bind(split("doc.text", "\n"), remove_boilerplate), replace_text)
    return (
        docs_df.select(*_page_key(host_col), struct("*").alias("doc"))
        .join(changes_df, ["host", "digest"], "left")
        .filter("kept IS NOT false")
        .select(when(isnull("removed"), col("doc")).otherwise(cleaned_doc).alias("doc"))
        .select("doc.*")
    )


def _page_key(host_col: str) -> list[Column]:
    digest = unhex(md5(text_or_empty()))
    return [
        coalesce(col(host_col).cast("string"), lit("")).alias("host"),
        digest.alias("digest"),
    ]


def _evaluate_rules(
    docs_df: DataFrame, host_col: str, thresholds: QualityThresholds
) -> DataFrame:
    text = text_or_empty()
    profiles_df = docs_df.select(
        "doc_id",
        *_page_key(host_col),
        _compute_measures(text).alias("measures"),
        _extract_lines(text).alias("lines"),
    )
    profiles_df = materialize(profiles_df).select("*", "measures.*")

    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < thresholds.min_words)
        | (100 * n_remaining < thresholds.min_left_percent * n_words)
    )
    return (
        profiles_df.join(
            _find_boilerplate(profiles_df, thresholds), ["host", "digest"], "left"
        )
        .withColumns(
            {
                "removed": coalesce("removed", array()),
                "n_removed_words": zeroifnull("n_removed_words"),
            }
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "depleted": depleted,
                "kept": ~base_failed & ~depleted,
            }
        )
    )


def _find_boilerplate(
    profiles_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``removed`` line numbers and ``n_removed_words`` for each ``host`` and ``digest`` with boilerplate.

    Counts are partially aggregated before the shuffle, and each join has a materialized side, so skew from
    a large host or a very common line is handled by a broadcast join or by splitting the skewed partition.
    """
    pages_df = materialize(profiles_df.select("host", "digest", "lines").distinct())
    host_counts_df = materialize(
        pages_df.groupBy("host").agg(count("*").alias("documents"))
    )
    frequent_lines_df = materialize(
        pages_df.select("host", explode(array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(col("count") > thresholds.max_line_documents)
        .join(host_counts_df, "host")
        .filter(100 * col("count") > thresholds.max_line_percent * col("documents"))
        .select("host", "hash")
    )
    return materialize(
        pages_df.select("host", "digest", inline("lines"))
        .join(frequent_lines_df, ["host", "hash"], "left_semi")
        .groupBy("host", "digest")
        .agg(
            sort_array(collect_list("number")).alias("removed"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_lines(text: Column) -> Column:
    """Return each non-blank line's ``number`` (zero-based, among all lines), normalised ``hash`` and ``words`` count."""

    def build_line_struct(words: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            xxhash64(words).alias("hash"),
            size(words).alias("words"),
        )

    normalised = split(regexp_replace(lower(text), "[0-9]+", "0"), "\n")
    return F.filter(
        transform(transform(normalised, _extract_words), build_line_struct),
        lambda line: line["words"] > 0,
    )


def _compute_measures(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_measures_struct(words: Column) -> Column:
        values = (
            size(words),
            F.length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            bind(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            when(size(words) > _WINDOW_WORDS, _count_repeated_words(words)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_MEASURES, values, strict=True)
            )
        )

    return bind(_extract_words(text), build_measures_struct)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sort all n-grams by hash to find candidate duplicates, then sort the few candidates by text to verify them.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            deltas, lit(0), lambda acc, delta: acc + least(delta, lit(_WINDOW_WORDS))
        )

    # Pack each n-gram into one long: its hash in the upper 32 bits and its start position in the lower 32.
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(get_ngram(start)), 32) + start
    )
    candidates = _find_duplicate_elements(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    ngrams = transform(
        transform(candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")),
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return bind(
        sort_array(
            _find_duplicate_elements(ngrams, lambda ngram: ngram["words"])["start"]
        ),
        count_covered_words,
    )


def _find_duplicate_elements(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all array elements whose key occurs more than once. ``key_fn`` must return a prefix of the sort key."""

    def select_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key_fn(value).isin(
                *(key_fn(get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return bind(sort_array(values), select_duplicates)


def query_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts within its source, and whether it is kept."""
    return assess_quality(read_documents(spark, root))
