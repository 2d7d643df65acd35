"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on the content, so identical passages produce identical chunks. Distinct chunks are
shuffled once and compared byte for byte to ensure that each has a unique identifier. Each document is then
represented by its chunk signature (the ``recipe`` column), the ordered list of its chunk identifiers, and only
signatures are grouped and joined. Chunk hash collisions are resolved, so equal signatures imply equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import (
    select_one_row_per_key,
    read_documents,
    row_key,
    text_or_empty,
)
from skyledger.llm.expressions import ascii_lower, bind
from skyledger.sources.scratch import materialize

CHUNK_BYTES = 2048

# A chunk may end after any sentence or line, or after 256 characters without either.
_SENTENCE_PATTERN = r"(?s)[^.!?\n]{0,255}."
_MAX_SENTENCES = 256


def content_defined_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split text into an array of chunks averaging about ``chunk_bytes``. Empty text yields one empty chunk.

    A sentence's hash determines whether it ends a chunk, with probability proportional to its length. An edit
    therefore changes only nearby chunks.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def get_boundary(sentence: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(sentence), lit(chunk_bytes)) < octet_length(
                sentence
            )
            return when(is_boundary & (index + 1 < size(sentences)), index + 1)

        def build_chunks(start: Column, end: Column) -> Column:
            max_sentences = lit(_MAX_SENTENCES)
            return transform(
                sequence(start, greatest(start, end - 1), max_sentences),
                lambda offset: concat_ws(
                    "",
                    F.slice(sentences, offset + 1, least(end - offset, max_sentences)),
                ),
            )

        def split_at(boundaries: Column) -> Column:
            return flatten(
                zip_with(
                    array_prepend(boundaries, 0),
                    array_append(boundaries, size(sentences)),
                    build_chunks,
                )
            )

        return bind(array_compact(transform(sentences, get_boundary)), split_at)

    return bind(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), chunk_sentences)


def find_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and normalised-text ``text_sha256``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row per duplicate group
    is kept: one with the largest id, even if that row is itself duplicated. Null ids rank lowest.
    Extra columns are ignored.
    """
    return _flag_duplicates(docs, chunk_bytes).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the full rows kept by :func:`find_exact_duplicates`, with their original text."""
    return select_one_row_per_key(
        docs, _flag_duplicates(docs, chunk_bytes).filter("kept").select("row_key")
    )


def _flag_duplicates(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    signatures_df = _compute_chunk_signatures(docs, chunk_bytes)
    canonical_row = F.max(struct("row_key", "serial")).alias("keeper")
    groups_df = materialize(
        signatures_df.groupBy("recipe").agg(
            canonical_row, count("*").alias("group_size")
        )
    )
    return signatures_df.join(groups_df, "recipe").withColumns(
        {
            "keep_id": col("keeper.row_key.doc_id"),
            "kept": col("serial") == col("keeper.serial"),
        }
    )


def _compute_chunk_signatures(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``row_key``, ``text_sha256``, ``recipe`` and a materialized ``serial``, unique even for duplicate rows."""
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte")
    # Explode a single-element array so that the text is normalised once for both the digest and the chunks.
    texts_df = docs.select(
        row_key(), explode(array(ascii_lower(text_or_empty()))).alias("text")
    )
    exploded_chunks = posexplode(
        content_defined_chunks(col("text"), chunk_bytes)
    ).alias("position", "chunk")
    chunks_df = texts_df.withColumn("text_sha256", sha2("text", 256)).select(
        "row_key", "text_sha256", exploded_chunks
    )
    chunks_df = chunks_df.withColumn("hash", _chunk_hash(col("chunk")))
    chunk_ids_df = chunks_df.join(
        _find_hash_collisions(chunks_df), ["hash", "chunk"], "left"
    ).fillna({"variant": 0})
    chunk_ids_df = materialize(chunk_ids_df.drop("chunk"))

    sorted_chunks = sort_array(collect_set(struct("position", "hash", "variant")))
    signature = transform(sorted_chunks, lambda chunk: chunk.dropFields("position"))
    signatures_df = chunk_ids_df.groupBy("row_key").agg(signature.alias("recipe"))
    rows_df = (
        chunk_ids_df.filter("position = 0")
        .select("row_key", "text_sha256")
        .join(signatures_df, "row_key")
    )
    return materialize(rows_df.withColumn("serial", monotonically_increasing_id()))


def _chunk_hash(chunk: Column) -> Column:
    return xxhash64(chunk)


def _find_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Return distinct chunks that share a ``hash``, each with a ``variant`` index to disambiguate it.

    Partial aggregation deduplicates chunks before the shuffle, so very common chunks do not cause skew.
    """
    collisions_df = (
        chunks_df.groupBy("hash")
        .agg(collect_set("chunk").alias("different"))
        .filter(size("different") > 1)
    )
    return materialize(
        collisions_df.select(
            "hash", posexplode(sort_array("different")).alias("variant", "chunk")
        )
    )


def query_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Return each document with the size of its duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_documents(spark, root))
