"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

The whole corpus is treated as one bin-packing problem. Pieces of equal length are interchangeable, so the plan
needs only a length histogram (see :mod:`~skyledger.llm.packing_plan`). Spark then ranks the pieces within each
length and derives each piece's sequence and offset from its rank.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skyledger.llm.corpus import read_documents, text_or_empty
from skyledger.llm.packing_plan import Pattern, plan_sequences
from skyledger.llm.positions import with_positions
from skyledger.llm.tokenizer import ID_TYPE, Tokenizer
from skyledger.llm.workers import apply_batch_udf
from skyledger.sources.literals import literal_table
from skyledger.sources.scratch import materialize

CAPACITY = 1024
END_ID = 2

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
# Starting at ``first_rank``, pieces of a given length are assigned to consecutive sequences, ``each`` per sequence.
_SLOTS_SCHEMA = "length bigint, seats array<struct<first_rank: bigint, first_sequence: bigint, each: bigint, offset: bigint>>"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and the binary
    ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one piece
    containing only ``end_id``. Duplicate rows each produce their own pieces. Extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    id_size = ID_TYPE.itemsize

    def split_ids(encoded: bytes) -> list[tuple]:
        ids = encoded + end_id.to_bytes(id_size, "little")
        end_offsets = range(len(ids) // id_size, 0, -capacity)[::-1]
        spans = enumerate((max(end - capacity, 0), end) for end in end_offsets)
        return [
            (index, start, end - start, ids[start * id_size : end * id_size])
            for index, (start, end) in spans
        ]

    pieces = apply_batch_udf(
        lambda texts: map(split_ids, tokenizer.encode_all(texts)),
        _PIECES_SCHEMA,
        text_or_empty(),
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are overwritten; all others are preserved. Pieces of equal length are
    assigned to slots by a hash of ``doc_id`` and ``piece``. Raises ValueError for lengths outside 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The size of the plan depends on the capacity, not on the number of pieces.
    slots_df = literal_table(
        spark,
        StructType.fromDDL(_SLOTS_SCHEMA),
        _slots_by_length(plan_sequences(histogram, capacity)).items(),
    )

    nested_df = materialized_df.select(struct("*").alias("given"), "length")
    ranked_df = with_positions(
        nested_df, "length", ["given.doc_id", "given.piece"], "rank"
    ).join(broadcast(slots_df), "length")
    assigned_df = ranked_df.withColumn(
        "seat", expr("element_at(filter(seats, seat -> seat.first_rank <= rank), -1)")
    )
    return assigned_df.selectExpr(
        "given.*",
        "seat.first_sequence + (rank - seat.first_rank) div seat.each AS sequence_id",
        "seat.offset + (rank - seat.first_rank) % seat.each * length AS offset",
    )


def _slots_by_length(plan: list[Pattern]) -> dict[int, list[tuple[int, int, int, int]]]:
    slots = defaultdict(list)
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            slots[length].append(
                (assigned_counts[length], first_sequence, pieces_per_sequence, offset)
            )
            assigned_counts[length] += pieces_per_sequence * n_sequences
            offset += pieces_per_sequence * length
        first_sequence += n_sequences
    return slots


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces by ``sequence_id``, returning binary ``ids`` and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def packing_manifest(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Return each piece's sequence and offset, replacing ids with a CRC-32 to avoid storing or shuffling tokens."""
    pieces_df = tokenize_and_split(docs, tokenizer, capacity, end_id)
    return pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def query_packing_manifest(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest for the corpus, using sequences of 1024 byte-level BPE tokens."""
    return packing_manifest(
        read_documents(spark, root),
        Tokenizer.load(spark, "byte_bpe_50k.json", tokenizer_dir),
    )
