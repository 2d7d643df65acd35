"""Small test corpora and helpers. All texts are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import skyledger.llm
from skyledger.sources.literals import literal_table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ül ñe".split()
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "row doc row_key score kept hash count label group slice rank order host digest removed lines leaf leaves "
    "fingerprint chunk position recipe serial result location counts scan pieces prediction ids length a.b"
).split()


def generate_text(
    num_words: int, seed: object, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate deterministic text from random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(str(seed))
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "oNE"),
    (
        6,
        "ÉCOLE Straße İstanbul. ΟΔΟΣ e\u0301 \u00a0 \x1c\x00 漢字。😀 it's <|endoftext|> 12,345 a_b",
    ),
    (7, generate_text(60, "repeated")),
    (7, generate_text(60, "repeated")),
    (8, generate_text(40, "first with this id")),
    (8, generate_text(40, "second with this id")),
    (None, generate_text(30, "no id")),
    (None, None),
    (-9, "123 ### ..."),
    (10, generate_text(25_000, "long")),
    (11, "x" * 70_000),
    (2**62, "a b c d e " * 6),
]


def make_corpus(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return literal_table(spark, StructType.fromDDL(schema), rows)


def corpus_from_texts(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus(spark, enumerate(texts))


def edge_case_corpus(spark) -> DataFrame:
    """Return :data:`EDGE_CASE_ROWS` with null ``lang``, ``source`` and ``n_chars``, plus columns with conflicting names."""
    null_column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return make_corpus(spark, EDGE_CASE_ROWS).select(
        "*",
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in null_column_types.items()
        ),
        *(lit(name).alias(name) for name in _CONFLICTING_COLUMNS),
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def library_encoding(name: str, text: str | None) -> tokenizers.Encoding:
    """Return the reference encoding of the full text from the ``tokenizers`` library."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False)


def assert_matches_sql(result: DataFrame, sql_name: str, docs: DataFrame) -> None:
    """Assert that ``result`` matches the DuckDB reference query over ``docs``, comparing only the query's columns."""
    sql = (Path(skyledger.llm.__file__).parent / "sql" / f"{sql_name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(sql)
        assert bag(result, *expected.columns) == Counter(expected.fetchall())
