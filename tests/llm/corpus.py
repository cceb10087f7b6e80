"""Small test corpora built from a synthetic vocabulary."""

import random
import sys
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from revpulse.llm.tables import CorpusTables

ALL_UNICODE_CHARACTERS = "".join(
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if not 0xD800 <= code_point < 0xE000
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el or".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]


def prose(seed: int, words: int) -> str:
    """Generate sentences whose word frequencies follow a Zipf distribution, as in natural language."""
    rng = random.Random(seed)
    sampled = rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=words)
    return (
        " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in sampled)
        .rstrip(",.")
        .capitalize()
        + "."
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build documents with sequential or given ids, repartitioned so that tasks, not the optimizer, evaluate them."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(2)


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write the given rows as corpus tables and leave the others empty."""
    for name, schema in CorpusTables.schemas.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
