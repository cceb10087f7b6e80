"""Audit document filters: removals under every filter order, overlap between filters, and labelled documents lost.

Texts are scanned once, by the :mod:`~revpulse.llm.byte_transducer`, and are never shuffled. A document's outcome under
any filter order depends only on the set of filters it fails. The corpus is therefore aggregated to one count per part
and set of failed filters, and all orders are evaluated from that small aggregate.
"""

import json
import math
from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from revpulse.errors import ConfigurationError
from revpulse.functions.basics import fill_null
from revpulse.llm.batches import with_text_slicing, map_values
from revpulse.llm.byte_transducer import METRICS, Transducer
from revpulse.llm.expressions import with_struct_fields
from revpulse.sources.scratch import materialize

# Maps each filter's letter to its failure condition, a SQL predicate over the ``METRICS`` and ``is_later_copy``.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_later_copy",
}

# Seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7

_LABELS = {"good": "quality", "toxic": "toxic"}


def measure_texts(
    docs: DataFrame, text_col: str = "text", transducer: Transducer = Transducer()
) -> DataFrame:
    """Add the ``METRICS`` columns for each text. Words are compared exactly, and null or empty texts get all zeros.

    Texts are never split or truncated, and use up to 80 bytes of memory per input byte. All rows are preserved,
    including duplicates, and empty input gives empty output. Other columns are preserved, but existing columns with a
    metric's name are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in METRICS)
    return with_struct_fields(
        docs,
        map_values(
            _text_to_binary(text_col), with_text_slicing(transducer.measure), schema
        ),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, str] = FILTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    transducer: Transducer = Transducer(),
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with these document counts:

    - ``kept``: remaining after the step; ``removed``: dropped by the step;
    - ``redundant``: fail this filter but were removed earlier; ``unique_fails``: fail only this filter;
    - ``good_lost`` and ``toxic_lost``: removed by the step, with ``quality`` 1 or ``toxic`` 1 in any ``labels`` row;
    - ``shapley``: this filter's removals summed over all orders, i.e. its Shapley value times the number of orders.

    ``is_later_copy`` is true if a document with a smaller id has the same text SHA-256, regardless of that document's
    part or whether it was removed. Duplicate rows are all counted and get the same result. Rows with a null id are
    excluded from duplicate detection and have no label. Null texts and parts are treated as empty strings, long texts
    are handled as in :func:`measure_texts`, a null predicate counts as a pass, and empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ConfigurationError(f"name 1 to {MAX_FILTERS} filters by one letter each")
    input_df = docs.select(
        col(id_col).alias("id"),
        fill_null(col(part_col).cast("string"), "").alias("part"),
        unhex(sha2(_text_to_binary(text_col), 256)).alias("digest"),
        col(text_col).alias("text"),
    )
    metrics_df = materialize(
        measure_texts(input_df, transducer=transducer).drop("text")
    )
    failed_mask = reduce(
        add,
        (
            when(expr(predicate), 1 << bit).otherwise(0)
            for bit, predicate in enumerate(filters.values())
        ),
    )
    results_df = (
        _with_duplicate_flag(metrics_df)
        .groupBy("id", "part", failed_mask.alias("failed"))
        .agg(count("*").alias("docs"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("docs", *_LABELS)]
    return _evaluate_filter_orders(
        _with_labels(results_df, labels, id_col)
        .groupBy("part", "failed")
        .agg(*agg_exprs),
        list(filters),
    )


def _text_to_binary(text_col: str) -> Column:
    return fill_null(text_col, "").cast("binary")


def _with_duplicate_flag(metrics_df: DataFrame) -> DataFrame:
    """Add ``is_later_copy``. The join key includes the id to avoid skew from heavily duplicated texts."""
    originals = metrics_df.groupBy("digest").agg(
        F.min("id").alias("id"), lit(True).alias("original")
    )
    join_key = struct("digest", "id").alias("key")
    joined = metrics_df.withColumn("key", join_key).join(
        originals.select(join_key, "original"), "key", "left"
    )
    return joined.withColumn("is_later_copy", isnotnull("id") & isnull("original"))


def _with_labels(
    results_df: DataFrame, labels: DataFrame | None, id_col: str
) -> DataFrame:
    """Add ``good`` and ``toxic`` columns that count how many of each row's ``docs`` have that label."""
    if labels is None:
        return results_df.withColumns(dict.fromkeys(_LABELS, lit(0)))
    label_flags = [
        bool_or(col(label) == 1).alias(name) for name, label in _LABELS.items()
    ]
    joined = results_df.join(
        labels.groupBy(col(id_col).alias("id")).agg(*label_flags), "id", "left"
    )
    return joined.withColumns(
        {name: when(col(name), col("docs")).otherwise(0) for name in _LABELS}
    )


def _evaluate_filter_orders(counts_df: DataFrame, letters: list[str]) -> DataFrame:
    """Build the audit report from at most one row per part and ``failed`` bitmask, which has one bit per filter."""

    def sum_where(value_expr: str, predicate: str) -> Column:
        return expr(
            f"aggregate(filter(cells, cell -> {predicate}), 0L, (total, cell) -> total + {value_expr})"
        )

    fails_filter = "(cell.failed & own) != 0"
    reaches_step = "(cell.failed & earlier) = 0"
    # If a document fails k filters, each of them is the first to remove it in 1/k of all orders.
    shapley_expr = (
        f"cell.docs * ({math.factorial(len(letters))} div bit_count(cell.failed))"
    )
    parts_df = counts_df.groupBy("part").agg(
        collect_list(struct("failed", "docs", *_LABELS)).alias("cells")
    )
    return parts_df.select("*", inline(_permutation_steps(letters))).select(
        "part",
        "filter_order",
        "step",
        sum_where("cell.docs", f"{reaches_step} AND NOT {fails_filter}").alias("kept"),
        sum_where("cell.docs", f"{reaches_step} AND {fails_filter}").alias("removed"),
        sum_where("cell.docs", f"{fails_filter} AND NOT {reaches_step}").alias(
            "redundant"
        ),
        sum_where("cell.docs", "cell.failed = own").alias("unique_fails"),
        sum_where("cell.good", f"{reaches_step} AND {fails_filter}").alias("good_lost"),
        sum_where("cell.toxic", f"{reaches_step} AND {fails_filter}").alias(
            "toxic_lost"
        ),
        sum_where(shapley_expr, fails_filter).alias("shapley"),
    )


def _permutation_steps(letters: list[str]) -> Column:
    """Return every step of every filter order, with bitmasks for its ``own`` filter and the ``earlier`` filters."""
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[letter],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(letters)
        for i, letter in enumerate(order)
    ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order:string,step:int,own:int,earlier:int>>",
    )
