"""Link renewals to their previous contracts and trace each chain back to its root contract.

A renewal's previous contract depends only on its account and start date. All work is therefore done per
distinct start date, which bounds an account's row count by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from revpulse.operators.ranking import first_per_key
from revpulse.vocabulary import COMMIT


def renewal_links(contracts: DataFrame, slack_days: int) -> DataFrame:
    """Return the ``previous`` contract as a struct for each account id and ``renewed_on`` (a start date).

    This is the earlier-starting contract that ends closest to the day before the renewal, within ``slack_days``.
    """
    fields = ["contract_id", "start_date", COMMIT]
    # Contracts that share an end date and last longer than the slack all start before any possible renewal,
    # so only the smallest id among them can be selected. This bounds the candidates per start date.
    term_days = least(datediff("end_date", "start_date"), lit(slack_days))
    contract_ends = first_per_key(
        contracts.withColumn("term_days", term_days),
        ["end_date", "account_id", "term_days"],
        [col("contract_id")],
        fields,
    )

    def to_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (2 * slack_days + 1))

    due_date = date_add("end_date", 1)
    buckets = sequence(
        to_bucket(date_sub(due_date, slack_days)),
        to_bucket(date_add(due_date, slack_days)),
    )
    starts = contracts.select(
        "account_id", col("start_date").alias("renewed_on")
    ).distinct()
    distance = F.abs(datediff("renewed_on", due_date))
    candidates = (
        starts.withColumn("bucket", to_bucket(col("renewed_on")))
        .join(
            contract_ends.withColumn("bucket", explode(buckets)),
            ["account_id", "bucket"],
        )
        .filter((distance <= slack_days) & (col("start_date") < col("renewed_on")))
    )
    nearest = first_per_key(
        candidates, ["renewed_on", "account_id"], [distance, col("contract_id")], fields
    )
    return nearest.select("account_id", "renewed_on", struct(*fields).alias("previous"))


def with_roots(links: DataFrame) -> DataFrame:
    """Add each chain's ``root`` contract and the number of ``renewals`` since it to :func:`renewal_links`.

    An account's links are collected into one array, each pointing to its predecessor. Pointer jumping then
    resolves the roots, so chains of any length take one shuffle and a logarithmic number of iterations.
    """
    chains = links.groupBy("account_id").agg(
        collect_list(struct("renewed_on", "previous")).alias("links")
    )
    pointers = transform("links", _first_pointer).cast("array<struct<to:int,hops:int>>")
    iterations = sequence(lit(0), log2(size("links")).cast("int"))
    resolved_links = zip_with(
        "links", aggregate(iterations, pointers, _jump_pointers), _with_root
    )
    return chains.withColumn("dates", col("links.renewed_on")).select(
        "account_id", inline(resolved_links)
    )


def _first_pointer(link: Column, index: Column) -> Column:
    """Return a one-hop pointer to the previous contract's renewal link, or a zero-hop self-pointer if it has none."""
    parent_index = (
        array_position("dates", link["previous"]["start_date"]).cast("int") - 1
    )
    target = when(parent_index >= 0, parent_index).otherwise(index)
    return struct(target.alias("to"), (parent_index >= 0).cast("int").alias("hops"))


def _jump_pointers(pointers: Column, _: Column) -> Column:
    """Advance every pointer to its target's target, accumulating the hop count."""

    def advance(pointer: Column) -> Column:
        target = pointers[pointer["to"]]
        return struct(
            target["to"].alias("to"), (pointer["hops"] + target["hops"]).alias("hops")
        )

    return transform(pointers, advance)


def _with_root(link: Column, pointer: Column) -> Column:
    root_link = col("links")[pointer["to"]]
    return link.withField("root", root_link["previous"]).withField(
        "renewals", pointer["hops"] + 1
    )
