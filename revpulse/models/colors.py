"""Models of rep-assigned health colors: a usage-based classifier and a Markov chain forecast."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
    zip_with,
)

from revpulse.functions.amounts import array_sum, ratio
from revpulse.functions.basics import ColumnOrName, map_lookup, fill_null
from revpulse.functions.dates import in_any_window, quarter_end, year_bounds
from revpulse.functions.rules import color_for_usage
from revpulse.models.reports import publish_report
from revpulse.operators.contracts import largest_contract_changes
from revpulse.operators.frames import explode_values
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.timeline import as_of_join, days_around, with_usage_around
from revpulse.operators.usage import daily_usage, drop_null_keys
from revpulse.policy import ANCHOR, YEAR
from revpulse.sources.scratch import materialize
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import COLORS, MONTHLY_CREDITS

# Trailing window lengths, in days, for the classifier's usage features.
_WINDOWS = (7, 30, 90)

_CODES = range(len(COLORS))


def pulse_color_model(
    spark: SparkSession, source: Source, *, year: int = YEAR, output: str | None = None
) -> DataFrame:
    """Train a classifier on Q1-Q3 to predict rep-assigned colors from usage, and apply it to Q4.

    A rating that differs from its prediction is inconsistent with metered usage and should be reviewed. The
    model is a shallow decision tree that never uses ratings as features. Its accuracy is reported alongside
    that of the fixed-threshold baseline.
    """
    examples = materialize(
        rating_examples(resolve_tables(spark, source), *year_bounds(year))
    )
    is_train = col("date") <= quarter_end(year, "Q3")
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", col("banded"))
    else:
        tree = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=50, seed=0)
        predictions = tree.fit(train_df).transform(test_df)
    metrics = predictions.agg(
        count("*").alias("examples"),
        avg((col("prediction") == col("label")).cast("int")).alias("share_right"),
        avg((col("banded") == col("label")).cast("int")).alias("share_right_by_bands"),
    )
    publish_report(spark, output, "color-model", metrics.first().asDict())
    return predictions.select(
        "account_id",
        "date",
        _color("label").alias("health_color"),
        _color("prediction").alias("predicted_color"),
    )


def rating_examples(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Build the ``label``, ``banded`` baseline and usage ``features`` for each account-day with a valid rating."""
    ratings = _color_codes(
        tables.ratings.filter(col("date").between(first_day, last_day))
    )
    daily = daily_usage(
        tables.usage.filter(in_any_window(first_day, last_day, max(_WINDOWS)))
    )
    contract_changes = largest_contract_changes(
        tables.contracts, first_day, last_day, by=MONTHLY_CREDITS
    )
    ratings = as_of_join(
        filter_known_accounts(ratings, tables.accounts), contract_changes, "contract"
    )
    allowance = when(
        col("date") <= col("contract.end_date"), col(f"contract.{MONTHLY_CREDITS}")
    )
    ratings = ratings.select(
        "account_id", "date", col("code").alias("label"), allowance.alias("allowance")
    )
    examples = with_usage_around(
        ratings, daily, {f"credits_{days}": (1 - days, 0) for days in _WINDOWS}
    )
    utilization = {
        days: fill_null(ratio(col(f"credits_{days}") * (30 / days), "allowance"), 0.0)
        for days in _WINDOWS
    }
    baseline = _code(color_for_usage(utilization[30]))
    momentum = fill_null(ratio(utilization[30], utilization[90]), 0.0)
    predictors = [
        *utilization.values(),
        momentum,
        baseline,
        fill_null(col("allowance") > 0, False),
    ]
    features = array_to_vector(
        array(*(predictor.cast("double") for predictor in predictors))
    )
    return examples.select(
        "account_id",
        "date",
        "label",
        baseline.alias("banded"),
        features.alias("features"),
    )


def pulse_outlook(
    spark: SparkSession, source: Source, *, anchor: date = ANCHOR, weeks: int = 13
) -> DataFrame:
    """Forecast color transition probabilities per industry, up to ``weeks`` weeks ahead.

    Observed weekly transitions define a Markov chain; the n-week forecast is the n-th power of its transition matrix.
    """
    tables = resolve_tables(spark, source)
    ratings = _color_codes(tables.ratings.filter(col("date") <= anchor))
    transitions = ratings.withColumn(
        "next_code", F.min("code").over(days_around(7, 7))
    ).dropna()
    by_industry = transitions.join(tables.accounts, "account_id").groupBy("industry")
    matrices = by_industry.agg(array(*map(_transition_row, _CODES)).alias("matrix"))
    initial_states = matrices.select(
        "*", posexplode("matrix").alias("start", "first_week")
    )
    horizons = explode_values(initial_states, "weeks_ahead", range(1, weeks + 1))
    probabilities = aggregate(
        array_repeat(lit(0), col("weeks_ahead") - 1), "first_week", _advance_one_week
    )
    return horizons.select(
        "*", posexplode(probabilities).alias("end", "probability")
    ).select(
        "industry",
        _color("start").alias("from_color"),
        _color("end").alias("to_color"),
        "weeks_ahead",
        "probability",
    )


def _transition_row(start: int) -> Column:
    """Aggregate the transition probabilities from ``start``. A color with no observed transitions is absorbing."""
    from_start = col("code") == start
    probabilities = (
        ratio(count_if(from_start & (col("next_code") == end)), count_if(from_start))
        for end in _CODES
    )
    return array(
        *(
            fill_null(probability, float(end == start))
            for end, probability in enumerate(probabilities)
        )
    )


def _advance_one_week(odds: Column, _: Column) -> Column:
    """Multiply the color probability vector ``odds`` by the row's transition ``matrix``."""

    def next_probability(end: int) -> Column:
        return array_sum(
            zip_with(odds, "matrix", lambda probability, row: probability * row[end])
        )

    return array(*map(next_probability, _CODES))


def _color_codes(ratings: DataFrame) -> DataFrame:
    """Return the minimum valid color ``code`` per account id and date."""
    valid_ratings = drop_null_keys(ratings).filter(col("health_color").isin(*COLORS))
    return valid_ratings.groupBy("account_id", "date").agg(
        F.min(_code("health_color")).alias("code")
    )


def _code(color: ColumnOrName) -> Column:
    return map_lookup(color, {name: code for code, name in enumerate(sorted(COLORS))})


def _color(code: ColumnOrName) -> Column:
    return map_lookup(code, dict(enumerate(sorted(COLORS))))
