"""Tests for invoice lines, unbilled usage and upsell candidates, with hand-computed expected results."""

from revpulse.plans.billing import (
    overage_invoice_lines,
    unbilled_usage_value,
    upsell_candidates,
)
from revpulse.sources.stored import read_stored
from tests.comparison import rows
from tests.datasets import account, contract, day, log, make_full_year_customers


def test_overage_is_billed_once_at_rate_effective_on_last_covered_day(
    spark, make_tables, output, caplog
):
    usage = {"01-31": 100.0, "02-01": 100.01, "04-10": 100.05, "04-21": 999.0}
    source = make_tables(
        accounts=[account("A")],
        contracts=[
            contract("base", "A", "2026-01-01", "2026-04-20", 1000.0, 100),
            contract("larger", "A", "2026-04-01", "2026-04-19", 5000.0, 30),
        ],
        daily_usage_logs=[
            log("A", f"2026-{month_day}", credits)
            for month_day, credits in usage.items()
        ]
        * 2,
        overage_rates=[
            (1, "base", day("2026-04-20"), 99),
            (2, "base", day("2026-04-20"), 25),
            (3, "base", day("2026-04-20"), -1),
            (4, "base", day("2026-04-21"), 99),
            (5, "larger", day("2026-01-01"), 99),
        ],
    )
    for _ in range(2):
        overage_invoice_lines(spark, source, output=output)
    # April's prorated allowance is 100 * 20/30 + 30 * 19/30 credits. The overage costs 14.38 * 25 = 359.5 cents.
    assert rows(read_stored(spark, output)) == [
        ("A", day("2026-02-01"), 100.01, 100, 0.01, "base", None, None),
        ("A", day("2026-04-01"), 100.05, 85.67, 14.38, "base", 25, 360),
    ]
    assert (
        "1 invoice lines for 0.01 credits have no price, the largest: A in 2026-02 under base"
        in caplog.text
    )


def test_unbilled_usage_is_priced_at_adjacent_contract_rate(spark, make_tables):
    usage = {"01-31": 1.0, "02-01": 500.0, "03-01": 2.0, "03-31": 4.0, "05-01": 8.0}
    logs = [
        log("A", f"2026-{month_day}", credits) for month_day, credits in usage.items()
    ]
    source = make_tables(
        accounts=[account("A"), account("B")],
        contracts=[
            contract("first", "A", "2026-02-01", "2026-02-28"),
            contract("last", "A", "2026-04-01", "2026-04-30"),
        ],
        daily_usage_logs=[
            *logs,
            *logs,
            log("B", "2026-06-01", 3.0),
            log("stray", "2026-06-01", 3.0),
        ],
        overage_rates=[
            (1, "first", day("2026-02-01"), 50),
            (2, "first", day("2026-03-02"), 100),
        ],
    )
    assert rows(unbilled_usage_value(spark, source)) == [
        ("A", day("2026-01-31"), day("2026-01-31"), "trial", "first", 1, 1, 0, 0.5),
        ("A", day("2026-03-01"), day("2026-03-31"), "gap", "first", 2, 6, 0, 5),
        ("A", day("2026-05-01"), day("2026-05-01"), "lapsed", "last", 1, 8, 8, 0),
        ("B", day("2026-06-01"), day("2026-06-01"), "trial", None, 1, 3, 3, 0),
    ]


def test_upsell_requires_three_recent_months_of_overage(spark, make_tables):
    months = {"often": ("07", "09", "12"), "partly too long ago": ("06", "11", "12")}
    source = make_tables(
        **make_full_year_customers(*months),
        daily_usage_logs=[
            log(key, f"2026-{month}-01", 141.0)
            for key in months
            for month in months[key]
        ],
        overage_rates=[(1, "often", day("2026-08-01"), 50)],
    )
    # 123 overage credits over six months average 20.5 per month. July's 41 predate the rate's effective date.
    assert rows(upsell_candidates(spark, source)) == [("often", 3, 41, 1000, 21, 210)]
