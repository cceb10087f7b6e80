"""Input tables for the tests. All names, ids and malformed lines are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from revpulse.sources.schemas import SCHEMAS

ANCHOR = date(2026, 12, 31)

Rows = Sequence[tuple]

_log_id_counter = count(1)


def day(text: str) -> date:
    return date.fromisoformat(text)


def days_before_anchor(days: int) -> date:
    return ANCHOR - timedelta(days=days)


def account(
    account_id: str, name: str | None = None, rep_id: str | None = None
) -> tuple:
    return account_id, name or f"{account_id} Ltd", "Farming", rep_id


def contract(
    contract_id: str,
    account_id: str,
    start: date | str,
    end: date | str,
    commit=1000.0,
    credits=100,
) -> tuple:
    return contract_id, account_id, day(str(start)), day(str(end)), commit, credits


def log(
    account_id: str | None,
    usage_date: date | str,
    credits: float | None,
    delay_days: int = 1,
) -> tuple:
    usage_date = day(str(usage_date))
    reported_at = datetime.combine(usage_date + timedelta(days=delay_days), time(6))
    return f"LOG-{next(_log_id_counter)}", account_id, usage_date, credits, reported_at


def make_full_year_customers(*ids: str) -> dict[str, list[tuple]]:
    """Build accounts with one full-year contract each. Their activation threshold is 150 credits."""
    return {
        "accounts": list(map(account, ids)),
        "contracts": [contract(key, key, "2026-01-01", ANCHOR) for key in ids],
    }


def write_file(path: Path, name: str, rows: Rows) -> None:
    """Write rows of the named input table as one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Rows | None) -> str:
    """Write all input tables. Omitted tables are written empty, and tables set to None are skipped."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        if rows is not None:
            write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def five_accounts() -> dict[str, Rows]:
    """Build five accounts (healthy, spiking, unused, expanding and new), plus orphaned usage for an unknown id."""

    def make_daily_logs(
        account_id: str, start: str, days: int, credits: float
    ) -> list[tuple]:
        return [
            log(account_id, day(start) + timedelta(days=offset), credits)
            for offset in range(days)
        ]

    return {
        "csm_rep": [
            ("CSM-1", "Ada", "EMEA", "Enterprise"),
            ("CSM-2", "Bo", "AMER", "Mid-Market"),
        ],
        "accounts": [
            account("A1", "Steady", "CSM-1"),
            account("A2", "Burst", "CSM-1"),
            account("A3", "Silent", "CSM-2"),
            account("A4", "Upgrade", "CSM_2"),
            account("A5", "Newcomer"),
        ],
        "contracts": [
            contract("C1", "A1", "2026-01-01", "2026-12-31", 120_000.0, 1000),
            contract("C2", "A2", "2026-01-01", "2026-12-31", 120_000.0, 1000),
            contract("C3", "A3", "2026-06-01", "2027-05-31", 300_000.0, 2500),
            contract("C4", "A4", "2026-01-01", "2026-08-31", 120_000.0, 1000),
            contract("C5", "A4", "2026-09-01", "2027-08-31", 240_000.0, 2000),
            contract("C6", "A5", "2026-12-15", "2027-12-14", 500_000.0, 4000),
        ],
        "daily_usage_logs": [
            *make_daily_logs("A1", "2026-10-02", 90, 31.0),
            *make_daily_logs("A2", "2026-10-02", 20, 55.0),
            *make_daily_logs("A4", "2026-10-02", 90, 61.0),
            *make_daily_logs("A5", "2026-12-15", 16, 10.0),
            log("STRAY", "2026-12-01", 800.0),
        ],
        "pinned_accounts": [
            ("Burst", "spike"),
            ("Silent", "discrepancy"),
            ("Upgrade", "expansion"),
            ("Newcomer", "grace"),
        ],
    }


def generate_edge_case_rows(seed: int) -> dict[str, Rows]:
    """Generate low-cardinality tables with many nulls, ties, duplicates and boundary dates, and one hot account."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    NAMES = (
        None,
        "",
        "Twin",
        "Twin ",
        'Comma, "Quote" \\ Co',
        "Two\nLines",
        "CR\r\nLF\r",
        " 霧😀 ",
        "#1",
        "{name} %s",
    )
    COLORS = (
        "Green",
        "Green",
        "Green",
        "Yellow",
        "Red",
        "Red",
        "green",
        "Green ",
        "Amber",
        "",
        "Unknown",
        None,
    )
    REP_IDS = (
        "CSM-1",
        "CSM_1",
        "CSM_2",
        "CSM-3",
        "CSM_4-A",
        "CSM-4_A",
        "CSM-5",
        "CSM-6",
    )
    COMMITS = (
        None,
        -400.0,
        0.0,
        0.0,
        2500.0,
        50_000.0,
        50_000.01,
        999_999.99,
        1_015_000.0,
        1_125_000.0,
    )
    CSV_FIELDS = {
        "t": (
            "K1",
            "K2",
            "LOG-7",
            "",
            '""',
            '"a,b"',
            '"say ""hi"""',
            " pad ",
            "back\\",
            "霧😀",
            '""""',
        ),
        "d": ("2026-02-28", '"2027-01-01"', "2024-02-29", "", "0001-01-01"),
        "f": ("1", "-2.25", '"3.5"', "", "007"),
        "l": ("5", "-0", "", "9223372036854775807"),
    }
    DAMAGED_FIELDS = (
        *(
            '"open',
            'mid"dle',
            '"closed"early',
            '"',
            "a,b",
            "2026-02-30",
            "2026-1-5",
            "0000-01-01",
            "2026-01-01 ",
        ),
        *("1e3", "+1", "1.", ".5", " 1", "NaN", "١٢", "9223372036854775808", "9" * 400),
    )
    CSV_KINDS = {
        "csm_rep": "tttt",
        "accounts": "tttt",
        "contracts": "ttddfl",
        "daily_usage_logs": "ttdf",
    }

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.known = ["HOT", "", " a1", "É1", *(f"A{number}" for number in range(60))]

    def tables(self) -> dict[str, Rows]:
        pick = self.random.choice
        regions = ("AMER", "EMEA", "All", "emea", None)
        segments = ("Enterprise", "Mid-Market", "Commercial", None)
        rep_ids = (*self.REP_IDS, "CSM-2", "CSM-4-A", "csm-3", None)
        rules = ("spike", "discrepancy", "grace", "expansion", "other", None)
        return {
            "csm_rep": [
                (rep_id, pick(self.NAMES), pick(regions), pick(segments))
                for rep_id in self.REP_IDS
            ],
            "accounts": [
                (key, pick(self.NAMES), pick(("Games", "games", None)), pick(rep_ids))
                for key in self.known
            ],
            "contracts": [
                (f"C{number}", *self.deal())
                for number in self.random.sample(range(400), 330)
            ],
            "daily_usage_logs": self.with_copies(self.logs()),
            "account_health": self.with_copies([self.rating() for _ in range(2500)]),
            "contract_changes": self.with_copies(
                [self.change(number) for number in range(150)]
            ),
            "csv_lines": self.csv_lines(),
            "pinned_accounts": list(zip(self.NAMES[1:], rules, strict=False)),
            "agent_actions": [self.action(number) for number in range(80)],
            "overage_rates": [self.rate(number) for number in range(900)],
        }

    def account_id(self) -> str | None:
        id_pool = self.random.choices(
            [["HOT"], self.known, [None, "a1", " A2 ", "é1", "TRIAL"]], [30, 64, 6]
        )[0]
        return self.random.choice(id_pool)

    def boundary_day(self) -> date:
        base_date = self.random.choice(
            [ANCHOR, ANCHOR, day("2026-09-30"), day("2026-06-30"), day("2025-12-31")]
        )
        offset = self.random.choice([0, 0, 30, 45, 73, 90, 180, 365])
        return base_date - timedelta(days=offset + self.random.randint(-1, 1))

    def any_day(self) -> date | None:
        candidates = [
            self.boundary_day(),
            days_before_anchor(self.random.randint(-14, 470)),
            None,
        ]
        return self.random.choices(candidates, [40, 57, 3])[0]

    def deal(self) -> tuple:
        start = self.any_day()
        if start is None or self.random.random() < 0.3:
            end = self.random.choice(
                [self.any_day(), self.boundary_day(), day("2099-12-31")]
            )
        else:
            end = start + timedelta(
                days=self.random.choice(
                    [-1, -1, 0, 1, 14, 29, 30, 89, 180, 364, 364, 729]
                )
            )
        credits = self.random.choice([None, 0, -5, 5, 10, 10, 20, 20, 100])
        return self.account_id(), start, end, self.random.choice(self.COMMITS), credits

    def logs(self) -> list[tuple]:
        ids_without_usage = set(self.known[-10:])
        amounts = (None, 0.0, -15.0, 15.0, 15.0, 0.25, 3.0, 7.5, 12.0)
        sampled = [
            (self.account_id(), self.any_day(), self.random.choice(amounts))
            for _ in range(1500)
        ]
        monthly = [
            (key, date(2026, month, 9), 120.0)
            for key in self.known[4:10]
            for month in range(1, 13)
        ]
        front_loaded = [(key, date(2026, 1, 31), 216.0) for key in self.known[10:16]]
        spikes = [(key, days_before_anchor(90), 150.0) for key in self.known[16:40]]
        rows = []
        for number, (account_id, usage_date, credits) in enumerate(
            sampled + monthly + front_loaded + spikes
        ):
            delay = timedelta(
                days=self.random.choice([0, 1, 2, 2, 45]),
                microseconds=self.random.choice([-1, 0]),
            )
            if account_id not in ids_without_usage:
                reported_at = datetime.combine(usage_date or ANCHOR, time()) + delay
                rows.append(
                    (f"LOG-{number}", account_id, usage_date, credits, reported_at)
                )
        return rows

    def rating(self) -> tuple:
        rated_on = self.random.choice(
            [days_before_anchor(7 * self.random.randint(-1, 20)), self.any_day()]
        )
        return (
            self.random.choice(self.COLORS),
            self.account_id(),
            rated_on,
            self.random.choice([None, 0.0, 4.0, 9.0]),
        )

    def change(self, change_id: int) -> tuple:
        op = self.random.choice(["upsert", "upsert", "delete", "DELETE"])
        values = (None,) * 5 if op == "delete" else self.deal()
        return (
            change_id,
            datetime(2027, 1, self.random.randint(1, 3)),
            op,
            f"C{self.random.randint(350, 420)}",
            *values,
        )

    def action(self, action_id: int) -> tuple:
        label = self.random.choice(
            [None, "Email", "email", "Discount by Email", "A Discount", "Call"]
        )
        queued_at = datetime.combine(
            self.boundary_day(), self.random.choice([time.min, time.max])
        )
        return action_id, self.account_id(), label, queued_at

    def rate(self, rate_id: int) -> tuple:
        contract_id = self.random.choice(
            [None, *(f"C{self.random.randrange(400)}" for _ in range(20))]
        )
        return (
            rate_id,
            contract_id,
            self.any_day(),
            self.random.choice([None, -3, 0, 2, 7, 50]),
        )

    def csv_lines(self) -> list[tuple]:
        def generate_field(type_code: str) -> str:
            return self.random.choice(
                self.DAMAGED_FIELDS
                if self.random.random() < 0.1
                else self.CSV_FIELDS[type_code]
            )

        lines = [
            ("accounts", "header_only.csv", 1, "header"),
            ("invoices", "other.csv", 2, "a,b,c,d"),
        ]
        for dataset, type_codes in {**self.CSV_KINDS, "account_health": "ttdf"}.items():
            for file_name in ("B.csv", "a.csv"):
                for line_no in range(1, 90):
                    num_fields = self.random.choices(
                        [len(type_codes), len(type_codes) - 1, 0], [90, 6, 4]
                    )[0]
                    lines.append(
                        (
                            dataset,
                            file_name,
                            line_no,
                            ",".join(map(generate_field, type_codes[:num_fields])),
                        )
                    )
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        return self.random.sample(rows, len(rows))
