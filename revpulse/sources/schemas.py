"""Schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CONTRACT_FIELDS = {
    "contract_id": StringType(),
    "account_id": StringType(),
    "start_date": DateType(),
    "end_date": DateType(),
    "annual_commit_dollars": DoubleType(),
    "included_monthly_compute_credits": LongType(),
}
_LOG_FIELDS = {
    "log_id": StringType(),
    "account_id": StringType(),
    "date": DateType(),
    "compute_credits_consumed": DoubleType(),
}

CONTRACT_COLUMNS = tuple(_CONTRACT_FIELDS)
LOG_COLUMNS = tuple(_LOG_FIELDS)

SCHEMAS = {
    "csm_rep": _build_schema(
        csm_id=StringType(),
        name=StringType(),
        region=StringType(),
        segment=StringType(),
    ),
    "accounts": _build_schema(
        account_id=StringType(),
        company_name=StringType(),
        industry=StringType(),
        rep_id=StringType(),
    ),
    "contracts": _build_schema(**_CONTRACT_FIELDS),
    "daily_usage_logs": _build_schema(**_LOG_FIELDS, reported_at=TimestampNTZType()),
    "account_health": _build_schema(
        health_color=StringType(),
        account_id=StringType(),
        date=DateType(),
        compute_credits_consumed=DoubleType(),
    ),
    "contract_changes": _build_schema(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        change_type=StringType(),
        **_CONTRACT_FIELDS
    ),
    "csv_lines": _build_schema(
        line_id=LongType(),
        dataset=StringType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "pinned_accounts": _build_schema(company_name=StringType(), pin_rule=StringType()),
    "agent_actions": _build_schema(
        action_id=LongType(),
        account_id=StringType(),
        action_label=StringType(),
        queued_at=TimestampNTZType(),
    ),
    "overage_rates": _build_schema(
        rate_id=LongType(),
        contract_id=StringType(),
        valid_from=DateType(),
        cents_per_credit=LongType(),
    ),
}

# Schemas of the five tables exchanged as CSV. Usage exports omit the reported_at column.
CSV_SCHEMAS = {
    "csm_rep": SCHEMAS["csm_rep"],
    "accounts": SCHEMAS["accounts"],
    "contracts": SCHEMAS["contracts"],
    "daily_usage_logs": _build_schema(**_LOG_FIELDS),
    "account_health": SCHEMAS["account_health"],
}
