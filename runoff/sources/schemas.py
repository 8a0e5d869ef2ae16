"""Declared schemas of the seven input tables.

Timestamps carry no zone in the source systems, so they are
``timestamp_ntz``; dates are ``date``; keys are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "decimal(12,2)": DecimalType(12, 2),
    "array<string>": ArrayType(StringType()),
}


def _struct(spec: str) -> StructType:
    """A schema from ``"name type, name type"`` text, with the few types used here."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


POLICIES = _struct(
    "policy_id bigint, policy_number string, group_name string, effective_date date, "
    "months_in_contract int, plan_code string, state string, status string, "
    "updated_at timestamp_ntz"
)

ENROLLMENT_REPORTS = _struct(
    "report_id bigint, policy_id bigint, report_year int, report_month int, "
    "tier1 int, tier2 int, tier3 int, tier4 int, received_at timestamp_ntz"
)

SUBMISSIONS = _struct(
    "submission_id bigint, participant_id bigint, policy_id bigint, "
    "submitted_at timestamp_ntz, channel string"
)

CLAIMS = _struct(
    "claim_id bigint, incurred_date date, claim_type string, provider_ref string, "
    "diagnosis_codes array<string>, notes string"
)

PAYMENT_REQUESTS = _struct(
    "payment_id bigint, submission_id bigint, policy_id bigint, check_date date, "
    "amount decimal(12,2), status string, created_at timestamp_ntz"
)

QUERY_SCOPES = _struct(
    "query_id bigint, policy_id bigint, market_segment string, region string, "
    "broker string, added_at timestamp_ntz"
)

SAVED_QUERIES = _struct(
    "query_id bigint, user_id bigint, title string, description string, "
    "is_shared boolean, created_at timestamp_ntz"
)

SCHEMAS: dict[str, StructType] = {
    "policies": POLICIES,
    "enrollment_reports": ENROLLMENT_REPORTS,
    "submissions": SUBMISSIONS,
    "claims": CLAIMS,
    "payment_requests": PAYMENT_REQUESTS,
    "query_scopes": QUERY_SCOPES,
    "saved_queries": SAVED_QUERIES,
}


def schema_of(name: str) -> StructType:
    """The declared schema of input table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
