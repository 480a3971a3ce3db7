"""Declared schemas of the input tables.

Inputs are always read under these schemas, never inferred, so a change upstream fails
loudly instead of silently changing types.  Timestamps carry no time zone: a visit at
23:59 belongs to that calendar day wherever the job runs.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SESSIONS_SCHEMA = _schema(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("landing_page", StringType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("content", StringType()),
)

LEADS_SCHEMA = _schema(
    ("lead_id", StringType()),
    ("visitor_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
    ("learning_format", StringType()),
)

LEAD_CHANGES_SCHEMA = _schema(
    ("change_id", LongType()),
    ("lead_id", StringType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("visitor_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
    ("learning_format", StringType()),
)

AD_SCHEMA = _schema(
    ("ad_id", LongType()),
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("utm_content", StringType()),
    ("campaign_date", TimestampNTZType()),
    ("daily_spent", LongType()),
)

SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "lead_changes": LEAD_CHANGES_SCHEMA,
    "ya_ads": AD_SCHEMA,
    "vk_ads": AD_SCHEMA,
}
