"""Pairing touches with CRM leads.

The last-click marts pick the touch first and only then look at leads: a lead created
before the touch is not moved to an earlier click; its fields are blanked and the row
stays.  That is a left equi-join on the visitor followed by a masking projection -- not
an as-of join (see ``lead_last_paid_click_asof`` for that one).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import LEAD_FIELDS


def attribute_leads(
    touches: DataFrame,
    leads: DataFrame,
    lead_fields: Iterable[str] = LEAD_FIELDS,
) -> DataFrame:
    """Pair every touch with every lead of the same visitor, masking leads older than it.

    A touch without leads gives one row with NULL lead fields.  In a pair the lead fields
    are kept only when ``visit_date <= created_at``; otherwise all of them are NULL, so two
    masked leads of one touch give two identical rows (the result is a bag).

    The join is a plain equi-join on ``visitor_id``; adaptive execution picks broadcast or
    sort-merge from the measured size of the lead side and splits skewed visitors.
    """
    fields = list(lead_fields)
    lead_side = leads.select(
        "visitor_id", *[F.col(f).alias(f"_lead_{f}") for f in dict.fromkeys(fields + ["created_at"])]
    )
    joined = touches.join(lead_side, on="visitor_id", how="left")
    keep = F.col("visit_date") <= F.col("_lead_created_at")
    return joined.select(
        *touches.columns,
        *[F.when(keep, F.col(f"_lead_{f}")).alias(f) for f in fields],
    )
