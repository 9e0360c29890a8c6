"""Customer change requests: pick the winning edit per field and merge it
into the current customer table.

An edit names an SSN, a field, a new value and a sequence number. Per SSN
and field, the valid edit with the highest ``SEQ`` wins (then the greatest
value, null lowest). All winners of one SSN are gathered in a single
aggregation into one row of ten optional columns and merged with a left
join, so the whole batch costs one shuffle of the edits and one join,
however many edits hit one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.schemas import EDITABLE_CUSTOMER_FIELDS

EDIT_COLUMNS = ["SSN", "FIELD", "NEW_VALUE", "SEQ", "CHANGED_AT"]


def _normalised(edits: DataFrame) -> DataFrame:
    return edits.withColumn("_field", F.upper(F.trim(F.col("FIELD"))))


def _field_ok() -> F.Column:
    return F.col("_field").isin(*EDITABLE_CUSTOMER_FIELDS)


def _valid_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    known = current.select(F.col("SSN").cast("bigint").alias("SSN")).distinct()
    return _normalised(edits).where(_field_ok()).join(known, "SSN", "left_semi")


def _winner_order() -> F.Column:
    # The struct orders candidates: SEQ, then value (null lowest), then the
    # remaining columns so that the winner is one definite edit row.
    return F.struct("SEQ", "NEW_VALUE", "CHANGED_AT", "FIELD")


def winning_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """The winning edit row per (SSN, normalised field), all five columns."""
    return (
        _valid_edits(current, edits)
        .groupBy("SSN", "_field")
        .agg(F.max(_winner_order()).alias("_w"))
        .select("SSN", "_w.FIELD", "_w.NEW_VALUE", "_w.SEQ", "_w.CHANGED_AT", "_field")
    )


def update_customers(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a batch of edits to the current customer table.

    Returns the whole new table, one row per SSN. A winning value replaces
    the field exactly as given (null clears it); ``LAST_UPDATED`` of an
    edited customer becomes the latest ``CHANGED_AT`` among its winners.
    Invalid edits (unknown field or SSN) change nothing.
    """
    winners = winning_edits(current, edits)
    per_field = [
        F.max(F.when(F.col("_field") == F.lit(f), F.struct(F.col("NEW_VALUE").alias("v")))).alias(f"_e_{f}")
        for f in EDITABLE_CUSTOMER_FIELDS
    ]
    per_ssn = winners.groupBy(F.col("SSN").cast("int").alias("_ssn")).agg(
        *per_field, F.max("CHANGED_AT").alias("_changed"),
    )
    merged = current.join(per_ssn, current["SSN"] == per_ssn["_ssn"], "left")
    out = []
    for c in current.columns:
        if c in EDITABLE_CUSTOMER_FIELDS:
            e = F.col(f"_e_{c}")
            out.append(F.when(e.isNotNull(), e["v"]).otherwise(F.col(c)).alias(c))
        elif c == "LAST_UPDATED":
            out.append(F.when(F.col("_ssn").isNotNull(), F.col("_changed")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def edit_rejections(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Distinct edit rows that the update does not apply, with the reason:
    ``bad_field``, ``unknown_ssn`` or ``superseded`` (first that applies)."""
    distinct_edits = _normalised(edits).select(*EDIT_COLUMNS, "_field").distinct()
    known = current.select(F.col("SSN").cast("bigint").alias("_known")).distinct()
    winners = winning_edits(current, edits).select(
        *[F.col(c).alias(f"_w_{c}") for c in EDIT_COLUMNS], F.lit(True).alias("_won"))
    tagged = (
        distinct_edits.join(known, distinct_edits["SSN"] == known["_known"], "left")
        .join(winners, [distinct_edits[c].eqNullSafe(winners[f"_w_{c}"]) for c in EDIT_COLUMNS], "left")
    )
    reason = (
        F.when(~_field_ok(), F.lit("bad_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_ssn"))
        .when(F.col("_won").isNull(), F.lit("superseded"))
    )
    return tagged.select(*EDIT_COLUMNS, reason.alias("REASON")).where(F.col("REASON").isNotNull())
