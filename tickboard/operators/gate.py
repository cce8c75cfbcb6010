"""Change detection that determines which messages update the live view.

In offset order, a pair's first message is accepted, and a later one only if its ``change`` label
differs from the last accepted one. A new rate with the same label is ignored, so the displayed
rate can be stale. Ignored messages share the label of the last accepted one, so comparing each
message with its predecessor is enough, and no task has to scan all of a pair's messages.

All functions expect valid messages deduplicated by offset, and read them more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions.rates import parse_percent
from tickboard.operators.joins import lookup_join
from tickboard.operators.series import Series, max_before
from tickboard.schemas import as_struct
from tickboard.session import reliable_checkpoint

VIEW_SCHEMA = (
    "ccy_couple string, rate double, change string, msg_offset bigint,"
    " first_offset bigint, updates bigint, sent_at timestamp"
)
ALERT_PERCENT = 0.5
FLAT = "flat"


def _by_pair(messages: DataFrame) -> Series:
    return Series(messages, ["ccy_couple"], ["msg_offset"])


def find_transitions(
    messages: DataFrame,
    label_column: str,
    state: DataFrame | None = None,
    initial: str | None = None,
) -> DataFrame:
    """Return the messages where ``label_column`` changes, adding ``previous_<label_column>``.

    Args:
        state: Each pair's last transition from the log preceding all of its ``messages``.
        initial: The label that a pair has before its first message.
    """
    previous_column = f"previous_{label_column}"
    enriched, default_label = messages, F.lit(initial)
    if state is not None:
        last_labels = state.select("ccy_couple", F.col(label_column).alias("_label"))
        enriched = lookup_join(messages, last_labels, ["ccy_couple"])
        default_label = F.coalesce("_label", default_label)
    return (
        _by_pair(enriched)
        .with_previous(**{previous_column: label_column})
        .select(
            *messages.columns,
            F.coalesce(previous_column, default_label).alias(previous_column),
        )
        .filter(~F.col(label_column).eqNullSafe(F.col(previous_column)))
    )


def build_accepted_log(messages: DataFrame) -> DataFrame:
    """Return the accepted messages, numbered per pair. Replaying only these gives the same view."""
    accepted = reliable_checkpoint(find_transitions(messages, "change"))
    return (
        _by_pair(accepted)
        .numbered("update_no")
        .select(
            "msg_offset", "ccy_couple", "rate", "change", "update_no", "previous_change"
        )
    )


def apply_messages_to_view(
    messages: DataFrame, view: DataFrame | None = None
) -> DataFrame:
    """Apply ``messages`` to ``view``, or to an empty view, and return the result.

    Each pair's row holds its last accepted message, first accepted offset and update count.
    """
    entries = find_transitions(messages, "change", view).withColumns(
        {"first_offset": F.col("msg_offset"), "updates": F.lit(1)}
    )
    if view is not None:
        entries = entries.select(*view.columns).unionByName(view)
    return (
        entries.groupBy("ccy_couple")
        .agg(
            F.max(F.struct("msg_offset", "rate", "change", "sent_at")).alias("last"),
            F.min("first_offset").alias("first_offset"),
            F.sum("updates").alias("updates"),
        )
        .select("*", "last.*")
        .select(*as_struct(VIEW_SCHEMA).names)
    )


def with_view_position(view: DataFrame) -> DataFrame:
    """Add a 1-based ``view_position``, ordered from least to most recently updated."""
    entries = view.select("ccy_couple", "rate", "change", "msg_offset")
    return Series(entries, [], ["msg_offset"]).numbered("view_position")


def compute_view_drift(messages: DataFrame) -> DataFrame:
    """Count accepted, redundant and hidden messages per pair and measure displayed rate drift."""
    flagged = reliable_checkpoint(
        _by_pair(messages)
        .with_previous(previous="change")
        .withColumn("is_accepted", ~F.col("change").eqNullSafe(F.col("previous")))
        .select("ccy_couple", "msg_offset", "rate", "is_accepted")
    )
    rate = F.col("rate")
    is_accepted = F.col("is_accepted")
    last_accepted = max_before(F.when(is_accepted, F.struct("msg_offset", "rate")))
    shown_rate = F.when(is_accepted, rate).otherwise(F.col("last_accepted.rate"))
    return (
        _by_pair(flagged)
        .aggregate(last_accepted=last_accepted)
        .groupBy("ccy_couple")
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted & (rate == shown_rate)).alias("redundant"),
            F.count_if(rate != shown_rate).alias("hidden"),
            F.max(
                F.when(rate != shown_rate, F.abs(rate - shown_rate)).otherwise(0.0)
            ).alias("max_drift"),
            F.max_by(shown_rate, "msg_offset").alias("shown_rate"),
            F.max_by(rate, "msg_offset").alias("latest_rate"),
        )
    )


def find_band_alerts(
    messages: DataFrame,
    last_alerts: DataFrame | None = None,
    threshold_percent: float = ALERT_PERCENT,
) -> DataFrame:
    """Return the messages that move a pair between the ``down``, ``flat`` and ``up`` bands.

    Pairs start flat. Labels that are not percentages, such as ``N/A``, leave the band unchanged.
    ``last_alerts`` holds each pair's last alert from earlier in the log.
    """
    percent = parse_percent(F.col("change"))
    band = (
        F.when(percent >= threshold_percent, "up")
        .when(percent <= -threshold_percent, "down")
        .otherwise(FLAT)
    )
    banded = messages.filter(percent.isNotNull()).select(
        "msg_offset", "ccy_couple", "change", band.alias("band")
    )
    return find_transitions(banded, "band", last_alerts, initial=FLAT)
