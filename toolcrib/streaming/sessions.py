"""Group each customer's request lines into search sessions, split on inactivity gaps longer than 30 minutes.

Spark's session window would process all of a customer's lines in one task, causing skew when one customer sends
a large share of them. Instead, lines are pre-aggregated into 30-minute slots. A session gap cannot fit within a
slot, so sessions can be derived from the slots alone, and each customer has at most 48 slots per day.

Slots are partitioned by day and sessions by end day, so a batch reads and rewrites only nearby date partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.operators.joins import skew_join
from toolcrib.session import run_concurrently
from toolcrib.sources.publication import Draft
from toolcrib.sources.scratch import scratch_table
from toolcrib.streaming.upserts import (
    KeyedTable,
    to_day_number,
    collect_partition_values,
)

SESSION_GAP = "30 minutes"
INPUT_COLUMNS = ("line_id", "customer_id", "request_id", "received_at", "feedback")
ACTIVITY_TABLE = "search_activity"
LONGEST_SESSION_DAYS_KEY = "longest_session_days"
SESSION_KEY = ("customer_id", "session_start")
SESSION_SCHEMA = (
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "line_count bigint, request_count bigint, accepted_count bigint"
)


def aggregate_slot_activity(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer, time slot and request."""
    return lines.groupBy(
        "customer_id",
        F.window("received_at", SESSION_GAP)["start"].alias("slot"),
        "request_id",
    ).agg(
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
        F.expr("count(*) AS line_count"),
        F.expr("count_if(feedback = 'accepted') AS accepted_count"),
    )


def sessionize(activity: DataFrame) -> DataFrame:
    """Group slot activity into sessions."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = F.col("first_at") <= F.lag("last_at").over(
        customer_window
    ) + F.expr(f"INTERVAL {SESSION_GAP}")
    session_starts = (
        activity.groupBy("customer_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .select(
            "customer_id",
            "slot",
            F.max("opens_at").over(customer_window).alias("session_start"),
        )
    )
    return (
        skew_join(activity, session_starts, ["customer_id", "slot"])
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr("max(last_at) AS session_end"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("count(DISTINCT request_id) AS request_count"),
            F.expr("sum(accepted_count) AS accepted_count"),
        )
    )


def _explode_by_day(
    intervals: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Explode each interval into one row per ``day`` that it covers."""
    return intervals.withColumn(
        "day", F.explode(F.sequence(to_day_number(start), to_day_number(end)))
    )


def _find_affected_sessions(sessions: KeyedTable, activity: DataFrame) -> DataFrame:
    """Return stored sessions that share a day with their customer's new activity, padded by the session gap."""
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    max_span_days = sessions.target.manifest.progress.get(LONGEST_SESSION_DAYS_KEY, 0)
    affected_days = _explode_by_day(
        activity, F.col("first_at") - gap, F.col("last_at") + gap
    ).select("customer_id", "day")
    end_days = {
        day + offset
        for day in collect_partition_values(affected_days, F.col("day"))
        for offset in range(max_span_days + 1)
    }
    session_days = _explode_by_day(
        sessions.read(end_days), "session_start", "session_end"
    )
    return (
        session_days.join(affected_days.distinct(), ["customer_id", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def merge_batch(sessions: KeyedTable, draft: Draft, lines: DataFrame) -> None:
    """Merge a batch of lines into the stored sessions, recomputing and replacing those it may affect."""
    new_activity = aggregate_slot_activity(lines)
    activity_table = KeyedTable(
        sessions.target, ACTIVITY_TABLE, (), new_activity.schema, to_day_number("slot")
    )
    if not (days := collect_partition_values(new_activity, activity_table.partition)):
        return

    def write_activity() -> None:
        draft.replace_partitions(
            ACTIVITY_TABLE,
            new_activity.union(activity_table.read(days)),
            activity_table.partition,
            days,
        )

    def recompute_sessions() -> None:
        with scratch_table(
            _find_affected_sessions(sessions, new_activity), "reopened"
        ) as affected_sessions:
            session_days = _explode_by_day(
                affected_sessions.select(*SESSION_KEY, "session_end"),
                "session_start",
                "session_end",
            )
            stored_activity = activity_table.read(
                collect_partition_values(session_days, F.col("day"))
            ).withColumn("day", activity_table.partition)
            prior_activity = skew_join(
                stored_activity, session_days, ["customer_id", "day"]
            )
            prior_activity = prior_activity.filter(
                "first_at BETWEEN session_start AND session_end"
            ).select(new_activity.columns)
            with scratch_table(
                sessionize(new_activity.union(prior_activity)), "renewed"
            ) as updated_sessions:
                span_days = collect_partition_values(
                    updated_sessions,
                    to_day_number("session_end") - to_day_number("session_start"),
                )
                draft.progress[LONGEST_SESSION_DAYS_KEY] = max(
                    draft.progress.get(LONGEST_SESSION_DAYS_KEY, 0), *span_days
                )
                sessions.upsert(draft, updated_sessions, deleted=affected_sessions)

    run_concurrently(lines.sparkSession, write_activity, recompute_sessions)
