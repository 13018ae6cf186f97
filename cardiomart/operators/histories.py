"""What happened to each person over time, from the examination change feed.

An event takes place at its exam time, or when it arrived if that is missing;
a person's events are ordered by this time and then by event id, however they
came in. A copy of an event counts once.

Looking at neighbouring events needs them in order. A person may have a large
share of all events, so only the events of one person and day are sorted
together; what a day needs to know of the days before and after it comes from
one summary row per person and day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardiomart.functions import labels as L
from cardiomart.functions import rules
from cardiomart.functions import schemas as S
from cardiomart.streaming.feed import is_upsert


def _in_day() -> WindowSpec:
    return Window.partitionBy("id", "_day").orderBy("at", "event_id")


def events_in_time(feed: DataFrame) -> DataFrame:
    """Each event once, with the time ``at`` which it took place."""
    return feed.dropDuplicates(["event_id"]).withColumn("at", F.coalesce("exam_time", "received_at"))


def _by_day(events: DataFrame) -> DataFrame:
    return events.withColumn("_day", rules.utc_day("at"))


def _from_other_days(events: DataFrame, summary: list[Column], carried: Callable[[WindowSpec], list[Column]]) -> DataFrame:
    """Add columns that ``carried`` takes from the summaries of a person's other days."""
    days = events.groupBy("id", "_day").agg(*summary)
    return events.join(days.select("id", "_day", *carried(Window.partitionBy("id").orderBy("_day"))), ["id", "_day"])


def with_previous(events: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``previous``: these fields of the person's event before, NULL for the first one."""
    row = F.struct(*fields)
    events = _by_day(events).withColumn("_before", F.lag(row).over(_in_day()))
    events = _from_other_days(events, [F.max_by(row, F.struct("at", "event_id")).alias("_last")],
                              lambda days: [F.lag("_last").over(days).alias("_earlier")])
    return events.withColumn("previous", F.coalesce("_before", "_earlier")).drop("_day", "_before", "_earlier")


def person_history(feed: DataFrame) -> DataFrame:
    """Every version of each person's record and the time during which it held.

    A version starts with an event that brings other measurements than the open
    version has, or that follows a delete; it ends with the next version or
    delete. ``valid_to`` is NULL while it is open. Versions are numbered from 1
    in each person, also across deletes.
    """
    events = with_previous(events_in_time(feed), ["op", *S.MEASURE_COLUMNS])
    was_open = F.coalesce(F.col("previous.op") != "D", F.lit(False))
    same = F.struct(*S.MEASURE_COLUMNS).eqNullSafe(F.struct(*[F.col(f"previous.{c}") for c in S.MEASURE_COLUMNS]))
    starts = (F.col("op") != "D") & ~(was_open & same)
    turns = _by_day(events.withColumn("_starts", starts.cast("int")).where(starts | ((F.col("op") == "D") & was_open)).drop("previous"))
    turns = turns.withColumns({"_next": F.lead("at").over(_in_day()), "_count": F.sum("_starts").over(_in_day().rowsBetween(Window.unboundedPreceding, 0))})
    turns = _from_other_days(turns, [F.min("at").alias("_first"), F.sum("_starts").alias("_started")], lambda days: [
        F.lead("_first").over(days).alias("_later"), F.sum("_started").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")])
    return turns.where("_starts = 1").select(
        "id", (F.col("_count") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"), F.col("at").alias("valid_from"),
        F.coalesce("_next", "_later").alias("valid_to"), "event_id", *S.MEASURE_COLUMNS)


def hypertension_transitions(feed: DataFrame) -> DataFrame:
    """How often persons go from one blood-pressure stage to another, or stay, between successive valid examinations."""
    exams = events_in_time(feed).where(is_upsert() & rules.is_valid_record())
    staged = with_previous(exams.select("id", "event_id", "at", rules.hypertension_stage().alias("to_stage")), ["to_stage"])
    moves = (staged.where("previous IS NOT NULL").groupBy(F.col("previous.to_stage").alias("from_stage"), "to_stage", "id")
             .agg(F.count("*").alias("moves")))
    pairs = moves.groupBy("from_stage", "to_stage").agg(F.sum("moves").alias("transitions"), F.count("*").alias("persons"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_stage"))  # four stages at most
    return pairs.withColumn("share", share)


def prevalence_over_time(feed: DataFrame) -> DataFrame:
    """Persons on record and share with disease at the end of every day, from the first event to the last.

    Every event changes the counts by what it makes of its person less what the
    person was before. The changes of a day add up to the difference between its
    end and the day before, so no person is ever joined to a calendar.
    """
    def counted(op: str, cardio: str) -> dict[str, Column]:
        there = F.coalesce(F.col(op) != "D", F.lit(False))
        return {"persons": there, "known": there & F.coalesce(F.col(cardio).isin(0, 1), F.lit(False)),
                "with_cardio": there & F.coalesce(F.col(cardio) == 1, F.lit(False))}

    events = with_previous(events_in_time(feed), ["op", "cardio"])
    now, before = counted("op", "cardio"), counted("previous.op", "previous.cardio")
    changes = events.groupBy(rules.utc_day("at").alias("day")).agg(
        *[F.sum(now[c].cast("int") - before[c].cast("int")).alias(c) for c in now])
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day, not per event
    totals = calendar.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in now])
    return totals.withColumn("cardio_rate", F.when(F.col("known") > 0, F.col("with_cardio") / F.col("known")))


def time_to_disease(feed: DataFrame) -> DataFrame:
    """Share of persons still free of disease, and of severe hypertension, by days since their first examination.

    The product-limit estimate: a person counts as at risk until the outcome
    shows or until their last examination. Whoever shows it at first is not
    followed.
    """
    exams = events_in_time(feed).where(is_upsert() & rules.is_valid_record())
    shown = F.array(
        F.struct(F.lit("disease").alias("outcome"), F.when(F.col("cardio").isin(0, 1), F.col("cardio") == 1).alias("shows")),
        F.struct(F.lit("hypertension").alias("outcome"), (rules.hypertension_stage() == L.BP_STAGE2).alias("shows")))
    seen = exams.select("id", "event_id", "at", F.inline(shown)).where("shows IS NOT NULL")
    followed = seen.groupBy("outcome", "id").agg(
        F.min(F.struct("at", "event_id", "shows")).alias("first"), F.min(F.when(F.col("shows"), F.col("at"))).alias("shown"),
        F.max("at").alias("last")).where("NOT first.shows")
    micros = F.unix_micros(F.coalesce("shown", "last")) - F.unix_micros("first.at")
    days = (followed.select("outcome", F.floor(micros / 86_400_000_000).cast("int").alias("day"), F.col("shown").isNotNull().cast("int").alias("event"))
            .groupBy("outcome", "day").agg(F.sum("event").alias("events"), F.sum(1 - F.col("event")).alias("censored")))
    # From here on there is one row per outcome and day.
    order = Window.partitionBy("outcome").orderBy("day")
    at_risk = F.sum(F.col("events") + F.col("censored")).over(order.rowsBetween(0, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk)
    free = F.product(1 - F.col("events") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("outcome", "day", "at_risk", "events", "censored", free.alias("free"))
