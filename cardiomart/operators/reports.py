"""Cohort reports and prevalence tables.

The cohort keeps, per diseased id, every combination of the labels the marts
give it. Instead of joining marts to each other, each id's label set per mart
is computed as a bitmask (a domain of at most five labels, so one small
integer) with ``bit_or``, which Spark combines map-side: a hot id shrinks to
one row per task before the single shuffle. One join with the outcomes
follows, and expanding the sets yields exactly the distinct combinations, so
no final deduplication is needed.

Shares of a total are computed from the grouped result (a few dozen rows at
most), never by a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiomart.functions import labels as L
from cardiomart.functions import rules
from cardiomart.sources.store import ensure_checkpoint_dir

# The cohort's label columns, the mart each comes from, in output order.
COHORT_LABELS = [
    ("diabetes_risk", "ads_diabetes_risk"),
    ("lifestyle_score_label", "ads_health_risk_analysis"),
    ("bmi_category", "ads_bmi_analysis"),
    ("smoking_drinking_risk", "ads_smoking_drinking_risk"),
    ("health_score_label", "ads_overall_health_score"),
]
COHORT_COLUMNS = ["id", "cardio"] + [c for c, _ in COHORT_LABELS]

# Reports of the cohort summary and the columns each groups by.
REPORT_KEYS = {
    "lifestyle": ["lifestyle_score_label"],
    "smoking_drinking": ["smoking_drinking_risk"],
    "bmi": ["bmi_category"],
    "health_score": ["health_score_label"],
    "combined": ["bmi_category", "lifestyle_score_label", "smoking_drinking_risk"],
}


# Each cohort column, the stored mart it comes from, and every label that mart can hold.
MART_LABEL_SETS = [
    ("diabetes_risk", "ads_diabetes_risk", L.GLUC_LABELS),
    ("lifestyle_score_label", "ads_health_risk_analysis", L.LIFE_LABELS),
    ("bmi_category", "ads_bmi_analysis", L.BMI_LABELS),
    ("smoking_drinking_risk", "ads_smoking_drinking_risk", L.HABIT_LABELS),
    ("health_score_label", "ads_overall_health_score", L.HEALTH_LABELS),
    ("hypertension_risk", "ads_hypertension_risk", L.BP_LABELS),
]


def _strict_bit_of(label: Column, domain: list[str]) -> Column:
    """2**i for the i-th label of ``domain``; NULL gets the bit after them.

    A label outside the domain stops the query with an error rather than
    being dropped from the result.
    """
    chain = F.when(label.isNull(), 1 << len(domain))
    for i, text in enumerate(domain):
        chain = chain.when(label == text, 1 << i)
    return chain.otherwise(F.raise_error(F.concat(F.lit("unexpected mart label: "), label)))


def mart_label_sets(marts: dict[str, DataFrame]) -> DataFrame:
    """Per id, the set of labels each stored mart holds for it, as bitmasks.

    The six marts are projected to (id, one mask column each), unioned and
    aggregated once with ``bit_or``: one shuffle for all marts, combined
    map-side, instead of one aggregate and one join per mart. An id occurs in
    a mart exactly when that mart's mask is non-zero.
    """
    names = [f"m_{col}" for col, _, _ in MART_LABEL_SETS]
    parts = []
    for i, (col, mart, domain) in enumerate(MART_LABEL_SETS):
        cols = [F.lit(0).alias(n) for n in names]
        cols[i] = _strict_bit_of(F.col(col), domain).alias(names[i])
        parts.append(marts[mart].select("id", *cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sets = union.groupBy("id").agg(*[F.bit_or(n).alias(n) for n in names])
    present = None
    for n in names:
        present = (F.col(n) != 0) if present is None else present & (F.col(n) != 0)
    return sets.where(present)


def disease_cohort(outcomes: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """People with cardiovascular disease present in all six marts, with five labels.

    Equal to joining outcome rows with ``cardio = 1`` to the diabetes,
    lifestyle, BMI, habit and overall marts on id, keeping ids that also occur
    in the pressure mart, and removing whole-row duplicates: each id's label
    sets are expanded into all their combinations, which are distinct by
    construction.
    """
    joined = _diseased_ids(outcomes).join(mart_label_sets(marts), "id", "inner").select(
        "id", "cardio",
        *[_labels_of(F.col(f"m_{col}"), domain + [None]).alias(col)
          for col, _, domain in MART_LABEL_SETS if col != "hypertension_risk"],
    )
    for label, _ in COHORT_LABELS:
        joined = joined.withColumn(label, F.explode(label))
    return joined.select(F.col("id"), F.col("cardio").cast("int"), *[c for c, _ in COHORT_LABELS])


def hypertension_distribution_from_marts(outcomes: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Share of cohort people per pressure stage, over distinct (id, stage) pairs of stored marts."""
    pairs = _diseased_ids(outcomes).join(mart_label_sets(marts), "id", "inner").select(
        "id", F.explode(_labels_of(F.col("m_hypertension_risk"), L.BP_LABELS + [None])).alias("hypertension_risk")
    )
    return _pair_shares(pairs)


# The cohort straight from landed records, in one aggregation.

def _bit_of(label: Column, domain: list) -> Column:
    """2**i for the i-th label of ``domain`` (a label outside it sets no bit)."""
    chain = None
    for i, text in enumerate(domain):
        chain = F.when(label == text, 1 << i) if chain is None else chain.when(label == text, 1 << i)
    return chain.otherwise(0)


def _labels_of(mask: Column, domain: list) -> Column:
    """The labels (or values) of ``domain`` whose bits are set in ``mask``, in domain order."""
    values = F.array(*[F.lit(v) for v in domain])
    return F.filter(values, lambda _, i: mask.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0)


_BMI_POINTS = [0, 10]
_METRIC_POINTS = [0, 10, 20]


# What the landed rows of an id are classified by: each classification and its values.
_RECORD_SETS = {
    "diabetes": L.GLUC_LABELS, "lifestyle": L.LIFE_LABELS, "bmi": L.BMI_LABELS, "habit": L.HABIT_LABELS,
    "pressure": L.BP_LABELS, "bmi_points": _BMI_POINTS, "metric_points": _METRIC_POINTS,
}


# Ids that one task holds when it brings the records of the same id together.
_IDS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, ids: int) -> int:
    """Tasks among which to divide ``ids`` ids: one per core at least, and more for many ids."""
    return max(spark.sparkContext.defaultParallelism, ids // _IDS_PER_TASK + 1)


def diseased_label_sets(outcomes: DataFrame, landed: DataFrame, corrected: bool = False) -> DataFrame:
    """Per diseased id, the set of labels each mart gives its rows, as bitmasks, in one pass.

    Every mart row derives from the landed rows of its id, so the labels an id
    carries in a mart are the labels of its landed rows; duplicates do not
    change a set. The overall mart pairs every person row with every metrics
    row of the id, and its label depends only on the sum of the person's BMI
    points and the metrics' pressure and glucose points, so its label set is
    the label of every sum of one value from each of the two point sets.

    All sets of an id are bits of one integer with a single ``bit_or``. The
    records of other ids are dropped first, and the diseased ones are counted to
    divide them among enough tasks: a task holds about ``_IDS_PER_TASK`` ids and
    two numbers for each, however many there are and however many rows one has.
    """
    labels = landed.select(
        "id",
        rules.diabetes_label("gluc").alias("diabetes"),
        rules.lifestyle_label(rules.lifestyle_points()).alias("lifestyle"),
        rules.bmi_category(rules.bmi_value("weight", "height"), corrected).alias("bmi"),
        rules.smoking_drinking_class().alias("habit"),
        rules.hypertension_stage(corrected=corrected).alias("pressure"),
        rules.overall_bmi_points(corrected=corrected).alias("bmi_points"),
        rules.overall_metric_points().alias("metric_points"),
    )
    bits, sets, first = F.lit(0), {}, 0
    for name, domain in _RECORD_SETS.items():
        bits = bits.bitwiseOR(F.shiftleft(_bit_of(F.col(name), domain), first))
        sets[f"m_{name}"] = F.shiftright("bits", first).bitwiseAND((1 << len(domain)) - 1)
        first += len(domain)
    diseased = outcomes.where(F.col("cardio") == 1).select("id", "cardio")
    tasks = tasks_for(landed.sparkSession, diseased.count())
    records = labels.select("id", bits.alias("bits")).repartition(tasks, "id")
    ids = (records.join(diseased.repartition(tasks, "id").distinct().hint("shuffle_hash"), "id")
           .groupBy("id", "cardio").agg(F.bit_or("bits").alias("bits")))
    return ids.select("id", "cardio", *[m.alias(k) for k, m in sets.items()])


def _health_labels(bmi_mask: Column, metric_mask: Column) -> Column:
    pairs = F.transform(
        _labels_of(bmi_mask, _BMI_POINTS),
        lambda a: F.transform(_labels_of(metric_mask, _METRIC_POINTS), lambda m: rules.health_label(a + m)),
    )
    return F.array_distinct(F.flatten(pairs))


def _diseased_ids(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("cardio") == 1).groupBy("id").agg(F.max("cardio").alias("cardio"))


def disease_cohort_from_records(outcomes: DataFrame, landed: DataFrame, corrected: bool = False) -> DataFrame:
    """The disease cohort computed from landed records instead of stored marts.

    Gives exactly the rows of ``disease_cohort`` over the marts built from
    ``landed``: one join with the outcomes, one aggregation of the diseased
    records, then each id's label sets are expanded into their combinations.
    """
    joined = diseased_label_sets(outcomes, landed, corrected).select(
        "id", "cardio",
        _labels_of(F.col("m_diabetes"), L.GLUC_LABELS).alias("diabetes_risk"),
        _labels_of(F.col("m_lifestyle"), L.LIFE_LABELS).alias("lifestyle_score_label"),
        _labels_of(F.col("m_bmi"), L.BMI_LABELS).alias("bmi_category"),
        _labels_of(F.col("m_habit"), L.HABIT_LABELS).alias("smoking_drinking_risk"),
        _health_labels(F.col("m_bmi_points"), F.col("m_metric_points")).alias("health_score_label"),
    )
    for label, _ in COHORT_LABELS:
        joined = joined.withColumn(label, F.explode(label))
    return joined.select(F.col("id"), F.col("cardio").cast("int"), *[c for c, _ in COHORT_LABELS])


def hypertension_distribution_from_records(outcomes: DataFrame, landed: DataFrame,
                                           corrected: bool = False) -> DataFrame:
    """``hypertension_distribution`` of the cohort, from landed records in one aggregation."""
    pairs = diseased_label_sets(outcomes, landed, corrected).select(
        "id", F.explode(_labels_of(F.col("m_pressure"), L.BP_LABELS)).alias("hypertension_risk")
    )
    return _pair_shares(pairs)


def cohort_size(cohort: DataFrame) -> DataFrame:
    """Number of cohort rows (0 for an empty cohort)."""
    return cohort.agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))


def _share(count: Column, total: Column) -> Column:
    return rules.percent_text(count / total * F.lit(100))


def distribution(cohort: DataFrame, keys: list[str]) -> DataFrame:
    """Cohort share per observed combination of ``keys``: count, mean cardio, percentage."""
    grouped = cohort.groupBy(*keys).agg(
        F.count("id").alias("count"), F.avg(F.col("cardio").cast("double")).alias("avg_cardio")
    )
    total = F.sum("count").over(Window.partitionBy())
    return grouped.select(*keys, "count", "avg_cardio", _share(F.col("count"), total).alias("percentage"))


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Cohort size and all five distributions from a single aggregation.

    One grouping-sets aggregate computes every report in one pass over the
    cohort, so the cohort's joins run once. A single zero-weight row is added
    to the input so the overall group exists even for an empty cohort; counts
    are sums of the weights, so it changes no count or mean. Long form:
    report, key1 to key3 (grouping labels in order, NULL where unused),
    count, avg_cardio, percentage; the size row has only ``count``.
    """
    all_keys = ["lifestyle_score_label", "smoking_drinking_risk", "bmi_category", "health_score_label"]
    weighted = cohort.select("id", "cardio", *all_keys, F.lit(1).alias("_w"))
    anchor = cohort.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("int").alias("cardio"),
        *[F.lit(None).cast("string").alias(k) for k in all_keys], F.lit(0).alias("_w"),
    )
    sets = [[F.col(k) for k in keys] for keys in REPORT_KEYS.values()] + [[]]
    grouped = weighted.unionByName(anchor).groupingSets(sets, *[F.col(k) for k in all_keys]).agg(
        F.grouping_id(*[F.col(k) for k in all_keys]).alias("gid"),
        F.sum("_w").cast("long").alias("count"),
        F.avg(F.col("cardio").cast("double")).alias("avg_cardio"),
    )
    full_mask = (1 << len(all_keys)) - 1
    report = F.lit(None).cast("string")
    key_cols = [F.lit(None).cast("string")] * 3
    for name, keys in REPORT_KEYS.items():
        mask = full_mask
        for k in keys:
            mask &= ~(1 << (len(all_keys) - 1 - all_keys.index(k)))
        match = F.col("gid") == mask
        report = F.when(match, F.lit(name)).otherwise(report)
        key_cols = [
            F.when(match, F.col(keys[i]) if i < len(keys) else F.lit(None).cast("string")).otherwise(key_cols[i])
            for i in range(3)
        ]
    is_total = F.col("gid") == full_mask
    total = F.max(F.when(is_total, F.col("count"))).over(Window.partitionBy())
    shaped = grouped.where(is_total | (F.col("count") > 0)).select(
        F.when(is_total, F.lit("cohort_size")).otherwise(report).alias("report"),
        key_cols[0].alias("key1"), key_cols[1].alias("key2"), key_cols[2].alias("key3"),
        F.col("count"),
        F.when(~is_total, F.col("avg_cardio")).alias("avg_cardio"),
        F.when(~is_total, _share(F.col("count"), total)).alias("percentage"),
    )
    return shaped


def _pair_shares(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy("hypertension_risk").agg(F.count("id").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return grouped.select("hypertension_risk", "count", _share(F.col("count"), total).alias("percentage"))


def with_position(df: DataFrame, order: list[Column], checkpoint: bool = True) -> DataFrame:
    """Number rows 1, 2, ... in ``order``, distributed (no single-partition window).

    The data are range-partitioned and sorted once; each partition's rows are
    numbered locally and shifted by the row count of all earlier partitions,
    a table with one row per partition. The sorted data are checkpointed so
    the counts and the numbering see the same partitions.
    """
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_row", F.monotonically_increasing_id())
    if checkpoint:
        sorted_df = sorted_df.checkpoint(eager=True)
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a size bound independent of the data volume.
    numbered = sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        "position", F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1)
    )
    return numbered.drop("_part", "_row", "_off")


def sorted_cohort(cohort: DataFrame) -> DataFrame:
    """The cohort in ascending id (then label) order with a 1-based position.

    The result is already laid out in position order (range partitions in
    order, each sorted), so no second sort is needed.
    """
    order = [F.col(c).asc() for c in COHORT_COLUMNS if c != "cardio"]
    out = with_position(cohort, order)
    return out.select("position", *COHORT_COLUMNS)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a total order (ascending, NULLs first), a top-k.

    Planned as a per-partition top-k merged on one task, so only k rows per
    partition move.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


# Prevalence over the whole valid population.

FACTOR_COLUMNS = [
    "bmi_category", "hypertension_risk", "diabetes_risk",
    "smoking_drinking_risk", "lifestyle_score_label", "health_score_label",
]


def label_records(records: DataFrame, corrected: bool = False) -> DataFrame:
    """Give each record its six risk labels from its own values (no joins)."""
    b = rules.bmi_value("weight", "height")
    score = rules.overall_points("height", "weight", "ap_hi", "ap_lo", "gluc", corrected)
    return records.select(
        "cardio",
        rules.bmi_category(b, corrected).alias("bmi_category"),
        rules.hypertension_stage("ap_hi", "ap_lo", corrected).alias("hypertension_risk"),
        rules.diabetes_label("gluc").alias("diabetes_risk"),
        rules.smoking_drinking_class("smoke", "alco").alias("smoking_drinking_risk"),
        rules.lifestyle_label(rules.lifestyle_points("smoke", "alco", "active")).alias("lifestyle_score_label"),
        rules.health_label(score).alias("health_score_label"),
    )


def _prevalence_aggs() -> list[Column]:
    cardio = F.col("cardio")
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(cardio == 1, 1)).alias("with_cardio"),
        F.count(F.when(cardio.isin(0, 1), 1)).alias("known"),
    ]


def _rate() -> Column:
    return F.when(F.col("known") > 0, F.col("with_cardio") / F.col("known")).alias("cardio_rate")


def prevalence_by_factor(labelled: DataFrame) -> DataFrame:
    """Disease prevalence per label of each of the six factors, in long form."""
    long = labelled.unpivot(["cardio"], FACTOR_COLUMNS, "factor", "label")
    grouped = long.groupBy("factor", "label").agg(*_prevalence_aggs())
    return grouped.select("factor", "label", "records", "with_cardio", "known", _rate())


def combined_prevalence(labelled: DataFrame) -> DataFrame:
    """Prevalence and population share per observed (BMI, lifestyle, habit) combination."""
    keys = ["bmi_category", "lifestyle_score_label", "smoking_drinking_risk"]
    grouped = labelled.groupBy(*keys).agg(*_prevalence_aggs())
    total = F.sum("records").over(Window.partitionBy())
    return grouped.select(*keys, "records", "with_cardio", "known", _rate(),
                          (F.col("records") / total).alias("share"))


def prevalence_by_age_band(records: DataFrame, width: int = 10) -> DataFrame:
    """Prevalence and population share per age band of ``width`` years (lower bound).

    ``records`` carry age in years; a record with no age falls in a NULL band.
    """
    band = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    grouped = records.groupBy(band.alias("age_band")).agg(*_prevalence_aggs())
    total = F.sum("records").over(Window.partitionBy())
    return grouped.select(
        "age_band", (F.col("age_band") + F.lit(width - 1)).alias("age_band_last"),
        "records", "with_cardio", "known", _rate(), (F.col("records") / total).alias("share"),
    )


def cohort_by_age_band(outcomes: DataFrame, records: DataFrame, width: int = 10) -> DataFrame:
    """Per age band: persons, those of the disease cohort, their share of it, and the prevalence.

    A person has landed records and a known outcome; their age is the largest
    landed one, and one positive outcome puts them into the cohort.
    """
    ages = records.groupBy("id").agg(F.max("age").alias("age"))
    diseased = outcomes.where(F.col("cardio").isin(0, 1)).groupBy("id").agg(F.max("cardio").alias("cardio"))
    bands = (ages.join(diseased, "id")
             .groupBy((F.floor(F.col("age") / width) * width).cast("int").alias("age_from"))
             .agg(F.count(F.lit(1)).alias("persons"), F.sum("cardio").alias("cohort")))
    share = F.col("cohort") / F.nullif(F.sum("cohort").over(Window.partitionBy()), F.lit(0)) * F.lit(100)
    return bands.select("age_from", "persons", "cohort", rules.percent_text(share).alias("percentage"),
                        (F.col("cohort") / F.col("persons")).alias("cardio_rate"))
