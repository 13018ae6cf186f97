"""Reference SQL (DuckDB dialect) stating what each named analysis returns.

These statements are the test oracle for ``cardiomart.plans.queries``: each
one runs over the source tables registered as views under their own names
(``cardio_data``, ``cardio_results``, ``exam_feed``, ...) and states the
result directly, by brute force where the Spark plan is clever (for example
the cohort is a plain six-way join followed by DISTINCT). They restate the
rules independently of ``cardiomart.functions.rules`` so that a mistake in
one is caught by the other.

Every constant is named for the analysis whose result it computes.
"""

from __future__ import annotations

_RUN_DATE = "'2024_0229'"
_NARROW_DATE = "'20240229'"
_AUDIT = "'default_user' AS dwd_insert_user, '2024-03-01 08:30:00' AS dwd_insert_time, " \
         "'default_user' AS dwd_modify_user, '2024-03-01 08:30:00' AS dwd_modify_time"

_COLS = "id, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio"
_MEASURES = "age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio"


def _pct(x: str) -> str:
    """Two decimals, rounded half up from the shortest decimal form, plus '%'."""
    return f"(CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS VARCHAR) || '%')"


def _bmi(w: str = "weight", h: str = "height") -> str:
    return f"(CAST({w} AS DOUBLE) / nullif(power(CAST({h} AS DOUBLE) / 100, 2), 0))"


def _bmi_category(b: str, corrected: bool = False) -> str:
    if corrected:
        return (f"CASE WHEN {b} IS NULL THEN '未知' WHEN {b} < 18.5 THEN '低体重' "
                f"WHEN {b} < 25 THEN '正常体重' WHEN {b} < 30 THEN '超重' ELSE '肥胖' END")
    return (f"CASE WHEN {b} < 18.5 THEN '低体重' WHEN {b} >= 18.5 AND {b} <= 24.9 THEN '正常体重' "
            f"WHEN {b} >= 25 AND {b} <= 29.9 THEN '超重' ELSE '肥胖' END")


def _stage(corrected: bool = False) -> str:
    core = ("WHEN ap_hi < 120 AND ap_lo < 80 THEN '正常' "
            "WHEN ap_hi BETWEEN 120 AND 129 AND ap_lo < 80 THEN '高血压前期' "
            "WHEN ap_hi BETWEEN 130 AND 139 OR ap_lo BETWEEN 80 AND 89 THEN '高血压1级' "
            "ELSE '高血压2级' END")
    if corrected:
        return ("CASE WHEN ap_hi IS NULL OR ap_lo IS NULL THEN '未知' "
                "WHEN ap_hi >= 140 OR ap_lo >= 90 THEN '高血压2级' " + core)
    return "CASE " + core


_DIABETES = "CASE gluc WHEN 1 THEN '正常' WHEN 2 THEN '糖尿病前期' WHEN 3 THEN '糖尿病' ELSE '未知' END"
_HABIT = ("CASE WHEN smoke = 0 AND alco = 0 THEN '低风险' WHEN smoke = 1 AND alco = 0 THEN '中风险（吸烟）' "
          "WHEN smoke = 0 AND alco = 1 THEN '中风险（饮酒）' WHEN smoke = 1 AND alco = 1 THEN '高风险' "
          "ELSE '未知' END")
_LIFE_SCORE = ("CAST((CASE WHEN smoke = 0 THEN 1 ELSE 0 END) + (CASE WHEN alco = 0 THEN 1 ELSE 0 END) "
               "+ active AS INTEGER)")


def _life_label(s: str) -> str:
    return f"CASE {s} WHEN 3 THEN '非常健康' WHEN 2 THEN '健康' WHEN 1 THEN '有风险' ELSE '不健康' END"


def _overall(corrected: bool = False) -> str:
    if corrected:
        b = _bmi()
        bmi_ok = f"{b} >= 18.5 AND {b} < 25"
    else:
        b = "(CAST(weight AS DOUBLE) / nullif(power(CAST(height AS DOUBLE), 2), 0))"
        bmi_ok = f"{b} >= 18.5 AND {b} <= 24.9"
    return (f"CAST((CASE WHEN {bmi_ok} THEN 10 ELSE 0 END) "
            "+ (CASE WHEN ap_hi < 120 AND ap_lo < 80 THEN 10 ELSE 0 END) "
            "+ (CASE WHEN gluc = 1 THEN 10 ELSE 0 END) AS INTEGER)")


def _health_label(s: str) -> str:
    return (f"CASE WHEN {s} >= 30 THEN '优秀' WHEN {s} >= 20 THEN '良好' "
            f"WHEN {s} >= 10 THEN '中等' ELSE '差' END")


_VALID = "age > 0 AND height BETWEEN 50 AND 250"

_LANDED = f"""landed AS (
  SELECT id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, height, weight, ap_hi, ap_lo,
         cholesterol, gluc, smoke, alco, active, cardio, {_RUN_DATE} AS etl_date
  FROM cardio_data WHERE {_VALID})"""

_DIMS = f"""{_LANDED},
users AS (SELECT DISTINCT id, age, gender, height, weight, etl_date FROM landed),
metrics AS (SELECT DISTINCT id, ap_hi, ap_lo, cholesterol, gluc, etl_date FROM landed),
life AS (SELECT DISTINCT id, smoke, alco, active, etl_date FROM landed)"""


def _marts(corrected: bool = False) -> str:
    b = _bmi()
    return f"""{_DIMS},
ads_bmi AS (SELECT id, height, weight, etl_date, CAST(round({b}, 2) AS FLOAT) AS bmi,
            {_bmi_category(b, corrected)} AS bmi_category FROM users),
ads_hyper AS (SELECT id, ap_hi, ap_lo, etl_date, {_stage(corrected)} AS hypertension_risk FROM metrics),
ads_diab AS (SELECT id, gluc, etl_date, {_DIABETES} AS diabetes_risk FROM metrics),
ads_habit AS (SELECT id, smoke, alco, etl_date, {_HABIT} AS smoking_drinking_risk FROM life),
ads_life AS (SELECT id, smoke, alco, active, etl_date, s AS healthy_lifestyle_score,
             {_life_label('s')} AS lifestyle_score_label
             FROM (SELECT *, {_LIFE_SCORE} AS s FROM life)),
pairs AS (SELECT u.id, u.height, u.weight, m.ap_hi, m.ap_lo, m.gluc, m.etl_date
          FROM users u JOIN metrics m ON u.id = m.id),
ads_overall AS (SELECT id, height, weight, ap_hi, ap_lo, gluc, etl_date, s AS overall_health_score,
                {_health_label('s')} AS health_score_label
                FROM (SELECT *, {_overall(corrected)} AS s FROM pairs))"""


def _cohort(corrected: bool = False) -> str:
    return f"""{_marts(corrected)},
cohort AS (
  SELECT DISTINCT r.id, r.cardio, d.diabetes_risk, l.lifestyle_score_label, b.bmi_category,
         h.smoking_drinking_risk, o.health_score_label
  FROM cardio_results r
  JOIN ads_diab d ON r.id = d.id
  JOIN ads_life l ON r.id = l.id
  JOIN ads_bmi b ON r.id = b.id
  JOIN ads_habit h ON r.id = h.id
  JOIN ads_overall o ON r.id = o.id
  WHERE r.cardio = 1 AND r.id IN (SELECT id FROM ads_hyper))"""


def _distribution(keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT {k}, count(id) AS count, avg(cardio) AS avg_cardio, "
            f"{_pct('count(id) / (SELECT count(*) FROM cohort) * 100')} AS percentage "
            f"FROM cohort GROUP BY {k}")


# Landing and cleaning.

VALID_RECORDS = f"SELECT {_COLS} FROM cardio_data WHERE {_VALID}"

QUARANTINE_INVALID_RECORDS = f"""
SELECT * FROM (
  SELECT {_COLS},
    CASE WHEN age IS NULL THEN 'age_missing' WHEN age <= 0 THEN 'age_not_positive'
         WHEN height IS NULL THEN 'height_missing'
         WHEN height < 50 OR height > 250 THEN 'height_out_of_range' END AS reason
  FROM cardio_data) WHERE reason IS NOT NULL"""

LOAD_ODS_CARDIO_DATA = f"WITH {_LANDED} SELECT * FROM landed"
LOAD_ODS_USER_INFO = f"SELECT id, age, gender, height, weight, {_NARROW_DATE} AS etl_date FROM user_info WHERE {_VALID}"
LOAD_ODS_HEALTH_METRICS = f"SELECT id, ap_hi, ap_lo, cholesterol, gluc, {_NARROW_DATE} AS etl_date FROM health_metrics"
LOAD_ODS_LIFESTYLE = f"SELECT id, smoke, ap_lo, alco, active, {_NARROW_DATE} AS etl_date FROM lifestyle"
LOAD_ODS_CARDIO_RESULTS = f"SELECT id, cardio, {_NARROW_DATE} AS etl_date FROM cardio_results"

_ALL_NULL = {c.strip(): f"CAST(NULL AS {t}) AS {c.strip()}" for c, t in [
    ("id", "BIGINT"), ("age", "INTEGER"), ("gender", "INTEGER"), ("height", "INTEGER"), ("weight", "DOUBLE"),
    ("ap_hi", "INTEGER"), ("ap_lo", "INTEGER"), ("cholesterol", "INTEGER"), ("gluc", "INTEGER"),
    ("smoke", "INTEGER"), ("alco", "INTEGER"), ("active", "INTEGER"), ("cardio", "INTEGER")]}


def _long_select(table: str, source: str, have: list[str], extra: str = "") -> str:
    cols = ", ".join(c if c in have else _ALL_NULL[c] for c in _COLS.split(", "))
    return f"SELECT '{table}' AS table_name, {cols}{extra} FROM {source}"


SPLIT_SOURCE_TABLES = " UNION ALL ".join([
    _long_select("user_info", "(SELECT DISTINCT id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, "
                 "height, weight FROM cardio_data)", ["id", "age", "gender", "height", "weight"]),
    _long_select("health_metrics", "cardio_data", ["id", "ap_hi", "ap_lo", "cholesterol", "gluc"]),
    _long_select("lifestyle", "cardio_data", ["id", "smoke", "ap_lo", "alco", "active"]),
    _long_select("cardio_results", "cardio_data", ["id", "cardio"]),
])

BUILD_DWD = f"WITH {_DIMS}, fact AS (SELECT DISTINCT id, cardio, etl_date FROM landed) " + " UNION ALL ".join([
    _long_select("dim_user_info", "users", ["id", "age", "gender", "height", "weight"], f", etl_date, {_AUDIT}"),
    _long_select("dim_health_metrics", "metrics", ["id", "ap_hi", "ap_lo", "cholesterol", "gluc"],
                 f", etl_date, {_AUDIT}"),
    _long_select("dim_lifestyle", "life", ["id", "smoke", "alco", "active"], f", etl_date, {_AUDIT}"),
    _long_select("fact_cardio_results", "fact", ["id", "cardio"], f", etl_date, {_AUDIT}"),
])

PREVIEW_ROWS = (f"WITH {_LANDED} SELECT * FROM landed ORDER BY "
                + ", ".join(f"{c} NULLS FIRST" for c in _COLS.split(", ")) + " LIMIT 20")

# Marts.

BMI_ANALYSIS = f"WITH {_marts()} SELECT * FROM ads_bmi"
HYPERTENSION_RISK = f"WITH {_marts()} SELECT * FROM ads_hyper"
DIABETES_RISK = f"WITH {_marts()} SELECT * FROM ads_diab"
SMOKING_DRINKING_RISK = f"WITH {_marts()} SELECT * FROM ads_habit"
LIFESTYLE_SCORE = f"WITH {_marts()} SELECT * FROM ads_life"
OVERALL_HEALTH_SCORE = f"WITH {_marts()} SELECT * FROM ads_overall"
BMI_ANALYSIS_CORRECTED = f"WITH {_marts(True)} SELECT * FROM ads_bmi"
HYPERTENSION_RISK_CORRECTED = f"WITH {_marts(True)} SELECT * FROM ads_hyper"
OVERALL_HEALTH_SCORE_CORRECTED = f"WITH {_marts(True)} SELECT * FROM ads_overall"
PROFILE_METRICS_JOIN = f"WITH {_marts()} SELECT * FROM pairs"

_MARTS_LONG = " UNION ALL ".join([
    "SELECT 'ads_bmi_analysis' AS table_name, id, etl_date, bmi_category AS label, "
    "CAST(NULL AS INTEGER) AS score, bmi FROM ads_bmi",
    "SELECT 'ads_hypertension_risk', id, etl_date, hypertension_risk, NULL, NULL FROM ads_hyper",
    "SELECT 'ads_diabetes_risk', id, etl_date, diabetes_risk, NULL, NULL FROM ads_diab",
    "SELECT 'ads_smoking_drinking_risk', id, etl_date, smoking_drinking_risk, NULL, NULL FROM ads_habit",
    "SELECT 'ads_health_risk_analysis', id, etl_date, lifestyle_score_label, healthy_lifestyle_score, NULL "
    "FROM ads_life",
    "SELECT 'ads_overall_health_score', id, etl_date, health_score_label, overall_health_score, NULL "
    "FROM ads_overall",
])
BUILD_MARTS = f"WITH {_marts()} {_MARTS_LONG}"
EXPORT_MARTS = BUILD_MARTS

DAILY_WAREHOUSE_RUN = f"WITH {_marts()}, fact AS (SELECT DISTINCT id, cardio, etl_date FROM landed) " + \
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {_RUN_DATE} AS etl_date, count(*) AS rows FROM {cte}"
        for name, cte in [
            ("ods_cardio_data", "landed"), ("dim_user_info", "users"), ("dim_health_metrics", "metrics"),
            ("dim_lifestyle", "life"), ("fact_cardio_results", "fact"), ("ads_bmi_analysis", "ads_bmi"),
            ("ads_hypertension_risk", "ads_hyper"), ("ads_diabetes_risk", "ads_diab"),
            ("ads_smoking_drinking_risk", "ads_habit"), ("ads_health_risk_analysis", "ads_life"),
            ("ads_overall_health_score", "ads_overall"),
        ])

# Cohort reports.

DISEASE_COHORT = f"WITH {_cohort()} SELECT * FROM cohort"
SORTED_COHORT = (f"WITH {_cohort()} SELECT row_number() OVER (ORDER BY id, diabetes_risk, lifestyle_score_label, "
                 "bmi_category, smoking_drinking_risk, health_score_label) AS position, * FROM cohort")
COHORT_SIZE = f"WITH {_cohort()} SELECT count(*) AS cohort_size FROM cohort"
DISTRIBUTION_BY_LIFESTYLE = f"WITH {_cohort()} {_distribution(['lifestyle_score_label'])}"
DISTRIBUTION_BY_SMOKING_DRINKING = f"WITH {_cohort()} {_distribution(['smoking_drinking_risk'])}"
DISTRIBUTION_BY_BMI = f"WITH {_cohort()} {_distribution(['bmi_category'])}"
DISTRIBUTION_BY_HEALTH_SCORE = f"WITH {_cohort()} {_distribution(['health_score_label'])}"
DISTRIBUTION_BY_DIABETES = f"WITH {_cohort()} {_distribution(['diabetes_risk'])}"
DISTRIBUTION_COMBINED = (f"WITH {_cohort()} "
                         f"{_distribution(['bmi_category', 'lifestyle_score_label', 'smoking_drinking_risk'])}")
DISTRIBUTION_BY_HYPERTENSION = f"""WITH {_cohort()},
pairs_h AS (SELECT DISTINCT id, hypertension_risk FROM ads_hyper WHERE id IN (SELECT id FROM cohort))
SELECT hypertension_risk, count(*) AS count,
       {_pct('count(*) / (SELECT count(*) FROM pairs_h) * 100')} AS percentage
FROM pairs_h GROUP BY hypertension_risk"""


def _report(corrected: bool) -> str:
    def dist(name: str, keys: list[str]) -> str:
        ks = keys + ["CAST(NULL AS VARCHAR)"] * (3 - len(keys))
        return (f"SELECT '{name}' AS report, {ks[0]} AS key1, {ks[1]} AS key2, {ks[2]} AS key3, "
                f"count(id) AS count, avg(cardio) AS avg_cardio, "
                f"{_pct('count(id) / (SELECT count(*) FROM cohort) * 100')} AS percentage "
                f"FROM cohort GROUP BY {', '.join(keys)}")

    parts = [
        "SELECT 'cohort_size' AS report, CAST(NULL AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, "
        "CAST(NULL AS VARCHAR) AS key3, count(*) AS count, CAST(NULL AS DOUBLE) AS avg_cardio, "
        "CAST(NULL AS VARCHAR) AS percentage FROM cohort",
        dist("lifestyle", ["lifestyle_score_label"]),
        dist("smoking_drinking", ["smoking_drinking_risk"]),
        dist("bmi", ["bmi_category"]),
        dist("health_score", ["health_score_label"]),
        dist("combined", ["bmi_category", "lifestyle_score_label", "smoking_drinking_risk"]),
    ]
    return f"WITH {_cohort(corrected)} " + " UNION ALL ".join(parts)


COHORT_REPORT = _report(False)
COHORT_REPORT_CORRECTED = _report(True)

# Prevalence over the valid population.

_LABELLED = f"""{_LANDED},
recs AS (SELECT DISTINCT * FROM landed),
lab AS (SELECT cardio, {_bmi_category(_bmi())} AS bmi_category, {_stage()} AS hypertension_risk,
               {_DIABETES} AS diabetes_risk, {_HABIT} AS smoking_drinking_risk,
               {_life_label(_LIFE_SCORE)} AS lifestyle_score_label,
               {_health_label(_overall())} AS health_score_label
        FROM recs)"""

_PREV_AGGS = ("count(*) AS records, count(*) FILTER (WHERE cardio = 1) AS with_cardio, "
              "count(*) FILTER (WHERE cardio IN (0, 1)) AS known")

PREVALENCE_BY_RISK_FACTOR = f"""WITH {_LABELLED},
long AS ({' UNION ALL '.join(f"SELECT '{f}' AS factor, {f} AS label, cardio FROM lab" for f in [
    'bmi_category', 'hypertension_risk', 'diabetes_risk', 'smoking_drinking_risk',
    'lifestyle_score_label', 'health_score_label'])})
SELECT factor, label, records, with_cardio, known,
       CASE WHEN known > 0 THEN with_cardio / known END AS cardio_rate
FROM (SELECT factor, label, {_PREV_AGGS} FROM long GROUP BY factor, label)"""

COMBINED_RISK_PREVALENCE = f"""WITH {_LABELLED}
SELECT bmi_category, lifestyle_score_label, smoking_drinking_risk, records, with_cardio, known,
       CASE WHEN known > 0 THEN with_cardio / known END AS cardio_rate,
       records / (SELECT count(*) FROM lab) AS share
FROM (SELECT bmi_category, lifestyle_score_label, smoking_drinking_risk, {_PREV_AGGS}
      FROM lab GROUP BY 1, 2, 3)"""

PREVALENCE_BY_AGE_BAND = f"""WITH {_LANDED}, recs AS (SELECT DISTINCT * FROM landed)
SELECT age_band, age_band + 9 AS age_band_last, records, with_cardio, known,
       CASE WHEN known > 0 THEN with_cardio / known END AS cardio_rate,
       records / (SELECT count(*) FROM recs) AS share
FROM (SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, {_PREV_AGGS} FROM recs GROUP BY 1)"""

COHORT_BY_AGE_BAND = f"""WITH {_LANDED}, ages AS (SELECT id, max(age) AS age FROM landed GROUP BY id),
known AS (SELECT id, max(cardio) AS cardio FROM cardio_results WHERE cardio IN (0, 1) GROUP BY id),
bands AS (SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_from, count(*) AS persons, CAST(sum(cardio) AS BIGINT) AS cohort
          FROM ages JOIN known USING (id) GROUP BY 1)
SELECT age_from, persons, cohort,
       printf('%.2f%%', round(CAST(CAST(cohort / nullif((SELECT sum(cohort) FROM bands), 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)) AS percentage,
       cohort / persons AS cardio_rate FROM bands"""

# Source quality.

SOURCE_QUALITY_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM cardio_data"
    for c in _COLS.split(", ")
)

DUPLICATE_SOURCE_ROWS = f"SELECT {_COLS}, count(*) AS copies FROM cardio_data GROUP BY {_COLS} HAVING count(*) > 1"

CONFLICTING_SOURCE_IDS = f"""
SELECT id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS variants
FROM (SELECT {_COLS}, count(*) AS c FROM cardio_data GROUP BY {_COLS})
GROUP BY id HAVING count(*) >= 2"""

# Model inputs.

_FEATURES = f"""{_marts()},
features AS (
  SELECT b.id, b.bmi, o.overall_health_score, p.hypertension_risk, l.healthy_lifestyle_score,
         h.smoking_drinking_risk, o.health_score_label
  FROM ads_bmi b JOIN ads_overall o ON b.id = o.id JOIN ads_hyper p ON b.id = p.id
  JOIN ads_life l ON b.id = l.id JOIN ads_habit h ON b.id = h.id)"""

FEATURE_TABLE = f"WITH {_FEATURES} SELECT * FROM features"


def _encoded(corrected: bool) -> str:
    smoking_only = "1" if corrected else "4"
    return f"""SELECT id, CAST(bmi AS DOUBLE) AS bmi, CAST(overall_health_score AS DOUBLE) AS overall_health_score,
  CAST(CASE hypertension_risk WHEN '正常' THEN 0 WHEN '高血压前期' THEN 1 WHEN '高血压1级' THEN 2
       WHEN '高血压2级' THEN 3 ELSE 4 END AS DOUBLE) AS hypertension_risk,
  CAST(healthy_lifestyle_score AS DOUBLE) AS healthy_lifestyle_score,
  CAST(CASE smoking_drinking_risk WHEN '低风险' THEN 0 WHEN '中风险（饮酒）' THEN 1
       WHEN '中风险（吸烟）' THEN {smoking_only} WHEN '高风险' THEN 2 ELSE 4 END AS DOUBLE) AS smoking_drinking_risk,
  CAST(CASE health_score_label WHEN '差' THEN 0 WHEN '中等' THEN 1 WHEN '良好' THEN 2
       WHEN '优秀' THEN 3 ELSE 4 END AS DOUBLE) AS health_score_label
FROM features"""


ENCODE_LABELS = f"WITH {_FEATURES} {_encoded(False)}"
ENCODE_LABELS_CORRECTED = f"WITH {_FEATURES} {_encoded(True)}"

ASSEMBLE_FEATURES = f"""WITH {_FEATURES}, enc AS ({_encoded(False)})
SELECT id, [bmi, overall_health_score, hypertension_risk, healthy_lifestyle_score,
            smoking_drinking_risk]::DOUBLE[] AS features, health_score_label AS label
FROM enc WHERE bmi IS NOT NULL AND overall_health_score IS NOT NULL AND hypertension_risk IS NOT NULL
  AND healthy_lifestyle_score IS NOT NULL AND smoking_drinking_risk IS NOT NULL"""


def _index(col: str) -> str:
    return (f"{col}_rank AS (SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 "
            f"AS DOUBLE) AS idx FROM features GROUP BY {col})")


INDEX_LABELS = f"""WITH {_FEATURES}, {_index('health_score_label')}, {_index('hypertension_risk')},
{_index('smoking_drinking_risk')}
SELECT f.id, f.health_score_label, f.hypertension_risk, f.smoking_drinking_risk,
       a.idx AS health_score_label_index, b.idx AS hypertension_risk_index,
       c.idx AS smoking_drinking_risk_index
FROM features f JOIN health_score_label_rank a ON f.health_score_label = a.v
JOIN hypertension_risk_rank b ON f.hypertension_risk = b.v
JOIN smoking_drinking_risk_rank c ON f.smoking_drinking_risk = c.v"""

# Change feed.

_EVENTS = "events AS (SELECT DISTINCT * FROM exam_feed)"

_CURRENT = f"""{_EVENTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(exam_time, received_at) DESC,
                  event_id DESC) AS rn FROM events),
current_rows AS (SELECT id, {_MEASURES}, event_id AS last_event_id, exam_time AS last_exam_time
                 FROM ranked WHERE rn = 1 AND op <> 'D')"""

MERGE_EXAM_FEED_CURRENT = f"WITH {_CURRENT} SELECT * FROM current_rows"
STREAM_UPSERT_CURRENT_RECORDS = MERGE_EXAM_FEED_CURRENT

STREAM_COHORT_DISTRIBUTION = f"""WITH {_CURRENT},
cats AS (SELECT {_bmi_category(_bmi())} AS bmi_category FROM current_rows WHERE cardio = 1 AND {_VALID})
SELECT bmi_category, count(*) AS count, {_pct('count(*) / (SELECT count(*) FROM cats) * 100')} AS percentage
FROM cats GROUP BY bmi_category"""

STREAM_DEDUP_EXAM_FEED = f"WITH {_EVENTS} SELECT * FROM events"

_UPSERTS = f"upserts AS (SELECT * FROM events WHERE op IN ('I', 'U') AND {_VALID})"

STREAM_INGEST_EXAM_FEED = f"""WITH {_EVENTS}, {_UPSERTS}
SELECT event_id, received_at, exam_time, op, id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, height,
       weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio,
       strftime(timezone('UTC', received_at), '%Y_%m%d') AS etl_date
FROM upserts"""

_LATENESS = ("CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END")

STREAM_LATE_ROW_QUARANTINE = f"""WITH {_EVENTS},
q AS (SELECT event_id, id, op, received_at, exam_time,
             epoch_us(received_at) - epoch_us(exam_time) AS d FROM events)
SELECT * FROM (
  SELECT event_id, id, op, received_at, exam_time,
         CASE WHEN exam_time IS NULL THEN 'no_exam_time' WHEN exam_time > received_at THEN 'future_exam_time'
              WHEN {_LATENESS} > 86400 THEN 'late' END AS reason,
         {_LATENESS} AS lateness_seconds
  FROM q) WHERE reason IS NOT NULL"""

STREAM_EXAM_RISK_LABELS = f"""WITH {_EVENTS}, {_UPSERTS}
SELECT event_id, id, CAST(round({_bmi()}, 2) AS FLOAT) AS bmi, {_bmi_category(_bmi())} AS bmi_category,
       {_stage()} AS hypertension_risk, {_DIABETES} AS diabetes_risk, {_HABIT} AS smoking_drinking_risk,
       {_life_label(_LIFE_SCORE)} AS lifestyle_score_label
FROM upserts"""

STREAM_BMI_CATEGORY_COUNTS = f"""WITH {_EVENTS}, {_UPSERTS},
days AS (SELECT date_trunc('day', timezone('UTC', exam_time)) AS d, {_bmi_category(_bmi())} AS bmi_category
         FROM upserts WHERE exam_time IS NOT NULL)
SELECT timezone('UTC', d) AS window_start, timezone('UTC', d + INTERVAL 1 DAY) AS window_end,
       bmi_category, count(*) AS events
FROM days GROUP BY d, bmi_category"""


# Single operators over the whole source tables.

AGE_IN_YEARS = ("SELECT id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, height, weight, ap_hi, ap_lo, "
                "cholesterol, gluc, smoke, alco, active, cardio FROM cardio_data")
STAMP_ETL_DATE = f"SELECT {_COLS}, {_RUN_DATE} AS etl_date FROM cardio_data"
AUDIT_COLUMNS = f"SELECT {_COLS}, {_AUDIT} FROM cardio_data"
DISTINCT_ROWS = f"SELECT DISTINCT {_COLS} FROM cardio_data"
SPLIT_USER_INFO = ("SELECT DISTINCT id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, height, weight "
                   "FROM cardio_data")
SPLIT_HEALTH_METRICS = "SELECT id, ap_hi, ap_lo, cholesterol, gluc FROM cardio_data"
SPLIT_LIFESTYLE = "SELECT id, smoke, ap_lo, alco, active FROM cardio_data"
SPLIT_CARDIO_RESULTS = "SELECT id, cardio FROM cardio_data"
DIM_USER_INFO = f"WITH {_DIMS} SELECT *, {_AUDIT} FROM users"
DIM_HEALTH_METRICS = f"WITH {_DIMS} SELECT *, {_AUDIT} FROM metrics"
DIM_LIFESTYLE = f"WITH {_DIMS} SELECT *, {_AUDIT} FROM life"
FACT_CARDIO_RESULTS = f"WITH {_LANDED} SELECT DISTINCT id, cardio, etl_date, {_AUDIT} FROM landed"
PARTITIONED_APPEND = LOAD_ODS_CARDIO_DATA
TABLE_SCAN = LOAD_ODS_CARDIO_DATA
SQL_OVER_VIEWS = DISEASE_COHORT

# Persons over time.

_AT = "coalesce(exam_time, received_at)"
_IN_TURN = f"(PARTITION BY id ORDER BY {_AT}, event_id)"

PERSON_HISTORY = f"""WITH {_EVENTS},
seen AS (SELECT *, {_AT} AS moment, row({_MEASURES}) AS now, lag(row({_MEASURES})) OVER {_IN_TURN} AS was,
                lag(op) OVER {_IN_TURN} AS op_before FROM events),
turns AS (SELECT *, op <> 'D' AS starts FROM seen
          WHERE CASE WHEN op = 'D' THEN op_before <> 'D' ELSE op_before IS NULL OR op_before = 'D' OR now IS DISTINCT FROM was END),
spans AS (SELECT *, lead(moment) OVER {_IN_TURN} AS until,
                 count(*) FILTER (WHERE starts) OVER {_IN_TURN[:-1]} ROWS UNBOUNDED PRECEDING) AS version FROM turns)
SELECT id, CAST(version AS INTEGER) AS version, moment AS valid_from, until AS valid_to, event_id, {_MEASURES} FROM spans WHERE starts"""

HYPERTENSION_TRANSITIONS = f"""WITH {_EVENTS}, {_UPSERTS},
staged AS (SELECT id, {_stage()} AS to_stage, lag({_stage()}) OVER {_IN_TURN} AS from_stage FROM upserts)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT id) AS persons,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share
FROM staged WHERE from_stage IS NOT NULL GROUP BY from_stage, to_stage"""

PREVALENCE_OVER_TIME = f"""WITH {_EVENTS},
timed AS (SELECT *, CAST(timezone('UTC', {_AT}) AS DATE) AS on_day, {_AT} AS moment FROM events),
days AS (SELECT CAST(unnest(generate_series(min(on_day), max(on_day), INTERVAL 1 DAY)) AS DATE) AS day FROM timed),
last AS (SELECT day, id, arg_max(op, (moment, event_id)) AS op, arg_max(row(cardio), (moment, event_id))[1] AS cardio
         FROM days JOIN timed ON on_day <= day GROUP BY day, id)
SELECT day, count(*) FILTER (WHERE op <> 'D') AS persons, count(*) FILTER (WHERE op <> 'D' AND cardio IN (0, 1)) AS known,
       count(*) FILTER (WHERE op <> 'D' AND cardio = 1) AS with_cardio, with_cardio / nullif(known, 0) AS cardio_rate
FROM days LEFT JOIN last USING (day) GROUP BY day"""

TIME_TO_DISEASE = f"""WITH {_EVENTS}, {_UPSERTS},
seen AS (SELECT 'disease' AS outcome, id, event_id, {_AT} AS moment, cardio = 1 AS shows FROM upserts WHERE cardio IN (0, 1)
         UNION ALL SELECT 'hypertension', id, event_id, {_AT}, {_stage()} = '高血压2级' FROM upserts),
persons AS (SELECT outcome, id, min(moment) AS first, max(moment) AS last, min(moment) FILTER (WHERE shows) AS shown
            FROM seen GROUP BY outcome, id HAVING NOT arg_min(shows, (moment, event_id))),
followed AS (SELECT outcome, shown IS NOT NULL AS event,
                    CAST(floor((epoch_us(coalesce(shown, last)) - epoch_us(first)) / 86400000000) AS INTEGER) AS day FROM persons),
days AS (SELECT outcome, day, count(*) FILTER (WHERE event) AS events, count(*) FILTER (WHERE NOT event) AS censored
         FROM followed GROUP BY outcome, day),
risks AS (SELECT d.*, (SELECT count(*) FROM followed f WHERE f.outcome = d.outcome AND f.day >= d.day) AS at_risk FROM days d)
SELECT outcome, day, at_risk, events, censored,
       (SELECT product(1 - r.events / r.at_risk) FROM risks r WHERE r.outcome = risks.outcome AND r.day <= risks.day) AS free
FROM risks"""

_COMPARED = "ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active"

MATCHED_COMPARISON = f"""WITH {_CURRENT},
placed AS (SELECT *, CAST(round(age / 365.0) AS INTEGER) AS years, CAST(round(round({_bmi()}, 2) * 100) AS BIGINT) AS bmi
           FROM current_rows WHERE {_VALID}),
pairs AS (SELECT a.id, b.id AS control_id, abs(a.years - b.years) * 100 + abs(a.bmi - b.bmi) AS distance
          FROM placed a JOIN placed b ON a.gender = b.gender AND a.cardio = 1 AND b.cardio = 0 AND a.bmi IS NOT NULL AND b.bmi IS NOT NULL),
nearest AS (SELECT id, min((distance, control_id)) AS best FROM pairs GROUP BY id)
SELECT c.id, k.id AS control_id, n.best[1] / 100 AS distance, {", ".join(f"c.{x}" for x in _COMPARED.split(", "))},
       {", ".join(f"k.{x} AS control_{x}" for x in _COMPARED.split(", "))}
FROM placed c LEFT JOIN nearest n ON n.id = c.id LEFT JOIN placed k ON k.id = n.best[2] WHERE c.cardio = 1"""

# Upkeep and comparison of tables.

REFRESH_MARTS_FROM_FEED = f"""WITH {_CURRENT},
changed AS (SELECT {_COLS} FROM cardio_data WHERE id NOT IN (SELECT id FROM exam_feed) UNION ALL SELECT {_COLS} FROM current_rows),
{_marts().replace("FROM cardio_data", "FROM changed").replace(_RUN_DATE, "'2024_0331'")} {_MARTS_LONG}"""

_SPLITS = {"user_info": "id, CAST(round(age / 365.0) AS INTEGER) AS age, gender, height, weight",
           "health_metrics": "id, ap_hi, ap_lo, cholesterol, gluc", "lifestyle": "id, smoke, ap_lo, alco, active", "cardio_results": "id, cardio"}


def _reconciled(table: str, column: str) -> str:
    """Persons by whether one table alone holds them, or both with equal or different sets of values in a column."""
    values = f"list_sort(list(DISTINCT coalesce(CAST({column} AS VARCHAR), 'none'))) AS v"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE w.v IS NULL) AS only_narrow,
        count(*) FILTER (WHERE n.v IS NULL) AS only_wide, count(*) FILTER (WHERE n.v = w.v) AS agreeing, count(*) FILTER (WHERE n.v <> w.v) AS differing
        FROM (SELECT id, {values} FROM {table} GROUP BY id) n
        FULL JOIN (SELECT id, {values} FROM (SELECT {_SPLITS[table]} FROM cardio_data) GROUP BY id) w ON n.id = w.id"""


RECONCILE_SOURCE_TABLES = " UNION ALL ".join(
    _reconciled(table, column.split()[-1]) for table, columns in _SPLITS.items()
    for column in columns.replace("CAST(round(age / 365.0) AS INTEGER) AS age", "age").split(", ")[1:])


def _master() -> str:
    """Each column by itself: the wide table's value at the greatest age, else the greatest of a narrow table."""
    sources = {"age": ["user_info"], "gender": ["user_info"], "height": ["user_info"], "weight": ["user_info"], "ap_hi": ["health_metrics"],
               "ap_lo": ["health_metrics", "lifestyle"], "cholesterol": ["health_metrics"], "gluc": ["health_metrics"], "smoke": ["lifestyle"],
               "alco": ["lifestyle"], "active": ["lifestyle"], "cardio": ["cardio_results"]}
    possible = {"age": "age > 0", "height": "height BETWEEN 50 AND 250"}
    tables = ["cardio_data", "user_info", "health_metrics", "lifestyle", "cardio_results"]
    own, other = {}, {}
    for c, narrow in sources.items():
        where = f"id = i.id AND {c} IS NOT NULL AND {possible.get(c, 'true')}"
        value = "CAST(round(age / 365.0) AS INTEGER)" if c == "age" else c
        order = f"CASE WHEN age > 0 THEN age END DESC NULLS LAST, {c} DESC"
        own[c] = f"(SELECT {value} FROM cardio_data WHERE {where} ORDER BY {order} LIMIT 1)"
        other[c] = f"coalesce({', '.join(f'(SELECT max({c}) FROM {t} WHERE {where})' for t in narrow)})"
    ids = " UNION ".join(f"SELECT id FROM {t}" for t in tables)
    columns = ", ".join(f"{own[c]} AS own_{c}, {other[c]} AS other_{c}" for c in sources)
    chosen = ", ".join(f"coalesce(own_{c}, other_{c}) AS {c}" for c in sources)
    filled = " + ".join(f"CAST(own_{c} IS NULL AND other_{c} IS NOT NULL AS INTEGER)" for c in sources)
    return f"WITH found AS (SELECT id, {columns} FROM ({ids}) i) SELECT id, {chosen}, {filled} AS filled FROM found"


PERSON_MASTER = _master()


def _drift(feature: str, mart: str, value: str) -> str:
    """The largest difference of the two shares of values up to each value that occurs."""
    return f"""SELECT '{feature}' AS feature, (SELECT count(v) FROM r) AS requests, (SELECT count(*) - count(v) FROM r) AS missing,
        (SELECT count(v) FROM t) AS training, (SELECT max(abs(a - b)) FROM (
          SELECT (SELECT count(*) FROM r WHERE r.v <= x.v) / nullif((SELECT count(v) FROM r), 0) AS a,
                 (SELECT count(*) FROM t WHERE t.v <= x.v) / nullif((SELECT count(v) FROM t), 0) AS b
          FROM (SELECT v FROM r UNION SELECT v FROM t) x WHERE x.v IS NOT NULL)) AS drift
        FROM (SELECT 1)""".replace("FROM r", f"FROM (SELECT CAST({feature} AS FLOAT) AS v FROM score_requests) r").replace(
        "FROM t", f"FROM (SELECT {value} AS v FROM {mart}) t")


FEATURE_DRIFT = f"WITH {_marts()} " + " UNION ALL ".join(_drift(*x) for x in [
    ("bmi", "ads_bmi", "bmi"), ("overall_health_score", "ads_overall", "overall_health_score"),
    ("hypertension_risk", "ads_hyper", "CASE hypertension_risk WHEN '正常' THEN 0 WHEN '高血压前期' THEN 1 WHEN '高血压1级' THEN 2 WHEN '高血压2级' THEN 3 ELSE 4 END"),
    ("healthy_lifestyle_score", "ads_life", "healthy_lifestyle_score"),
    ("smoking_drinking_risk", "ads_habit", "CASE smoking_drinking_risk WHEN '低风险' THEN 0 WHEN '中风险（饮酒）' THEN 1 WHEN '高风险' THEN 2 ELSE 4 END")])
