"""Model features and classifiers over the risk marts (Spark MLlib).

Feature rows come from an inner join of five marts on ``id`` alone, as the
training job defines them: repeated ids multiply. Models are fitted on the
distinct feature rows, weighted by how often each occurs, so the product of a
much repeated id is counted and never formed. Labels are mapped to fixed
numeric codes with ``when`` chains, features are packed with
``VectorAssembler``, and models are MLlib estimators, so fitting runs as
distributed aggregations over partitions; only model coefficients (a few
dozen numbers) and the label texts ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiomart.functions import labels as L
from cardiomart.functions import rules
from cardiomart.functions import schemas as S
from cardiomart.operators.reports import tasks_for

FEATURES = S.MODEL_FEATURES
LABEL = "health_score_label"
ROWS = "rows"
_EXACT = "decimal(38,0)"


# What each mart gives to a feature row. The BMI mart comes last: its values vary
# most, so the rows of one id stay few until the final join.
_MART_FEATURES = {
    "ads_overall_health_score": ["overall_health_score", "health_score_label"],
    "ads_hypertension_risk": ["hypertension_risk"],
    "ads_health_risk_analysis": ["healthy_lifestyle_score"],
    "ads_smoking_drinking_risk": ["smoking_drinking_risk"],
    "ads_bmi_analysis": ["bmi"],
}
_FEATURE_COLUMNS = FEATURES + ["health_score_label"]


def feature_table(marts: dict[str, DataFrame]) -> DataFrame:
    """One training row per combination of matching rows of five marts (no dedup)."""
    parts = [marts[name].select("id", *columns) for name, columns in _MART_FEATURES.items()]
    return reduce(lambda left, right: left.join(right, "id"), parts).select("id", *_FEATURE_COLUMNS)


def deal_by_id(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What stored marts give to feature rows, with all rows of an id in one task.

    Marts dealt like this are counted and joined where they are; otherwise their
    rows move once to be counted and again to be joined. Their rows are counted
    first, which is cheap for stored tables, so that no task gets too many.
    """
    rows = max(stored[name].count() for name in _MART_FEATURES)
    return {
        name: stored[name].select("id", *columns).repartition(tasks_for(stored[name].sparkSession, rows), "id")
        for name, columns in _MART_FEATURES.items()
    }


def counted_features(marts: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of ``feature_table`` per id; ``rows`` says how often each occurs there.

    Each mart is counted per id and value before the join, and the counts are
    multiplied, so an id repeated n times in every mart costs its distinct
    values and not n to the fifth power. The products are decimals: those of a
    few thousand rows in each mart exceed a long.
    """
    counts = [f"_{name}" for name in _MART_FEATURES]
    parts = [
        marts[name].groupBy("id", *columns).agg(F.count(F.lit(1)).alias(f"_{name}"))
        for name, columns in _MART_FEATURES.items()
    ]
    joined = reduce(lambda left, right: left.join(right, "id"), parts)
    times = reduce(lambda a, b: (a * b).cast(_EXACT), [F.col(c).cast(_EXACT) for c in counts])
    once = F.when(F.greatest(*counts) == 1, F.lit(1).cast(_EXACT))
    return joined.select("id", *_FEATURE_COLUMNS, once.otherwise(times).alias(ROWS))


def weigh(counted: DataFrame) -> DataFrame:
    """The distinct feature rows of all ids; ``rows`` says how many feature rows each stands for.

    Rows of equal counts are counted first, so decimals are added up for few of them.
    """
    alike = counted.groupBy(*_FEATURE_COLUMNS, ROWS).agg(F.count(F.lit(1)).alias("_ids"))
    return alike.groupBy(*_FEATURE_COLUMNS).agg(F.sum((F.col(ROWS) * F.col("_ids").cast(_EXACT)).cast(_EXACT)).alias(ROWS))


def weighted_features(marts: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of ``feature_table`` without their ids; ``rows`` says how often each occurs there."""
    return weigh(counted_features(marts))


def repeat_rows(counted: DataFrame) -> DataFrame:
    """Every row as many times as its ``rows`` says, without that column.

    Large counts are dealt out in blocks, so that no list of them gets long.
    """
    block = 10_000
    last = F.col(ROWS).cast("bigint") - 1
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / block))))
    left = F.least(F.lit(block - 1).cast("bigint"), last - F.col("_block") * block)
    return blocks.withColumn("_row", F.explode(F.sequence(F.lit(0).cast("bigint"), left))).drop(ROWS, "_block", "_row")


def encode_labels(features: DataFrame, corrected: bool = False) -> DataFrame:
    """Label columns to fixed codes, and every model column to double.

    Default mode keeps the established encoding, in which the smoking-only class
    shares code 4 with unknown; corrected mode gives it the medium code 1.
    """
    smoking = L.SMOKING_CODES_CORRECTED if corrected else L.SMOKING_CODES
    return features.withColumns({
        "bmi": F.col("bmi").cast("double"),
        "overall_health_score": F.col("overall_health_score").cast("double"),
        "hypertension_risk": rules.code_of("hypertension_risk", L.HYPERTENSION_CODES),
        "healthy_lifestyle_score": F.col("healthy_lifestyle_score").cast("double"),
        "smoking_drinking_risk": rules.code_of("smoking_drinking_risk", smoking),
        "health_score_label": rules.code_of("health_score_label", L.HEALTH_CODES),
    })


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL among ``columns`` (the assembler cannot take NULLs)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble_features(encoded: DataFrame, label: str = LABEL, features: list[str] = FEATURES) -> DataFrame:
    """Pack the five features into a vector beside the label and the id or count, if any; incomplete rows are left out."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    rows = complete_rows(encoded, features)
    kept = [c for c in ("id", ROWS) if c in encoded.columns]
    return assembler.transform(rows).select(*kept, "features", F.col(label).alias("label"))


def training_rows(marts: dict[str, DataFrame], corrected: bool = False) -> DataFrame:
    """Distinct assembled training rows with their counts, for the weighted fit."""
    return assemble_features(encode_labels(weighted_features(marts), corrected))


def as_arrays(df: DataFrame, columns: list[str]) -> DataFrame:
    """Vector columns as plain ``array<double>`` for storage and exchange."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in columns})


def fit_logistic(train: DataFrame, max_iter: int = 10, reg: float = 0.01,
                 elastic_net: float = 0.8) -> LogisticRegressionModel:
    """Regularised logistic regression of ``label`` on ``features``.

    Multinomial when more than two classes occur (family ``auto``). A ``rows``
    column, if there is one, says how many training rows each row stands for.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter,
        regParam=reg, elasticNetParam=elastic_net, family="auto",
    )
    return (lr.setWeightCol(ROWS) if ROWS in train.columns else lr).fit(train)


def _row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Rows that ``df`` stands for, all or those that meet a condition."""
    each = (F.col(ROWS) if ROWS in df.columns else F.lit(1)).cast(_EXACT)
    return F.coalesce(F.sum(each if condition is None else F.when(condition, each)), F.lit(0).cast(_EXACT)).cast(_EXACT)


def logistic_parameters(model: LogisticRegressionModel, train: DataFrame) -> DataFrame:
    """Per class present in training: its row count (NULL beyond a long), intercept and coefficients.

    A binomial model is written in the same per-class form: class 1 carries
    the fitted margin and class 0 a zero margin, which gives the same
    probabilities.
    """
    spark = train.sparkSession
    if model.numClasses > 2 or model.coefficientMatrix.numRows > 1:
        matrix = model.coefficientMatrix.toArray().tolist()
        intercepts = model.interceptVector.toArray().tolist()
        params = [(float(k), float(intercepts[k]), [float(x) for x in matrix[k]]) for k in range(len(intercepts))]
    else:
        coef = [float(x) for x in model.coefficients.toArray()]
        params = [(0.0, 0.0, [0.0] * len(coef)), (1.0, float(model.intercept), coef)]
    table = spark.createDataFrame(params, "label double, intercept double, coefficients array<double>")
    counts = train.groupBy("label").agg(_row_count(train).try_cast("bigint").alias("rows"))
    # One row per class: bounded by the number of classes, not by the data.
    return counts.join(F.broadcast(table), "label").select("label", "rows", "intercept", "coefficients")


def _per_training_row(predictions: DataFrame, columns: list) -> DataFrame:
    """The predictions' columns for every training row; rows that were counted are repeated after their prediction."""
    if ROWS not in predictions.columns:
        return predictions.select(*columns)
    return repeat_rows(predictions.select(*columns, ROWS))


def predict(model, rows: DataFrame) -> DataFrame:
    """Class probabilities (array) and predicted class for assembled rows, one row per training row."""
    return _per_training_row(model.transform(rows), [
        "id", "label", vector_to_array(F.col("probability")).alias("probability"), "prediction"
    ])


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label (NULL for no rows); counts beyond a long are NULL."""
    return predictions.agg(
        _row_count(predictions).alias("rows"),
        _row_count(predictions, F.col("prediction") == F.col("label")).alias("correct"),
    ).select(
        F.col("rows").try_cast("bigint").alias("rows"), F.col("correct").try_cast("bigint").alias("correct"),
        F.when(F.col("rows") > 0, F.col("correct").cast("double") / F.col("rows").cast("double")).alias("accuracy"),
    )


def score_requests(model, requests: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The probability of every class and the most likely one for each request whose features are all present.

    Features are used as given, as doubles and without range checks.
    """
    rows = complete_rows(requests, features)
    typed = rows.withColumns({f"_f_{c}": F.col(c).cast("double") for c in features})
    assembled = VectorAssembler(
        inputCols=[f"_f_{c}" for c in features], outputCol="features"
    ).transform(typed)
    return model.transform(assembled).select("request_id", "bmi", "overall_health_score",
                                             vector_to_array(F.col("probability")).alias("probability"), "prediction")


def feature_drift(marts: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """How far the requests' values of each feature are from those the classifier learns from.

    ``drift`` is the largest difference between the shares of values up to any
    point, from 0 for equal distributions to 1; NULL if a side has no values.
    Both sides are counted per value first, so the running sums go over the
    different values of a feature, not over rows.
    """
    codes = {"hypertension_risk": L.HYPERTENSION_CODES, "smoking_drinking_risk": L.SMOKING_CODES}
    given = requests.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("float").cast("double").alias("value")) for c in FEATURES]))).withColumn("side", F.lit("requests"))
    learned = [marts[name].select(F.lit(c).alias("feature"), (rules.code_of(c, codes[c]) if c in codes else F.col(c).cast("double")).alias("value"),
                                  F.lit("training").alias("side"))
               for name, columns in _MART_FEATURES.items() for c in columns if c in FEATURES]
    counts = (reduce(DataFrame.unionByName, learned, given).groupBy("feature", "value")
              .agg(F.count_if(F.col("side") == "requests").alias("requests"), F.count_if(F.col("side") == "training").alias("training")))
    feature = Window.partitionBy("feature")
    known = F.col("value").isNotNull()
    shares = [F.sum(F.when(known, F.col(c))).over(feature.orderBy("value")) / F.nullif(F.sum(F.when(known, F.col(c))).over(feature), F.lit(0))
              for c in ("requests", "training")]
    return counts.withColumn("apart", F.when(known, F.abs(shares[0] - shares[1]))).groupBy("feature").agg(
        F.coalesce(F.sum(F.when(known, F.col("requests"))), F.lit(0)).alias("requests"),
        F.coalesce(F.sum(F.when(~known, F.col("requests"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(known, F.col("training"))), F.lit(0)).alias("training"), F.max("apart").alias("drift"))


INDEXED_LABELS = ["health_score_label", "hypertension_risk", "smoking_drinking_risk"]


def label_indexers(weighted: DataFrame, columns: list[str] = INDEXED_LABELS) -> list[StringIndexerModel]:
    """For each column a model that indexes its labels by frequency, most frequent first, ties by string order.

    ``weighted`` holds distinct feature rows and their counts. A label column
    has a handful of texts, so the ranking itself is small. One model for all
    columns would fill up the shorter lists with missing labels, and tables with
    such column metadata cannot be written.
    """
    label = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns
    ])).alias("label")
    counts = (weighted.select(label, ROWS).where("label.text IS NOT NULL")
              .groupBy("label.column", "label.text").agg(F.sum(ROWS).alias(ROWS)).collect())
    ranked = sorted(counts, key=lambda r: (-r[ROWS], r["text"]))
    return [StringIndexerModel.from_labels([r["text"] for r in ranked if r["column"] == c], inputCol=c,
                                           outputCol=f"{c}_index", handleInvalid="error") for c in columns]


def index_labels(features: DataFrame, weighted: DataFrame, columns: list[str] = INDEXED_LABELS) -> DataFrame:
    """Add ``<label>_index`` columns ranked by frequency (a NULL label fails the row)."""
    indexed = PipelineModel(label_indexers(weighted, columns)).transform(features)
    return indexed.select("id", *columns, *[f"{c}_index" for c in columns])


FOREST_FEATURES = [
    "bmi", "healthy_lifestyle_score",
    "health_score_label_index", "hypertension_risk_index", "smoking_drinking_risk_index",
]


def forest_pipeline(weighted: DataFrame, seed: int, num_trees: int = 20, max_depth: int = 5) -> Pipeline:
    """Index labels as ranked over all of ``weighted``, assemble, and fit a Gini random forest on the raw overall score."""
    assembler = VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol=ROWS, numTrees=num_trees,
        maxDepth=max_depth, impurity="gini", seed=seed,
    )
    return Pipeline(stages=[*label_indexers(weighted), assembler, forest])


def forest_training_rows(features: DataFrame) -> DataFrame:
    """Feature rows with the raw overall score as the class label."""
    rows = complete_rows(features, ["bmi", "healthy_lifestyle_score"] + INDEXED_LABELS)
    return rows.withColumn("label", F.col("overall_health_score").cast("double"))


def fit_forest(weighted: DataFrame, seed: int = 42) -> PipelineModel:
    """The forest over distinct feature rows and their counts."""
    return forest_pipeline(weighted, seed).fit(forest_training_rows(weighted))


def forest_predictions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The predicted score of every training row; ``features`` may be counted rows."""
    return _per_training_row(model.transform(forest_training_rows(features)), ["id", "overall_health_score", "prediction"])
