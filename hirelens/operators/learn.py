"""Models learned from stored labels: role classification and salary estimation (Spark ML).

Features are hashed tokens of the posting's own fields, so the feature
space is fixed and nothing is collected to the driver; training runs as
distributed L-BFGS passes over the cached training rows.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.vocabulary import ROLE_TYPES

NUM_FEATURES = 1 << 16
ROWS_PER_PARTITION = 50_000  # while training; each takes about 4 KB there
_TOKEN = r"[\p{L}\p{N}]+"


def _tokens(col: str, prefix: str) -> F.Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(col), F.lit(""))), F.lit(_TOKEN), 0)
    return F.transform(words, lambda w: F.concat(F.lit(prefix), w))


def _title_bigrams(col: str = "title") -> F.Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(col), F.lit(""))), F.lit(_TOKEN), 0)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                       lambda i: F.concat(F.lit("tb:"), F.concat_ws("_", F.slice(words, i, 2))))


def _segment_tokens() -> list:
    category = F.coalesce(F.col("category"), F.lit(""))
    country = F.coalesce(F.col("country"), F.lit(""))
    return [F.array(F.concat(F.lit("cat:"), category)), F.array(F.concat(F.lit("cc:"), country)),
            F.array(F.concat(F.lit("seg:"), country, F.lit("/"), category))]


def posting_features(df: DataFrame) -> DataFrame:
    """Token bag of title, title bigrams, description and segment (role model)."""
    parts = [_tokens("title", "t:"), _title_bigrams(), _tokens("description", "d:"), *_segment_tokens()]
    return df.withColumn("tokens", F.concat(*parts))


def title_features(df: DataFrame) -> DataFrame:
    """Title words, bigrams, the whole lowercased title and segment (salary model).

    Salary levels follow the job title and the market; description words
    mostly add noise to a linear model.
    """
    whole = F.array(F.concat(F.lit("tt:"), F.lower(F.coalesce(F.col("title"), F.lit("")))))
    parts = [_tokens("title", "t:"), _title_bigrams(), whole, *_segment_tokens()]
    return df.withColumn("tokens", F.concat(*parts))


def holdout_flag(key: str = "job_id", fraction_in_five: int = 1) -> F.Column:
    """Deterministic holdout of about a fifth of rows, independent of their content."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(5)) < fraction_in_five


def _spread(postings: DataFrame) -> DataFrame:
    """``postings`` in partitions of bounded size: a small part of a compressed file can hold very many of them."""
    rows = postings.count()
    if rows <= ROWS_PER_PARTITION:
        return postings
    partitions = max(math.ceil(rows / ROWS_PER_PARTITION), postings.sparkSession.sparkContext.defaultParallelism)
    return postings.repartition(partitions, "job_id").sortWithinPartitions("job_id")


def _fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The fitted pipeline; training rows are cached only while it is fitted."""
    rows = rows.cache()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def role_classifier_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="role_type", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.002,
                           elasticNetParam=0.0, family="multinomial"),
    ])


def train_role_classifier(labelled: DataFrame):
    """Fit the role model on silver rows that carry a label."""
    known = labelled.filter(F.col("role_type").isin(ROLE_TYPES)).select(
        "job_id", "title", "description", "category", "country", "role_type")
    rows = posting_features(_spread(known)).select("tokens", "role_type")
    return _fitted(role_classifier_pipeline(), rows)


def predict_roles(model, postings: DataFrame) -> DataFrame:
    """job_id and one of the 16 labels for each posting."""
    indexer, *scorers = model.stages  # postings to predict have no label to index
    scored = PipelineModel(scorers).transform(posting_features(postings))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=list(indexer.labels))
    return to_label.transform(scored).select("job_id", F.col("predicted_role").alias("role_type"))


def role_type_classifier(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Label unclassified silver rows and bronze rows not yet in silver, without model calls."""
    model = train_role_classifier(silver.filter(F.col("role_type").isNotNull()))
    cols = ["job_id", "title", "description", "category", "country"]
    pending = silver.filter(F.col("role_type").isNull()).select(*cols).unionByName(
        bronze.join(silver.select("job_id"), "job_id", "left_anti").select(*cols))
    return predict_roles(model, pending)


def salary_training_rows(silver: DataFrame) -> DataFrame:
    """Complete, plausible, stated (not predicted) annual salaries."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    return silver.filter(F.col("category").isNotNull() & lo.isNotNull() & hi.isNotNull() & (lo >= 1000)
                         & (hi >= 1000) & (lo <= hi) & (F.col("salary_is_predicted") == F.lit(False))
                         ).withColumn("midpoint", (lo + hi) / 2)


def salary_pipeline() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        LinearRegression(featuresCol="features", labelCol="log_midpoint", maxIter=100, regParam=0.2,
                         elasticNetParam=0.0),
    ])


def train_salary_model(training: DataFrame):
    known = training.select("job_id", "title", "category", "country", "midpoint")
    rows = title_features(_spread(known)).withColumn(
        "log_midpoint", F.log(F.col("midpoint")))
    return _fitted(salary_pipeline(), rows.select("tokens", "log_midpoint"))


def predict_salaries(model, postings: DataFrame) -> DataFrame:
    scored = model.transform(title_features(postings))
    return scored.select("job_id", F.exp(F.col("prediction")).alias("estimated_midpoint"))


def salary_estimate(silver: DataFrame) -> DataFrame:
    """Estimated annual midpoint (local currency) for postings lacking a complete salary."""
    model = train_salary_model(salary_training_rows(silver))
    todo = silver.filter(F.col("category").isNotNull()
                         & (F.col("salary_min").isNull() | F.col("salary_max").isNull()))
    return predict_salaries(model, todo)
