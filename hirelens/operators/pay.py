"""What skills are worth in pay: a ridge regression solved on aggregated counts.

Postings are read once, to count how often any two terms (skills, or a skill and a level)
share a posting. These counts are the regression's normal equations. They are solved by
conjugate gradients, written as joins and sums, so neither the postings nor the
vocabulary ever have to fit into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import text as X
from hirelens.store import materialize

LEAST_SALARY = 1000  # lower figures are hourly
TOLERANCE = 1e-7  # of the error that is left, relative to that of the start


def _terms() -> Column:
    """A posting's skills, each once whatever its case and spelling, and its category and role as one level."""
    names = F.transform(X.canonicalize_skills("skills"), F.lower)
    skills = F.transform(X.distinct_present(names), lambda name: F.concat(F.lit("skill:"), name))
    return F.concat(F.coalesce(skills, F.array().cast("array<string>")), F.array(F.to_json(F.struct("category", "role_type"))))


def skill_pay_effect(silver: DataFrame) -> DataFrame:
    """Per country and skill the factor by which postings that ask for it pay more, other things equal.

    The logarithm of the salary midpoint is a free level of the posting's category and role plus
    an effect of each skill; the sum of squared errors and squared effects is least.
    """
    paid = silver.filter((F.col("salary_min") >= LEAST_SALARY) & (F.col("salary_max") >= LEAST_SALARY) & F.col("category").isNotNull())
    rows = paid.select("country", _terms().alias("terms"), F.log((F.col("salary_min") + F.col("salary_max")) / 2).alias("pay"))
    usual = rows.agg(F.avg("pay")).first()[0] or 0.0  # levels take up any constant
    is_skill = F.col("term").startswith("skill:")
    pairs = materialize(
        rows.select("country", "terms", F.explode("terms").alias("term")).select("country", "term", F.explode("terms").alias("other"))
        .groupBy("country", "term", "other").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n", F.col("n") + F.when(is_skill & (F.col("term") == F.col("other")), 1).otherwise(0)))
    own = pairs.filter("term = other").select("country", "term", F.col("n").alias("scale"))
    state = materialize(
        rows.select("country", "pay", F.explode("terms").alias("term")).groupBy("country", "term")
        .agg(F.sum(F.col("pay") - usual).alias("error"), F.count(F.lit(1)).alias("postings"))
        .join(own, ["country", "term"])
        .withColumn("effect", F.lit(0.0)).withColumn("step", F.col("error") / F.col("scale")))
    first = None
    while True:
        steps = state.select("country", F.col("term").alias("other"), "step")
        pull = pairs.join(steps, ["country", "other"]).groupBy("country", "term").agg(F.sum(F.col("n") * F.col("step")).alias("pull"))
        pulled = materialize(state.join(pull, ["country", "term"]))
        sums = pulled.agg(
            F.sum(F.expr("error * error / scale")).alias("left"), F.sum(F.expr("step * pull")).alias("along"),
            F.sum(F.expr("error * pull / scale")).alias("mixed"), F.sum(F.expr("pull * pull / scale")).alias("pulled")).first()
        first = first or sums.left
        if not sums.left or sums.left <= first * TOLERANCE ** 2:
            break
        size = sums.left / sums.along
        remaining = max(0.0, sums.left - 2 * size * sums.mixed + size * size * sums.pulled)
        state = (
            pulled.withColumn("effect", F.col("effect") + size * F.col("step"))
            .withColumn("error", F.col("error") - size * F.col("pull"))
            .withColumn("step", F.col("error") / F.col("scale") + remaining / sums.left * F.col("step")).drop("pull"))
    return state.filter(is_skill).select(
        "country", F.expr("substring(term, 7)").alias("skill"), "postings", F.exp("effect").alias("pay_factor"))
