"""Parsing of language-model replies and choice of the reply that counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import strip_space
from hirelens.vocabulary import ROLE_TYPES

# First shortest bracketed span, across lines.
_ARRAY_SPAN = r"(?s)\[.*?\]"


def skills_reply_strings(reply) -> Column:
    """String elements of the reply's first ``[...]`` span parsed as strict JSON.

    NULL when there is no span or it is not valid JSON (single quotes, a
    nested array cut at its first ``]``); ``[]`` gives an empty array.
    Numbers, nulls and other non-strings are dropped, order kept.
    """
    reply = F.col(reply) if isinstance(reply, str) else reply
    span = F.regexp_extract(reply, _ARRAY_SPAN, 0)
    values = F.try_variant_get(F.try_parse_json(span), "$", "array<variant>")
    strings = F.filter(values, lambda v: F.schema_of_variant(v) == F.lit("STRING"))
    return F.transform(strings, lambda v: F.variant_get(v, "$", "string"))


def normalized_role_reply(reply) -> Column:
    """Trim white space, lowercase, then trim quotes and backticks."""
    reply = F.col(reply) if isinstance(reply, str) else reply
    return F.btrim(F.lower(strip_space(reply)), F.lit("\"'`"))


def role_label(reply) -> Column:
    """One of the 16 labels; anything unlisted becomes 'other'. NULL reply gives NULL."""
    norm = normalized_role_reply(reply)
    return F.when(norm.isNull(), F.lit(None).cast("string")).when(norm.isin(ROLE_TYPES), norm).otherwise(F.lit("other"))


def chosen_replies(replies: DataFrame, task: str) -> DataFrame:
    """The reply that counts per job_id for one task: latest call, ties to the larger reply_id.

    A hash aggregation with map-side combine, so a posting called many times
    never forms one large group.
    """
    latest = F.max(F.struct("called_at", "reply_id", "status", "reply")).alias("latest")
    return (
        replies.filter(F.col("task") == F.lit(task))
        .groupBy("job_id")
        .agg(latest)
        .select("job_id", F.col("latest.status").alias("status"), F.col("latest.reply").alias("reply"))
    )
