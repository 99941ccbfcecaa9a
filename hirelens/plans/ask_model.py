"""Ask the language model for the answers that postings lack, and keep every call as a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import as_utc_timestamp
from hirelens.operators import model_calls as M
from hirelens.schemas import MODEL_REPLIES
from hirelens.store import TableStore, materialize


def infer_replies(store: TableStore, called_at, client_factory=M.StandInClient, model: str = "stand-in",
                  policy: M.CallPolicy = None, partitions: int = None, backfill: bool = True) -> DataFrame:
    """Call the model once for each lacking answer and append the replies; returns the appended rows.

    What is asked follows from the tables alone (see
    :func:`~hirelens.operators.model_calls.lacking_answers`), so a run that was stopped or whose
    quota ended is completed by the next one, and a run after a complete one makes no call.
    ``partitions`` is the number of clients that call at the same time; with a real model's
    rate limit, one. Without ``policy`` the stand-in answers without a pause.
    """
    if policy is None:
        policy = M.CallPolicy(pause=0.0) if client_factory is M.StandInClient else M.CallPolicy()
    at = as_utc_timestamp(called_at)
    for name in ("silver_postings", "model_replies"):
        store.create(name)
    stored = store.read("model_replies")
    lacking = materialize(M.lacking_answers(store.read("bronze_postings"), store.read("silver_postings"), stored, backfill))
    calls = [M.infer_replies(lacking.filter(F.col("task") == task), task, client_factory, model, partitions, policy, called_at=at)
             for task in ("skills", "role")]
    # The calls are made here, once; what follows reads their stored replies.
    answered = materialize(calls[0].unionByName(calls[1]))
    last = stored.agg(F.max("reply_id")).first()[0] or 0
    rows = materialize(answered.withColumn("reply_id", F.monotonically_increasing_id() + F.lit(last + 1)).select(*MODEL_REPLIES.fieldNames()))
    store.append("model_replies", rows)
    return rows
