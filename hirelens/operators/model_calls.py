"""Batch language-model calls: one prompt per posting and task, replies kept as rows.

Calls run in ``mapInPandas``, one client per partition built by a
caller-supplied factory, so executors never share a connection. Replies are
returned in the shape of the ``model_replies`` table: append them once and
parse them with the reply operators, since re-running a lazy plan would call
the model again and could get another answer.

Rate limits: calls of one client are ``pause`` seconds apart. A client raises
:class:`RateLimited` with the advised wait. Waits up to ``max_wait`` seconds are
slept and the call retried, at most ``max_attempts`` times; a longer wait or the
last failure means the quota is gone, and the rest of that partition is reported
as 'quota' without calls, with the message that ended it.
"""

import datetime as _dt
import time
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import replies as R
from hirelens.schemas import MODEL_REPLIES
from hirelens.vocabulary import ROLE_TYPES


class RateLimited(Exception):
    def __init__(self, retry_after: float = 5.0):
        super().__init__(f"rate limited, retry after {retry_after}s")
        self.retry_after = retry_after


@dataclass
class CallPolicy:
    max_attempts: int = 8
    max_wait: float = 60.0
    pad: float = 0.5
    pause: float = 3.0


class StandInClient:
    """Answers without a model: no skills, and the role 'other'. For trying out jobs that need answers."""

    def complete(self, prompt: str) -> str:
        return "other" if prompt.startswith(ROLE_PROMPT[:20]) else "[]"


SKILLS_PROMPT = (
    "List the technical skills, tools, languages and technologies named in this job posting. "
    "Only include what is written in the text. Answer with a JSON array of strings and nothing else; "
    "answer [] if there are none.\n\nTitle: {title}\nDescription: {description}"
)

ROLE_PROMPT = (
    "Choose the one role type that fits this job posting from: {roles}. "
    "Answer with the label only, in lowercase.\n\nTitle: {title}\nDescription: {description}"
)


def prompts(postings: DataFrame, task: str) -> DataFrame:
    """job_id and the prompt text for ``task`` ('skills' or 'role'); NULL fields read as empty."""
    title = F.coalesce(F.col("title"), F.lit(""))
    description = F.coalesce(F.col("description"), F.lit(""))
    template = SKILLS_PROMPT if task == "skills" else ROLE_PROMPT.replace("{roles}", ", ".join(ROLE_TYPES))
    template = template.replace("{title}", "%s").replace("{description}", "%s")
    return postings.select("job_id", F.format_string(template, title, description).alias("prompt"))


def lacking_answers(bronze: DataFrame, silver: DataFrame, replies: DataFrame, backfill: bool = True) -> DataFrame:
    """``task``, ``job_id``, ``title`` and ``description`` for every answer that postings need and no call has given.

    Postings that silver lacks need skills and a role; with ``backfill``, silver rows
    without skills provenance or without a role need that answer too. An answer counts as given if
    the reply that counts can be used, so failed and unreadable ones are asked for again.
    """
    text = ["job_id", "title", "description"]
    new = bronze.join(silver.select("job_id"), "job_id", "left_anti").select(*text, F.array(F.lit("skills"), F.lit("role")).alias("tasks"))
    if backfill:
        open_tasks = F.array_compact(F.array(F.when(F.col("skills_source").isNull(), F.lit("skills")),
                                             F.when(F.col("role_type").isNull(), F.lit("role"))))
        new = new.unionByName(silver.filter("skills_source IS NULL OR role_type IS NULL").select(*text, open_tasks.alias("tasks")))
    skills = R.chosen_replies(replies, "skills").filter((F.col("status") == "ok") & R.skills_reply_strings("reply").isNotNull())
    roles = R.chosen_replies(replies, "role").filter((F.col("status") == "ok") & R.role_label("reply").isNotNull())
    given = skills.select("job_id", F.lit("skills").alias("task")).unionByName(roles.select("job_id", F.lit("role").alias("task")))
    return new.select(F.explode("tasks").alias("task"), *text).join(given, ["job_id", "task"], "left_anti")


def _call(client, prompt: str, policy: CallPolicy, sleep):
    for attempt in range(1, policy.max_attempts + 1):
        try:
            return "ok", client.complete(prompt)
        except RateLimited as limit:
            if limit.retry_after > policy.max_wait or attempt == policy.max_attempts:
                return "quota", str(limit)
            sleep(limit.retry_after + policy.pad)
        except Exception as error:  # any other failure is this posting's error, not the run's
            return "error", str(error)
    return "quota", "no attempt allowed"


def infer_replies(postings: DataFrame, task: str, client_factory, model: str, partitions: int = None,
                  policy: CallPolicy = None, sleep=time.sleep, called_at: _dt.datetime = None) -> DataFrame:
    """Call the model once per posting for ``task``; rows shaped like ``model_replies``.

    ``partitions`` bounds the number of concurrent clients (and so the share
    of a rate limit each one gets). ``called_at`` stamps all rows, by default each with its own time.
    ``reply_id`` is derived from the job id, task and call time.
    """
    policy = policy or CallPolicy()
    rows = prompts(postings, task)
    if partitions:
        rows = rows.repartition(partitions)

    def run(batches):
        client = client_factory()
        exhausted, called = None, False
        for batch in batches:
            out = []
            for job_id, prompt in zip(batch["job_id"], batch["prompt"]):
                if called and policy.pause and not exhausted:
                    sleep(policy.pause)
                asked_at = called_at or _dt.datetime.now(_dt.timezone.utc)
                status, reply = ("quota", exhausted) if exhausted else _call(client, prompt, policy, sleep)
                called = True
                if status == "quota":
                    exhausted = reply
                out.append((job_id, task, status, reply, asked_at, model))
            yield pd.DataFrame(out, columns=["job_id", "task", "status", "reply", "called_at", "model"])

    schema = "job_id string, task string, status string, reply string, called_at timestamp, model string"
    answered = rows.mapInPandas(run, schema)
    reply_id = F.xxhash64("job_id", "task", "called_at")
    return answered.select(reply_id.alias("reply_id"), *[f.name for f in MODEL_REPLIES.fields if f.name != "reply_id"])
