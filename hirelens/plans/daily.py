"""The whole daily chain for one day: pages to bronze, bronze to silver, silver to gold, with or without a model."""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.dates import as_date, utc_day_range
from hirelens.operators.model_calls import StandInClient
from hirelens.plans.ask_model import infer_replies
from hirelens.plans.gold_job import build_gold_snapshot
from hirelens.plans.ingest import ingest_pages, land_pages
from hirelens.plans.silver_job import transform_to_silver
from hirelens.schemas import SNAPSHOT_TABLES
from hirelens.store import TableStore

STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())])


def daily_refresh(store: TableStore, run_date, transform_time=(6, 30), aggregate_time=(7, 0)) -> DataFrame:
    """Ingest the pages fetched on ``run_date``, transform new postings, build the day's gold.

    Rerunning the same day appends nothing to bronze or silver and rewrites
    the same gold rows.
    """
    day = as_date(run_date)
    pages = store.read("job_pages").filter(utc_day_range("fetched_at", day))
    bronze_rows = ingest_pages(store, pages).count()
    silver_rows = transform_to_silver(store, _at(day, transform_time)).count()
    return _report(store, [("bronze", bronze_rows), ("silver", silver_rows)], day, aggregate_time)


def daily_run_with_model(store: TableStore, answers: DataFrame, run_date, client_factory=StandInClient, ask_time=(6, 15),
                         transform_time=(6, 30), aggregate_time=(7, 0), **calls) -> DataFrame:
    """One day from the search API's ``answers`` to the snapshots, with the model's skills and roles.

    Every stage works out what is left to do from the stored tables, and the four
    snapshots appear together. So a run that was stopped midway is completed by running it again, and
    a rerun of a complete day appends nothing and writes the same snapshot rows.
    ``calls`` are passed on to :func:`~hirelens.plans.ask_model.infer_replies`.
    """
    day = as_date(run_date)
    pages, landed = land_pages(store, answers.filter(F.col("run_date") == F.lit(day)))
    stages = [("pages", landed.count()), ("bronze", ingest_pages(store, pages).count())]
    replies = infer_replies(store, _at(day, ask_time), client_factory, backfill=False, **calls)
    stages.append(("replies", replies.count()))
    stages.append(("silver", transform_to_silver(store, _at(day, transform_time), use_model_replies=True).count()))
    return _report(store, stages, day, aggregate_time)


def _at(day: _dt.date, time: tuple) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, *time, tzinfo=_dt.timezone.utc)


def _report(store: TableStore, stages: list, day: _dt.date, aggregate_time: tuple) -> DataFrame:
    """Build the day's snapshots; their row counts follow those of the earlier stages."""
    written = {r["table_name"]: r["rows_written"] for r in build_gold_snapshot(store, day, _at(day, aggregate_time)).collect()}
    return store.spark.createDataFrame(stages + [(t, written[t]) for t in SNAPSHOT_TABLES], STAGE_SCHEMA)
