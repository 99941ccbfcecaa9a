"""Incremental silver job: every bronze posting silver lacks is typed, enriched and appended."""

import logging

from pyspark.sql import DataFrame

from hirelens.functions.dates import as_utc_timestamp
from hirelens.operators import silver as S
from hirelens.store import TableStore, materialize

log = logging.getLogger(__name__)


def transform_to_silver(store: TableStore, transformed_at, use_model_replies: bool = False) -> DataFrame:
    """Append the enriched rows of all unprocessed postings; returns the appended rows.

    One ``transformed_at`` stamps the whole run. With ``use_model_replies``
    the stored model answers are used where usable, keyword tagging
    otherwise. A second run finds nothing unprocessed and appends nothing.
    """
    store.create("silver_postings")
    ts = as_utc_timestamp(transformed_at)
    todo = S.unprocessed_postings(store.read("bronze_postings"), store.read("silver_postings"))
    if use_model_replies:
        rows = S.silver_rows_with_model(todo, store.read("model_replies"), ts)
    else:
        rows = S.silver_rows(todo, ts)
    rows = materialize(rows)
    store.append("silver_postings", rows)
    return rows


def rebuild_silver(store: TableStore, transformed_at) -> DataFrame:
    """Replace all of silver by what bronze and the model's stored answers give today; returns the new table.

    Readers see the old table until the new one is complete. Silver rows that bronze
    lacks can't be rebuilt: they go, and their number is logged.
    """
    bronze, silver = store.read("bronze_postings"), store.read("silver_postings")
    lost = silver.join(bronze.select("job_id"), "job_id", "left_anti").count()
    if lost:
        log.warning("%d silver rows have no bronze posting and are left out of the rebuilt table", lost)
    before = [row[0] for row in silver.select(store.day("silver_postings")).distinct().collect()]
    at = as_utc_timestamp(transformed_at)
    run = store.stage("silver_postings", S.rebuilt_silver(bronze, silver, store.read("model_replies"), at))
    after = [row[0] for row in store.staged("silver_postings", run).select("transform_date").distinct().collect()]
    store.publish({"silver_postings": (run, sorted({*before, *after}))})
    return store.read("silver_postings")
