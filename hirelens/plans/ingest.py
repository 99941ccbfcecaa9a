"""Daily ingestion: the search API's answers to landed pages, and these to bronze, first arrival winning, idempotently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources import api
from hirelens.sources import pages as P
from hirelens.store import TableStore, materialize


def quarantine_rows(pages: DataFrame) -> DataFrame:
    """Rejected pages and results with the rule they broke, stamped with the page's fetch time."""
    rejected = P.check_constraints(pages).filter(F.col("severity") == "reject")
    fetched = pages.select("page_id", "fetched_at")
    return rejected.join(fetched, "page_id", "left")


def new_quarantine_rows(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejects that the quarantine lacks; a rejected page has no position, which counts as equal."""
    rejected, held = quarantine_rows(pages).alias("r"), stored.alias("s")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("page_id", "position", "rule")]
    return rejected.join(held, same, "left_anti")


def new_bronze_rows(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """First valid occurrence of each id in the pages, minus ids bronze already holds."""
    first = P.dedupe_first_wins(pages)
    return first.join(bronze.select("job_id"), "job_id", "left_anti").select(*P.BRONZE_COLUMNS)


def ingest_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Validate, flatten and append unseen postings to bronze; returns the appended rows.

    The appended rows are materialized before the append, so the returned
    frame is exactly what was written, and a rerun on the same pages finds
    every id already in bronze and appends nothing.
    """
    for name in ("bronze_postings", "ingest_quarantine"):
        store.create(name)
    store.append("ingest_quarantine", materialize(new_quarantine_rows(pages, store.read("ingest_quarantine"))))
    rows = materialize(new_bronze_rows(pages, store.read("bronze_postings")))
    store.append("bronze_postings", rows)
    return rows


def land_pages(store: TableStore, answers: DataFrame) -> tuple:
    """Append the pages of complete answers that ``job_pages`` lacks.

    Returns all pages the runs got, failed ones included, and the appended ones.
    ``answers`` is read once, so a live source sends each request once.
    """
    store.create("job_pages")
    pages = materialize(api.pages_of_runs(answers))
    landed = materialize(api.complete_pages(pages).join(store.read("job_pages").select("page_id"), "page_id", "left_anti"))
    store.append("job_pages", landed)
    return pages, landed


def fetch_and_ingest(store: TableStore, answers: DataFrame) -> DataFrame:
    """Land the pages of the answered requests and append every posting bronze lacks; returns the appended rows.

    A run's first failed answer and the results that break a rule go to the
    quarantine. Pages landed earlier by other runs take no part. Running it
    again on the same answers lands, quarantines and appends nothing, and
    completes a run that was stopped midway.
    """
    pages, _ = land_pages(store, answers)
    return ingest_pages(store, pages)
