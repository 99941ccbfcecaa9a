"""The search API: one run's requests as a Spark data source, and answers turned into pages.

``spark.read.format("job_search")`` sends the requests of one run one after
another, as the API's limits ask for, and gives each answer as it came (the shape of
``api_responses``). A run ends with its first failed answer. The HTTP layer is
injected: option ``transport`` names a callable ``module:function`` taking
``(country, category, page)`` and returning ``(http_status, body)``, the body as text.

Reading the source again sends the requests again: store the answers first.
"""

import datetime as _dt
import importlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hirelens.functions.dates import as_date
from hirelens.schemas import API_RESPONSES, JOB_PAGES
from hirelens.vocabulary import CATEGORIES, COUNTRIES

_BODY = T.StructType([JOB_PAGES["results"]])


def _is_complete(status: int, body: str) -> bool:
    try:
        return status == 200 and isinstance(json.loads(body).get("results"), list)
    except (TypeError, ValueError, AttributeError):
        return False


class JobSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.run_date = as_date(options["run_date"])
        countries = options.get("countries", ",".join(COUNTRIES)).split(",")
        categories = options.get("categories", ",".join(CATEGORIES)).split(",")
        pages = range(1, int(options.get("pages", "1")) + 1)
        self.requests = [(c, k, p) for c in countries for k in categories for p in pages]
        self.transport = options["transport"]

    def partitions(self):
        return [InputPartition(0)]

    def read(self, partition: InputPartition):
        module, _, name = self.transport.partition(":")
        fetch = getattr(importlib.import_module(module), name)
        last_id = 0
        for country, category, page in self.requests:
            status, body = fetch(country, category, page)
            now = _dt.datetime.now(_dt.timezone.utc)
            last_id = max(last_id + 1, int(now.timestamp() * 1_000_000))
            yield last_id, self.run_date, country, category, page, now, status, body
            if not _is_complete(status, body):
                return


class JobSearchDataSource(DataSource):
    @classmethod
    def name(cls):
        return "job_search"

    def schema(self):
        return API_RESPONSES

    def reader(self, schema):
        return JobSearchReader(self.options)


def request_pages(spark, transport: str, run_date, countries=None, categories=None, pages: int = 1) -> DataFrame:
    """The answers to one run's requests, shaped like ``api_responses``."""
    spark.dataSource.register(JobSearchDataSource)
    reader = spark.read.format("job_search").option("transport", transport).option("pages", str(pages))
    reader = reader.option("run_date", str(run_date))
    if countries:
        reader = reader.option("countries", ",".join(countries))
    if categories:
        reader = reader.option("categories", ",".join(categories))
    return reader.load()


def _results() -> Column:
    """The answer's postings; NULL unless the whole body is valid JSON, so a body that was cut short gives none."""
    valid = (F.col("http_status") == 200) & F.try_parse_json("body").isNotNull()
    return F.when(valid, F.from_json("body", _BODY)["results"])


def pages_of_runs(answers: DataFrame) -> DataFrame:
    """``job_pages`` rows for the answers that each run got, its first failed one last and with NULL results.

    Recorded answers to requests that a run sent no more are left out. Only
    the time of the first failure is gathered per run, not its answers.
    """
    pages = answers.select(
        "run_date", F.col("response_id").alias("page_id"), "country", "category", "page_number",
        F.col("responded_at").alias("fetched_at"), "http_status", _results().alias("results"))
    moment = F.struct("fetched_at", "page_id")
    ends = pages.filter(F.col("results").isNull()).groupBy("run_date").agg(F.min(moment).alias("end"))
    return (pages.join(ends, "run_date", "left").filter(F.col("end").isNull() | (moment <= F.col("end")))
            .select(*JOB_PAGES.fieldNames()))


def complete_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("results").isNotNull())
