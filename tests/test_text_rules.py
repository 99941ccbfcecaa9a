"""Posting rules: worked edge cases, and the Spark columns against plain-Python statements over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.functions import replies as R
from hirelens.functions import text as X
from hirelens.sources.tables import read_table


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_salary_flag(spark):
    assert one_col(spark, ["1", "0", "true", "", " 1", None], X.salary_flag) == [True, False, False, False, False, None]


def test_created_date(spark):
    values = ["2026-04-01T08:00:00Z", "2026-04-01T23:30:00-05:00", "2026-04-01", "2026-04-01 08:00",
              "2026-04-01T08:00:00.123+0530", "2026-02-30T00:00:00Z", "2026-04-01Tjunk", "2026", "", None,
              "04/01/2026", "2026-04-01T24:00"]
    april = dt.date(2026, 4, 1)
    assert one_col(spark, values, X.created_date) == [april] * 5 + [None] * 7


def test_work_type(spark):
    values = ["Hybrid remote", "Remote or on-site", "100%remote", "not remote", "ONSITE", "our main office",
              "runs remotely", "", None, "wfh ok", "on\nsite"]
    assert one_col(spark, values, X.work_type) == [
        "hybrid", "remote", "remote", "remote", "on-site", "on-site", None, None, None, "remote", None]


@pytest.mark.parametrize("text,expected", [
    ("sql and PYTHON", ["Python", "SQL"]),
    ("JavaScript", ["JavaScript"]),
    ("ready to go", []),
    ("Go-live", ["Go"]),
    ("you will excel", ["Excel"]),
    ("C++ and C# tools", []),
    ("C++17", ["C++"]),
    ("SQL Server", ["SQL", "SQL Server"]),
    ("Azure Data Factory", ["Azure", "Azure Data Factory"]),
    ("GitHub Actions", ["GitHub Actions"]),
    ("Postgres on k8s", []),
    ("Google Cloud Platform", ["Google Cloud"]),
    ("my_sql", []),
    ("ſql and ıt", ["SQL"]),
])
def test_tag_skills_cases(spark, text, expected):
    assert one_col(spark, [text], X.tag_skills) == [expected]


@pytest.mark.parametrize("skills,text,expected", [
    (["Postgres", "k8s", "postgresql"], "Postgres on k8s", ["PostgreSQL", "Kubernetes"]),
    (["AWS"], "Amazon Web Services", ["AWS"]),
    (["SAS Viya", "SAS Studio"], "SAS", ["SAS"]),
    (["dbt", "Java"], "JavaScript", []),
    (["python", "Python"], "PYTHON", ["python"]),
    ([" Docker ", "", None], "docker", ["Docker"]),
    (["C++", "C#", "C"], "C++ tools", ["C++", "C"]),
    (["C++"], "C++17", []),
    (["Go"], "ready to go", ["Go"]),
    (["SQL"], "my_sql", ["SQL"]),
    (None, "SQL", []),
    (["a\\Eb"], "a\\Eb here", ["a\\Eb"]),
])
def test_clean_skills_cases(spark, skills, text, expected):
    df = spark.createDataFrame([(skills, text)], "s array<string>, t string")
    assert df.select(X.clean_skills("s", F.col("t"))).first()[0] == expected


def test_canonicalize_keeps_length_and_case(spark):
    df = spark.createDataFrame([(["python", "Python", " postgres ", None, "  "],)], "s array<string>")
    assert df.select(X.canonicalize_skills("s")).first()[0] == ["python", "Python", "PostgreSQL", None, ""]


@pytest.mark.parametrize("reply,expected", [
    ('Sure: ["SQL", 3, null] ["Go"]', ["SQL"]),
    ("[]", []),
    ("none", None),
    ('[["SQL"]]', None),
    ("['SQL']", None),
    ('["a[1]"]', None),
    ('```json\n["Python",\n "dbt"]\n```', ["Python", "dbt"]),
    (None, None),
])
def test_skills_reply_strings(spark, reply, expected):
    assert one_col(spark, [reply], R.skills_reply_strings) == [expected]


@pytest.mark.parametrize("reply,expected", [
    ("DevOps", "devops"), (' "devops" ', "devops"), ("`devops`", "devops"), ("devops.", "other"),
    ('" devops "', "other"), ("data engineering", "other"), ("", "other"), (None, None),
])
def test_role_label(spark, reply, expected):
    assert one_col(spark, [reply], R.role_label) == [expected]


def test_cleaning_is_idempotent(spark, data_root):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_postings")
    once = silver.withColumn("skills", X.clean_skills("skills", X.posting_text()))
    twice = once.select(X.clean_skills("skills", X.posting_text()).alias("again"), "skills")
    assert twice.filter(~F.col("again").eqNullSafe(F.col("skills"))).count() == 0
