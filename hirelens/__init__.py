"""hirelens: job-posting analytics on Spark.

Landed search-API pages become a deduplicated bronze table, bronze becomes a
typed and enriched silver table (work arrangement, skills, role), and silver
feeds four daily gold snapshot tables (demand, salary, skill frequency and
skill frequency per technical role) plus serving views, repairs, quality
reports and streaming variants of the ingestion and enrichment jobs.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst prunes, pushes down and plans the work.
"""

__all__ = ["schemas"]
