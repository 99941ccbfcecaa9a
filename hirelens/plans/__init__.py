"""Jobs that write: ingestion, the silver job, the daily gold job, repairs and schema evolution."""
