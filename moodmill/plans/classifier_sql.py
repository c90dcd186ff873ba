"""DuckDB SQL equivalents of the queries in `moodmill.plans.classifier` that do not train a model."""

from moodmill.plans.loading_sql import LOAD_RAW_EXPORT

MODEL_JOB_FAILED_RECORDS = (
    f"SELECT *, 'null_text' AS error FROM ({LOAD_RAW_EXPORT}) WHERE c4 IS NULL"
)
