"""Data quality checks written as full SQL statements, which can query and join any tables in the session."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import to_utc, timestamp_lit
from wattshed.operators.quality import QUERY_ERRORS, summarize_error
from wattshed.sources.frames import create_local_df
from wattshed.sources.store import Store
from wattshed.sources.tables import STATEMENT_REPORTS

DEFAULT_CHECK_STATEMENTS = (
    "SELECT count(*) FROM raw.sensor_readings WHERE time > :as_of - INTERVAL 1 HOUR",
    "SELECT count(*) FROM raw.sensor_readings WHERE time > :as_of - INTERVAL 1 HOUR AND quality_flag > 0",
)
CHECK_RESULT_SCHEMA = (
    "check_name string, result array<bigint>, failed boolean, error string"
)


def run_sql_checks(
    store: Store, statements: Sequence[str], as_of: datetime
) -> DataFrame:
    """Store and return each statement's first row cast to bigint (null if there are no rows), or its error.

    Statements may use the ``:as_of`` parameter. A failing statement does not affect the others.
    """

    def run_check(statement: str) -> tuple:
        try:
            df = store.spark.sql(statement, {"as_of": to_utc(as_of)})
            column_names = [f"value_{i}" for i in range(len(df.columns))]
            first_row = (
                df.toDF(*column_names)
                .select(*(F.col(name).cast("bigint") for name in column_names))
                .first()
            )
        except QUERY_ERRORS as error:
            return None, True, summarize_error(error)
        return first_row and list(first_row), False, None

    results = [
        (f"check_{i}", *run_check(statement)) for i, statement in enumerate(statements)
    ]
    report_df = create_local_df(store.spark, results, CHECK_RESULT_SCHEMA)
    store.upsert(STATEMENT_REPORTS, report_df.withColumn("as_of", timestamp_lit(as_of)))
    return report_df
