"""JSON serialization and deserialization of messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from wattshed.functions.columns import ColumnOrName
from wattshed.functions.numbers import finite_or_null

# Timestamps are ISO-8601 in UTC with microseconds and a numeric offset. Null fields are included.
MESSAGE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def to_json_message(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a JSON object. JSON has no NaN or infinity, so these become null."""
    fields = [
        (
            finite_or_null(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else F.col(field.name)
        )
        for field in schema
    ]
    return F.to_json(F.struct(*fields), MESSAGE_JSON_OPTIONS)


def from_json_message(payload: ColumnOrName, schema: str) -> Column:
    """Deserialize a payload written by :func:`to_json_message`. Not intended for external messages."""
    return F.from_json(payload, schema, MESSAGE_JSON_OPTIONS)
