"""Merge a change feed into the station registry and its history table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from wattshed.operators.ranking import first_per_key
from wattshed.operators.series import Series
from wattshed.sources.folders import materialize
from wattshed.sources.store import Store
from wattshed.sources.tables import (
    REJECTED_STATION_UPDATES,
    REJECTED_STATION_VERSIONS,
    STATION_HISTORY,
    STATION_REGISTRY,
    STATION_VERSIONS,
)
