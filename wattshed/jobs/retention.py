"""Retention policy enforcement for the stored topic log."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wattshed.operators.messages import is_expired
from wattshed.sources.store import Store
from wattshed.sources.tables import TOPIC_LOG
from wattshed.sources.topics import RETENTION


def apply_retention(
    store: Store, as_of: datetime, policies: Mapping[str, timedelta] = RETENTION
) -> DataFrame:
    """Delete expired messages from the topic log and return the remaining ones.

    The log is partitioned by topic and day, so only the partition containing each topic's cutoff is rewritten.
    """
    store.delete_rows(TOPIC_LOG, is_expired(policies, as_of))
    return store.read(TOPIC_LOG)
