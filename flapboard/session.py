"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "flapboard",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An ingestion batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a restarted stream reuse those classes; no job here adds jars to its session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` take precedence over the defaults."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in settings.items():
                if not _setting_ref_counts[spark, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _setting_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
