"""A Spark session with the settings the jobs are written for.

Adaptive execution re-plans on measured sizes (coalescing small shuffle
partitions, splitting skewed ones, broadcasting join sides that turn out
small); ANSI mode stays on, since every parse of stored text uses ``try_``
functions. Settings already given to the session (for example by
``spark-submit --conf``) take precedence over these defaults.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def get_session(app: str = "farebox", conf: Mapping[str, str] | None = None) -> SparkSession:
    """The active session as it is, or a new one with the defaults and ``conf`` applied.

    A default is applied only where the key is not configured already; ``conf``
    is applied as given.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    given = SparkConf()
    builder = SparkSession.builder.appName(app)
    for key, value in DEFAULTS.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
