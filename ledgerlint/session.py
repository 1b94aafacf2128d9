"""Building a Spark session with the settings the jobs are designed for.

On a cluster the session comes from the platform; these settings are the ones to
ask for: adaptive execution (coalescing small shuffle partitions and splitting
skewed join partitions), a shuffle partition count sized to the data, and a
shared ``spark.checkpoint.dir`` for written tables and streaming checkpoints.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "ledgerlint",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings.

    ``spark.checkpoint.dir`` is kept when the environment already names one. It is
    a static setting, so only when it is unset (a laptop, a test) is the session
    started again with a fresh local folder.
    """
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})

    def start(settings: dict[str, str]) -> SparkSession:
        builder = SparkSession.builder.master(master).appName(app_name)
        for k, v in settings.items():
            builder = builder.config(k, v)
        return builder.getOrCreate()

    spark = start(conf)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.stop()
        spark = start({**conf, "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerlint-")})
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark
