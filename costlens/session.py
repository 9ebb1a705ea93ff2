"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def local_session(cores: int | str = "*", app: str = "costlens", **conf: str) -> SparkSession:
    """A local session with settings sized for one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**_LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a private folder is created
    and registered; a cluster session without the setting is an error, since
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and written tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for what later applications read again.

    Spark gives each application a checkpoint folder of its own below the
    configured one; tables and stream progress stand beside those, so a
    restarted job finds them. Without the setting they last as long as the
    local session's private folder.
    """
    work = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return f"{configured.rstrip('/')}/costlens" if configured else work


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: ``costlens.output.dir`` or a folder in the lasting dir."""
    configured = spark.conf.get("costlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return lasting_dir(spark) + "/tables"
