"""Spark settings the jobs are designed for, and a session builder that applies them.

The plans rely on adaptive execution: shuffles start with many partitions and
AQE coalesces them to ``advisoryPartitionSizeInBytes`` at run time, splits
skewed join partitions, and turns a join into a broadcast only when the
measured size of one side is under the threshold. Scans read splits of
``maxPartitionBytes``. Sessions are pinned to UTC, although every instant the
jobs handle is zone-less.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BASE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
}

# For a large cluster: many initial shuffle partitions (AQE merges small ones),
# 256 MiB target partitions and scan splits.
CLUSTER_SETTINGS = {
    **BASE_SETTINGS,
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
}


def build_session(app_name: str = "voxtally", master: str | None = None, cluster: bool = False, **overrides: str):
    """A session with the recommended settings; ``overrides`` win (dots as '__' in names)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_SETTINGS if cluster else BASE_SETTINGS)
    settings.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``voxtally`` importable in the Python workers of this application.

    Python workers start without the driver's import path, so before a job runs
    Python tasks (``mapInPandas``) the package is zipped once per application into
    the shared checkpoint folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    from voxtally.sources.storage import hadoop_fs, new_run_dir

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("voxtally", os.path.relpath(full, package_dir)))
    target = f"{new_run_dir(spark, 'pyfiles')}/voxtally.zip"
    fs, path = hadoop_fs(spark, target)
    out = fs.create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
