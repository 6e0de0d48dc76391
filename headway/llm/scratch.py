"""Intermediate tables in the shared checkpoint folder.

A table that several later steps read is written once as Parquet, so that the
steps share the work and a lost executor costs no recomputation of what came
before it.  Spark's shuffle files go as soon as the table is there, the table when
the session's JVM ends.  Python gets its rows in batches of bounded size meanwhile:
the JVM and each worker hold several batches at a time, outside the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.plans.workspace import run_folder

WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in a folder of its own, and read back."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = {key: spark.conf.get(key) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
