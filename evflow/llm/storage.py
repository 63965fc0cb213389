"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: a lost executor never makes finished work
run again. Spark deletes the folder when the session's file system closes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from evflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def shared_object(spark: SparkSession, thing) -> Callable:
    """Send an object of this package to the Python workers.

    Its class travels along, so workers don't need the package. Returns a
    function that gives the object, made once in each worker.
    """
    box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(thing)})

    def get():
        if "object" not in box.value:
            box.value["object"] = pickle.loads(box.value["pickled"])
        return box.value["object"]

    return get
