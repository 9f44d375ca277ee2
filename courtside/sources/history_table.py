"""A table of all versions of the delivered game rows, each with the time it was valid.

Every load adds a folder with the versions of the files it touched, and then a folder that lists the deliveries
known of these files. Readers take a file's versions from the newest load that lists it, so a load counts as a whole or
not at all. When a file is delivered again, only its own versions are written anew: those of rows that are gone are
closed, and a delivery that arrives late finds its place between the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources.storage import checkpoint_root, committed_folders, short_list
from courtside.sources.tables import GAME_FILE_SCHEMA, RAW_GAMES_SCHEMA

CONTENT = GAME_FILE_SCHEMA.fieldNames()
_FILE, _TIME = RAW_GAMES_SCHEMA["source_file"], RAW_GAMES_SCHEMA["loaded_at"].dataType
VERSIONS_SCHEMA = T.StructType([
    *GAME_FILE_SCHEMA.fields, _FILE, T.StructField("valid_from", _TIME), T.StructField("valid_to", _TIME),
])
_LOAD = T.StructField("load", T.IntegerType())
_TIMES = T.StructField("times", T.ArrayType(_TIME))
_LISTED = T.StructType([_FILE, _TIMES, _LOAD])


def _known(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """``source_file, times, load``: each file's deliveries and the newest load that lists them; the number of loads."""
    loads = committed_folders(spark, f"{path}/deliveries")
    if not loads:
        return spark.createDataFrame([], _LISTED), 0
    every = spark.read.schema(_LISTED).option("basePath", f"{path}/deliveries").parquet(*[f"{path}/deliveries/{x}" for x in loads])
    newest = every.groupBy("source_file").agg(F.max_by("times", "load").alias("times"), F.max("load").alias("load"))
    return newest, max(int(x.partition("=")[2]) for x in loads)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The versions of all loads that count, each with its ``load``."""
    schema = T.StructType([*VERSIONS_SCHEMA.fields, _LOAD])
    loads = committed_folders(spark, f"{path}/deliveries")
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/versions").parquet(*[f"{path}/versions/{x}" for x in loads])


def row_versions(rows: DataFrame) -> DataFrame:
    """One row for each unbroken run of deliveries of a file that hold the same content.

    ``rows`` has content, ``source_file``, ``held``, a list of deliveries with it, and ``times``, all deliveries of the file.
    """
    timed = rows.groupBy("source_file", *CONTENT).agg(
        F.array_distinct(F.flatten(F.collect_set("held"))).alias("held"), F.array_sort(F.first("times")).alias("times")
    )
    begins = F.filter("times", lambda t, i: F.array_contains("held", t) & (
        (i == 0) | ~F.array_contains("held", F.get("times", i - 1))
    ))
    gone = F.array_except("times", "held")
    runs = timed.select("source_file", *CONTENT, gone.alias("gone"), F.explode(begins).alias("valid_from"))
    ends = F.array_min(F.filter("gone", lambda t: t > F.col("valid_from")))
    return runs.select(*CONTENT, "source_file", "valid_from", ends.alias("valid_to"))


def load_versions(spark: SparkSession, landing: DataFrame, path: str) -> int:
    """Apply all landed deliveries that the table lacks; returns the number of files they belong to.

    Deliveries may land in any order and more than once. Only files with something new are read and written.
    """
    checkpoint_root(spark)
    known, loads = _known(spark, path)
    arrived = landing.groupBy("source_file").agg(F.collect_set("loaded_at").alias("landed"))
    both = arrived.join(known, "source_file", "left").withColumn("times", F.coalesce("times", F.array().cast(_TIMES.dataType)))
    pending = both.select(
        "source_file", "load", F.col("times").alias("before"), F.array_except("landed", "times").alias("new"),
        F.array_union("times", "landed").alias("times"),
    ).where(F.size("new") > 0).checkpoint()
    files = pending.count()
    if files:
        # Only the time of the new deliveries is read again, and rows are brought together by file once, for all that follows.
        first, last = pending.select(F.explode("new").alias("t")).agg(F.min("t"), F.max("t")).first()
        span = F.col("loaded_at").between(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first, last)])
        fresh = landing.where(span).join(pending.select("source_file", "new", "times"), "source_file").where(
            F.array_contains("new", F.col("loaded_at"))
        )
        # A stored version stands for the deliveries of its time that were known then.
        valid = (lambda t: (t >= F.col("valid_from")) & F.coalesce(t < F.col("valid_to"), F.lit(True)))
        again = short_list(pending.where("load is not null").select("source_file", "load", "before", "times"))
        stored = _stored(spark, path).join(again, ["source_file", "load"])
        rows = fresh.select("source_file", *CONTENT, F.array("loaded_at").alias("held"), "times").unionByName(
            stored.select("source_file", *CONTENT, F.filter("before", valid).alias("held"), "times")
        )
        # A load that stopped halfway may have left rows under the next number.
        load = f"load={max([loads, *(int(x.partition('=')[2]) for x in committed_folders(spark, f'{path}/versions'))]) + 1}"
        row_versions(rows).write.parquet(f"{path}/versions/{load}")
        pending.select("source_file", "times").write.parquet(f"{path}/deliveries/{load}")
    return files


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions: the fields of the row, ``source_file``, ``valid_from`` and ``valid_to`` (null while valid)."""
    loads = committed_folders(spark, f"{path}/deliveries")
    if not loads:
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    listed = spark.read.schema(_LISTED).option("basePath", f"{path}/deliveries").parquet(*[f"{path}/deliveries/{x}" for x in loads])
    replaced = listed.select("source_file", "load").join(_known(spark, path)[0], ["source_file", "load"], "left_anti")
    return _stored(spark, path).join(short_list(replaced), ["source_file", "load"], "left_anti").select(*VERSIONS_SCHEMA.fieldNames())


def rows_as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The archive's rows as they stood at ``moment`` (``2021-11-30 12:00:00``)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
