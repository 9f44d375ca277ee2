"""Finding the directory team that a misspelt name stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import folded_name
from courtside.operators.edit_distance import texts_within_edits

# Typing errors within which a directory name counts as a candidate.
MAX_EDITS = 2


def likely_team_names(typed_names: DataFrame, team_dir: DataFrame) -> DataFrame:
    """The closest directory name of every distinct ``typed_name``, and how many names come close.

    Names are compared without outer white space and with case folded. ``team_name`` is null if no name, or more than one, is
    closest; ``edits`` is null and ``candidates`` 0 if none is within reach.
    """
    typed = typed_names.select("typed_name").where("typed_name is not null").distinct().withColumn(
        "typed", folded_name("typed_name")
    )
    directory = team_dir.select("team_name").where("team_name is not null").distinct().withColumn(
        "known", folded_name("team_name")
    )
    near = texts_within_edits(typed.select("typed"), directory.select("known"), MAX_EDITS).join(directory, "known")
    # First by distance: the names that share it, then the closest of these levels.
    levels = near.groupBy("typed", "edits").agg(
        F.count("*").alias("names"), F.min("team_name").alias("team_name")
    )
    best = levels.groupBy("typed").agg(
        F.min(F.struct("edits", "names", "team_name")).alias("best"), F.sum("names").alias("candidates")
    )
    return typed.join(best, "typed", "left").select(
        "typed_name", F.when(F.col("best.names") == 1, F.col("best.team_name")).alias("team_name"),
        "best.edits", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )
