"""courtside: game-results analytics on Apache Spark.

Reads an archive of basketball game files (one CSV per league and month, re-delivered
and late rows included), cleans them, and computes scoring, attendance, schedule,
standings, rating and data-quality reports as Spark DataFrame plans.
"""

__version__ = "0.1.0"
