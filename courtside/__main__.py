"""Command-line entry: publish the twelve reports from a folder of monthly game files.

    spark-submit --py-files courtside.zip -m courtside --input <games folder> --output <reports folder>
    python -m courtside --input data/ --output out/ [--mode overwrite] [--resume]

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever the launcher configures.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from courtside.plans import publish
from courtside.sources.csv_files import read_game_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of monthly game CSV files")
    parser.add_argument("--output", required=True, help="folder for the report folders and the summary")
    parser.add_argument("--mode", default=None, help="save mode for existing folders (default: refuse)")
    parser.add_argument("--resume", action="store_true", help="keep complete report folders of a stopped run")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("courtside-reports").getOrCreate()
    raw = read_game_files(spark, args.input)
    counts = publish.run_all_reports(spark, raw, args.output, mode=args.mode, resume=args.resume)
    for row in counts.collect():
        print(f"{row.report}\t{row.rows_written}")


if __name__ == "__main__":
    main()
