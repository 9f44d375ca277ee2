"""Report and analysis plans over the game archive.

Each plan is a pure ``DataFrame -> DataFrame`` function of the tables it reads, plus a
``*_job(spark, tables_dir)`` function that binds those tables from an archive folder.
"""
