"""The named jobs.  Each public job is ``job(spark, tables) -> DataFrame`` over a folder of raw tables."""
