"""Ready-to-run jobs.

Every job is a function ``job(spark, data_dir, ...) -> DataFrame`` that reads
the stored feeds of ``data_dir`` and returns its result lazily, so callers
can write it, show it or compose it further.
"""
