"""Jobs: compositions of operators over a folder of tables.

Every job function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that persist state write under the session's shared checkpoint folder.
"""
