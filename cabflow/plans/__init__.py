"""Jobs built from the sources, operators and sinks.

Every module pairs DataFrame-level functions (the logic) with ``*(spark, tables_dir)``
entry functions that read the raw tables under ``tables_dir`` and run the job.
"""
