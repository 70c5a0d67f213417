"""Jobs and reports, one module per dataset.

Each module offers DataFrame-level functions (``DataFrame -> DataFrame``) that
hold the logic, and job functions ``(spark, tables_dir, ...)`` that read the
landed tables, run the logic and, where the job publishes files, write them to
a lake and return what was written.
"""
