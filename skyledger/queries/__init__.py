"""Entry points that run each job or analysis on a directory of input tables: ``query(spark, data_dir)``.

The input directory is never modified. Jobs write to a scratch lake in the cluster's shared directory and
return what they wrote. Default dates match the sample data, whose history ends on ``LAST_LOADED_DAY``.

Each ``*_sql`` module holds the DuckDB reference queries that the tests compare its sibling module against.
"""

from datetime import date

FIRST_LOADED_DAY = date(2023, 12, 18)
LAST_LOADED_DAY = date(2024, 2, 4)
FIRST_STAGED_DAY = date(2024, 2, 5)
LAST_STAGED_DAY = date(2024, 3, 3)
FIRST_DOCUMENT_DAY = date(2024, 3, 4)
LAST_DOCUMENT_DAY = date(2024, 3, 10)
