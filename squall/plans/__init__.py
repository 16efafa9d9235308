"""End-to-end jobs: each takes a session and the folder of landed tables and returns a DataFrame.

``sql/`` holds reference SQL for the jobs whose result plain SQL can state,
one file per job, used by the test suite to check the Spark plans.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
