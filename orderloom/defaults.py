"""Default reporting period for the built-in queries.

The current time is always passed as an argument so that runs are reproducible.
"""

from datetime import date, datetime

AS_OF = date(2024, 12, 31)
RUN_TIME = datetime(2025, 2, 1)
