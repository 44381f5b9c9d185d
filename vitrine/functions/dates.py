"""Zone-free timestamp literals.

Staging timestamps carry no time zone.  A Python ``datetime`` literal becomes
a zone-aware Spark timestamp, and comparing the two depends on the session
time zone; these literals are zone-free, so cut-offs mean the same wall-clock
instant in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
