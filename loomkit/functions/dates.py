"""Report dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_date(as_of: str | dt.date | None = None) -> Column:
    """The day before the run day ``as_of``; today's date when ``as_of`` is None.

    Reports carry this date as a label; it filters nothing.
    """
    run_day = F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)))
    return F.date_sub(run_day, 1)
