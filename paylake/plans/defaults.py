"""Default parameters of the jobs: the business day the reports are run for,
and the split points used by the comparison reports. Every job takes these as
keyword arguments; the defaults sit at the end of the loaded quarter."""

from datetime import date, datetime

AS_OF = date(2026, 3, 31)
AS_OF_TS = datetime(2026, 4, 1, 0, 0, 0)
SPLIT_TS = datetime(2026, 3, 1, 0, 0, 0)
CUTOFF_DATE = date(2026, 3, 15)
FEE_DAY = date(2026, 3, 15)
WEEK_END = date(2026, 3, 30)
FORECAST_FROM = date(2026, 3, 18)
HOURLY_AS_OF = datetime(2026, 3, 31, 0, 0, 0)
LOAD_SINCE = datetime(2026, 3, 25, 0, 0, 0)
RUN_ID = "daily-2026-03-31"
