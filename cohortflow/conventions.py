"""Constants for the custody records and the downstream population model."""

from datetime import date

# Sentinel values in the source records.
IN_CUSTODY = "IN CUSTODY"
RELEASED_STATUSES = ("RELEASED", "DISCHARGED")
NO_OFFENCE = "NO CRIME RECORD AVAIL"
NONE = "NONE"
LIFE = "LIFE"

# Placeholder release date for life sentences.
LIFE_RELEASE = date(2222, 2, 22)

# Charge slots per record, and felony classes from most to least serious.
SLOTS = (1, 2, 3, 4)
CLASSES = ("A1", "A2", "B", "C", "D", "E", "U")

# Date ranges of the extract. A time step is a month index, with January 2000 = 1.
BASE_YEAR = 2000
YEARS = range(2000, 2021)
RECENT_YEARS = range(2016, 2021)
LATER_ERA_START = date(2010, 1, 1)
SNAPSHOT_DAY = date(2021, 2, 28)
SNAPSHOT_STEP = 254
MODEL_START_STEP = 252

# The model caps length of stay at 30 years.
CAP_MONTHS = 360
CAP_DAYS = 10950

# Recidivism rate, and the distribution of returns as (months since release, share) pairs.
RETURN_RATE = 0.43
RETURN_SHARES = ((12, 0.5), (24, 0.34), (36, 0.17))

# Compartments of the population model.
PRE_TRIAL = "pre-trial"
PRISON = "prison"
RELEASE = "release"
RELEASE_FULL = "release_full"


def get_time_steps(years: range) -> range:
    """Return the month indexes covered by a range of calendar years."""
    return range(12 * (years[0] - BASE_YEAR) + 1, 12 * (years[-1] + 1 - BASE_YEAR) + 1)
