"""Column expressions for votes, parties and voters, shared across reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hustings.functions.times import age_in_years
from hustings.schemas import PARTIES

# The first day of voting and the default reference date for reports.
ELECTION_DAY = date(2024, 3, 12)
VOTING_AGE = 18

OTHER_PARTY = "other"
PARTY_GROUPS = (*PARTIES, OTHER_PARTY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value`` over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def party_group(party_col: str = "party_affiliation") -> Column:
    """Return the party if it is in ``PARTIES``; map any other value, including null, to ``OTHER_PARTY``."""
    return when(col(party_col).isin(*PARTIES), col(party_col)).otherwise(OTHER_PARTY)


def age_on(as_of: date) -> Column:
    """Return a voter's age in completed years on the given date."""
    return age_in_years("date_of_birth", lit(as_of.isoformat()).cast("date"))
