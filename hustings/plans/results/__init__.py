"""Election results by candidate, location, demographic group and time."""
