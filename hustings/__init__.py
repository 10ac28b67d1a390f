"""Register voters, record ballots, tally live and audit an election with PySpark."""
