"""Reports on raw ballots, before they are written to the ledger."""
