"""Voter roll maintenance: changes, exports, history and data quality."""
