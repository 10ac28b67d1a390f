"""Statistical models for turnout, party choice and anomaly detection."""
