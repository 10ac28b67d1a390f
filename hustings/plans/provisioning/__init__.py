"""Election setup: table provisioning, candidate registration and the readiness check."""
