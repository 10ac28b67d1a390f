"""Audit checks that flag suspicious votes and registrations."""
