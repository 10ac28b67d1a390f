"""Approximate queries that use sketches and samples where exact results would require a large shuffle."""
