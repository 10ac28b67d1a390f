"""Read, validate and repair the message topics."""
