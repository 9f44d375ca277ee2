"""Structured Streaming versions of the reports, fed by arriving game-file deliveries."""
