"""Sessionization: group each key's events up to an end marker, seeding each session with the key's stored event."""
