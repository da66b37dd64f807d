"""Sentinel values for missing data, used throughout the warehouse."""

UNKNOWN_TEXT = "n.a."
UNKNOWN_MEMBER_ID = -1
UNKNOWN_DATE = "1900-01-01"
UNKNOWN_TIMESTAMP = "1900-01-01 00:00:00"
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"
