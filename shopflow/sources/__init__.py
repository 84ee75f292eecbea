"""Readers and writers: the event feed, bronze, zones, exports and versioned tables."""
