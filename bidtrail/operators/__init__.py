"""DataFrame transformations used by jobs and reports. None of them writes to a table."""
