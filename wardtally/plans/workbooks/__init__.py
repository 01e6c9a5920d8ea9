"""Jobs that read or write xlsx workbooks."""
