"""Jobs that keep stored tables up to date as deliveries, corrections and revisions arrive."""
