"""Rankings, breakdowns, trends and estimates over the counted encounters."""
