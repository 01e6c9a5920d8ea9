"""Jobs that track patients across encounters."""
