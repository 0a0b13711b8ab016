"""Table builders, the fact's join steps, data checks and reports, as DataFrame functions."""
