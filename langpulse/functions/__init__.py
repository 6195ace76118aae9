"""Column functions: language matching, place rules and dates."""
