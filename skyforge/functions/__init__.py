"""Column expressions: sky geometry, quality rules, redshift merge, release labels, text parsing."""
