"""Plans: the warehouse build, the fraud rules, the daily job and the named
jobs a user runs against a folder of raw tables."""
