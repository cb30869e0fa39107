"""Readers: raw tables, the landing-folder listing, delimited transaction
files, Excel workbooks and JDBC extracts."""
