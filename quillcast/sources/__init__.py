"""Readers: stored tables, price export files, quote tables, workbooks and pickles."""
