"""Operators that turn crawled text into training data, and the jobs that run them.

Each operator module takes DataFrames and returns DataFrames. The jobs in
:mod:`quillcast.llm.jobs` apply them to the stored tables.
"""
