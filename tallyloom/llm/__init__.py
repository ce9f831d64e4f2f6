"""Operators that turn raw text collections into training data.

Duplicate removal, near-duplicate groups, benchmark decontamination, token
counts, toxicity and language scores, web archives, chat rendering, exact
vector search and source mixing.  Each operator takes and returns DataFrames;
:mod:`tallyloom.llm.jobs` applies them to the tables of one folder.
"""
