"""Jobs for text corpora: filtering, deduplication, tokenizing, scoring and packing.

Nothing else in the library imports this package.  Every job takes DataFrames and
parameters; ``queries`` binds the jobs to the tables of a data folder.
"""
