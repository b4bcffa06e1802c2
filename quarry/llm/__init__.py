"""Operators that prepare text corpora for language-model training: packing, repeated-text removal,
near-duplicate grouping, benchmark decontamination, sharding, scoring, licence and personal-data scans.

Each module holds one operator with a general interface and the query that applies it to the tables of a
data folder. Nothing else in the library imports this subpackage.
"""
