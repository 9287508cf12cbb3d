"""Preparing text corpora for language-model training: each module is one operation on Spark DataFrames."""
