"""Datasets built from the operators: silver cleaning, gold summaries, reports and checks."""
