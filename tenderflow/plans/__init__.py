"""Whole jobs and output tables built from the operators."""
