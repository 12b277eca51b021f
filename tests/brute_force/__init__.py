"""Brute-force Python references for jobs SQL cannot express. They share no library code."""
