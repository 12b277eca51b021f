"""Deed parties (people and firms): names, spelling variants and networks."""
