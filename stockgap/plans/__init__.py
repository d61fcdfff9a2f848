"""Lazy DataFrame transformations that build the mart and its intermediate datasets."""
