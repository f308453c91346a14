"""Readers for the tables, archives, gazetteers and geocoder files the jobs consume."""
