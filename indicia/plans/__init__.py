"""Datasets and jobs: cleaning, silver, gold, further analyses, layer jobs."""
