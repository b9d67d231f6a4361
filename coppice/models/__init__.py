"""Regression models with site, plot and region effects, fitted iteratively with Spark jobs over the visit data."""
