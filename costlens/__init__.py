"""costlens: Spark jobs for yearly hospital cost reports.

Pivot long worksheet cells into report tables, derive financial measures,
screening flags and multi-year trend signals, keep history current as yearly
files land, enrich facilities with cached geocodes, find nearest neighbors with
a grid join to test rural eligibility, and train and evaluate models that
predict capital projects.
"""

__version__ = "0.1.0"
