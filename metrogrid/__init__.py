"""metrogrid: urban-mobility analytics on Spark DataFrames.

The library turns raw phone-position lines and transit-card taps into crowd
tables (hourly cell density, origin-destination flows, population-scaled
baselines, district catchments, audience segments) and provides the spatial
joins, density clustering, k-means, canopy, regression and graph operators that
go with them.  Every operator is a function from DataFrames to DataFrames built
on Spark's own primitives; the jobs in :mod:`metrogrid.plans.jobs` wire the raw
tables to the operators.
"""

__version__ = "0.1.0"
