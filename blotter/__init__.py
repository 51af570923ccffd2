"""blotter: Spark-native analytics over recorded-crime incident tables.

The library is a set of DataFrame-to-DataFrame transformations and of jobs
that read the raw incident extracts, ZIP income lists, reverse-geocoding list
and police-station table from a folder, normalise them once, and answer the
analytical questions (busiest months, part of day, victim descent by ZIP
income, firearm distance to the responsible station).  All work is expressed
with the DataFrame and SQL APIs so that Catalyst and adaptive execution pick
the physical plan; the only Python on executors is the vectorised geodesic
distance.
"""

__version__ = "0.1.0"
