"""End-to-end jobs.  Each public job takes a session and the folder holding
the raw tables and returns a DataFrame; the transformations it is built
from take and return DataFrames."""
