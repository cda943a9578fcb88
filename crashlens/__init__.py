"""crashlens: road-crash record analytics on Spark.

Loads the six tables of a crash records extract (vehicles, persons, charges,
property damage, licence endorsements and restrictions), answers ten standard
questions about fatalities, injuries, two-wheelers, hit-and-runs,
demographics, alcohol, insurance and speeding, and stores every result from
one config-driven batch job. Every analysis is a lazy DataFrame function, so
Catalyst pushes filters into the scan, prunes columns and plans joins.
"""

__version__ = "0.1.0"
