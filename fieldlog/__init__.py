"""fieldlog: Spark jobs for environmental sensor time series.

Field data loggers upload wide rows (one column per sensor) whose device clocks
drift. A catalog maps logger columns to series deployed at sites. The package
turns the raw uploads into long, clock-corrected observations, builds archive
CSV and portal JSON payloads, compacts interval annotations, applies retention
rules to an event log and keeps the catalog up to date. Every operator is a
function from DataFrames to DataFrames, so a whole job stays one lazy plan for
Catalyst to optimize.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
