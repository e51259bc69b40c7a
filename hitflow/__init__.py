"""hitflow: clickstream analytics on Spark.

Turns a raw web-analytics hit feed into staged hits, a star schema (facts and
type-1 dimensions), a cross-device identity graph, versioned visitor and party
profiles, KPI reports, data-quality monitors, reconciliation checks and
maintenance jobs (retention, erasure, incremental refresh).  Every job is a
function from DataFrames to a DataFrame, written with built-in Spark SQL
expressions so that Catalyst can prune, push down and partially aggregate.
"""

__version__ = "0.1.0"
