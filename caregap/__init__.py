"""caregap: access-to-care analytics on Spark.

The library loads open health and census feeds (provider utilization lines,
facility features, rurality codes per ZIP, county population and county
spending), standardises them into staging tables, builds county, ZIP,
provider and state marts, and answers a catalogue of reports on rural access
gaps, provider concentration and public spending.  Every step is a function
from DataFrames to DataFrames, so Catalyst plans each report end to end.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
