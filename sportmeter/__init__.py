"""Regional physical-activity analytics on Spark.

Turns activity and facility-access messages, facility and geography records, a national survey
and search-interest exports into comparable regional indicators and composite indexes.
"""
