"""Reports on carriers, routes, airports, delays, weather and storms.

Each analysis takes DataFrames and returns a DataFrame, so it can run on any subset of the
flights. Its ``query_`` wrapper runs it on the full warehouse at a given path.
"""
