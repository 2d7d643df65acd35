"""Data quality audits for the warehouse and its loads: profiling, validity and completeness checks."""
