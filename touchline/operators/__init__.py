"""Reusable attribution steps shared by the reports.

Each operator is a pure function from DataFrames to a lazy DataFrame.  None of them
collects, loops on the driver or leaves the JVM.
"""
