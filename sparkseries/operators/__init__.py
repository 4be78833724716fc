"""Set-at-a-time operators: DataFrames in, new DataFrames out.

Operators never change their inputs.  Rows that break a rule come back in a
separate ``rejected`` DataFrame with a ``reason`` instead of failing the job.
"""
