"""Jobs: each reads a store folder, runs operators over all of its series and returns a DataFrame.

Jobs that change the store write the new tables into a fresh run folder
below ``spark.checkpoint.dir`` and return what they read back.
"""
