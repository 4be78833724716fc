"""Text operators for preparing training data: cleaning, de-duplication, packing and token output.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a whole table of a data folder.
"""
