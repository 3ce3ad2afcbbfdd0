"""Jobs that prepare text corpora for training language models.

Each module holds one operator (a function from DataFrames to DataFrames) and, at its
end, the job that applies it to a whole table of a data folder.  Operators read only the
columns they name, so extra columns of the input never clash with their results.
"""
