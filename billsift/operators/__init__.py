"""DataFrame transformations. Each requires only the columns it uses and does not read or write stored tables.

Some collect input statistics to choose a plan, or checkpoint a step, and so trigger Spark jobs when called.
"""
