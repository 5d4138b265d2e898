"""Report stages and analyses composed from the generic operators.

Each function takes an `Extracts` (or frames derived from it), the report
parameters and the code dictionary, and returns a lazy DataFrame.  Every key,
join and group includes `site`, since ids repeat across sites.
"""
