"""DataFrame transformations for use with ``DataFrame.transform``.

Metric operators accept ``by``, a list of grouping columns. They compute an independent result for
each group (including null keys), such as a report per store or per file, in one pass over the data.
"""
