"""DataFrame-to-DataFrame transformations.

Operators do not read or write tables. Those that group, join or use time windows take ``keys``, a list of
segment columns such as ``["portfolio_id"]``. Without keys, they operate on the whole loan book.
"""
