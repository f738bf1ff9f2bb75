"""Analytics on businesses, visits, users, review texts and friendships.

In all modules, exact duplicate raw rows count once, ids are lower-cased but not trimmed, and mean
ratings ignore out-of-range values.
"""
