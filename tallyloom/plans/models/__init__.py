"""Models that estimate missing information from the data available in the exports.

Each model is fitted by aggregation, without iteration or sampling, so fitting takes a single pass
over all training rows and is independent of their partitioning.
"""
