"""Pre-aggregated forms of the five input tables, used by all other jobs.

The inputs contain duplicate keys, and the programme counts a sale once per matching row. To avoid join
fan-out on sale lines, each table is aggregated to one row per key with a row count, and sums are weighted
by that count.
"""
