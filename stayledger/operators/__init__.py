"""Generic DataFrame operators with no booking-specific logic.

All operators assume that keys may be heavily skewed. Groups are reduced with partial aggregation
before the shuffle, results are joined back using joins that Spark can split across tasks, and window
functions only run over partitions of bounded size.
"""
