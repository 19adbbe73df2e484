"""viewpulse: viewer-behaviour analytics for IPTV and video-on-demand event logs on Apache Spark.

The library turns raw set-top-box log files and subscriber files into a Parquet lake, labels events by
service, pairs start and stop events into viewing sessions, builds per-viewer features and segments, and
publishes usage, conversion and top-content reports. Every step is a DataFrame function, so Catalyst plans
the whole job; importing the package starts no session and reads nothing.
"""

__version__ = "0.1.0"
