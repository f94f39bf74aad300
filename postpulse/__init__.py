"""postpulse: a Spark-native pipeline and analytics library for social-media posts.

Messages land as a dated raw layer (bronze), are refined into clean English posts
(silver), scored for sentiment, and served as a star schema (gold) plus reports on
tags, authors, threads and opinion over time. Every step is a DataFrame transform or
a Structured Streaming query, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
