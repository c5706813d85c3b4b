"""Structured Streaming jobs that incrementally update output tables as tenders and quotes arrive.

Each job stores its table and checkpoint in its own folder and resumes from that checkpoint on
restart. Without ``every``, a job processes all available data and stops; with a trigger interval
such as ``"5 minutes"``, it keeps running. No job uses a watermark, because rows can arrive months
late and none may be dropped.
"""
