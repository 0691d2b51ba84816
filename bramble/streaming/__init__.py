"""Structured Streaming jobs that keep tables current as deliveries arrive.

Every job takes a streaming DataFrame (a file, Kafka or table source; the
jobs only need its columns), a checkpoint location and an output folder.
State lives in Spark's state store under the checkpoint, output is written
per micro-batch by an idempotent sink, so a stopped job restarted on the same
checkpoint resumes where it left off without losing or double counting rows.
"""
