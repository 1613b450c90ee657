"""Structured Streaming versions of the jobs whose inputs arrive over time.

Each job keeps its running state in the streaming query's checkpoint and writes the
rows changed by every micro-batch to a batch store. Rerunning a job with the same
checkpoint and store resumes where it stopped; replaying a batch rewrites only that
batch's folder, so no input is lost or counted twice.
"""
