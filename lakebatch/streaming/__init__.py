"""Structured Streaming versions of the lake jobs.

Sources are file streams (new files in a folder are new input).  Progress
lives in a checkpoint folder, so a stopped query resumes where it left off.
Each micro-batch writes its own ``batch=<id>`` folder, which a repeated batch
replaces; readers sum the batches' counts.  No state is held between batches,
so the result equals the batch job's whatever the order and delay of the rows.
"""
