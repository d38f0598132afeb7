"""Structured Streaming jobs over files arriving in a landing folder.

Each job reads with a declared schema, keeps its progress (and any operator
state) in a checkpoint folder, and writes through a sink that is exactly-once
on restart: the file sink commits per micro-batch, and ``foreachBatch``
writers overwrite a folder named after the batch id, so a replayed batch
replaces its own output instead of adding to it.
"""
