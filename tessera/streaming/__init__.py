"""Structured Streaming jobs over folders of arriving files, message queues and network text sources.

Arrival time drives every window: for text files it is the file's modification time, for message sources the
message timestamp. Each job writes its output through ``foreachBatch`` into a sink folder partitioned by batch
id (a replayed batch overwrites its own folder, so a retry never duplicates), keeps its state and offsets in a
checkpoint folder, and can be stopped and resumed from that checkpoint.

Each call runs the query incrementally over what has arrived since the last committed batch and then stops
(an "available now" trigger). Run it from a scheduler as often as results are needed: because batches and
windows are defined by arrival timestamps rather than by when the query happens to run, the results are the
same whether the stream is processed in one run or in many.
"""
