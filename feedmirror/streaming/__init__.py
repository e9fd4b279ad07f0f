"""Tables maintained incrementally from file streams.

Each function returns a ``DataStreamWriter``. Start it with a trigger of your choice to run continuously,
or pass it to ``run_available_now`` to process the backlog and stop. Checkpoints are stored in the workspace,
so either way a restart resumes where the last run ended. Late rows are never dropped.
"""
