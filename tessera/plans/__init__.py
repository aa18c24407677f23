"""Named jobs: each takes a session and a data folder and returns its result DataFrame.

The jobs compose the operators in ``tessera.operators`` over the project's tables
(``grids``, ``number_lines``, ``ticks``, ``outbound_messages``). Where SQL can state
what a job returns, the statement sits beside the job as a module constant.
"""
