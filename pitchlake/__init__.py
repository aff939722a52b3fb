"""pitchlake: Spark jobs for yearly player-rating snapshots.

Ingest yearly snapshot files into one table, answer tie-aware roster
questions, profile and clean columns, prepare reusable feature pipelines,
and train, score and diagnose rating models, all as DataFrame/SQL/MLlib work
that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
