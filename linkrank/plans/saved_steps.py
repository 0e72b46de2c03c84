"""Rank runs that keep their whole state after every step and take themselves up again.

A run lives in its own folder.  Every step's state is written as text to a
fresh folder below it; Spark marks a folder as complete only when all of its
files are there.  A run that is started again looks for its last complete step
and goes on from there.  Folders of steps that were cut short are never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.arguments import parse_cutoff, parse_iterations, parse_mode
from linkrank.plans.jobs import dump_graph, read_written_state, state_step
from linkrank.session import complete_folders
from linkrank.sources import rank_state as state_src
from linkrank.sources.dump import DEFAULT_BLOCK_LINES


def complete_steps(spark: SparkSession, run_path: str) -> dict[int, str]:
    """The folder of every step that was written whole, by step number."""
    steps = {}
    for folder in sorted(complete_folders(spark, f"{run_path.rstrip('/')}/step-*")):
        match = re.search(r"/step-(\d+)-[0-9a-f]+$", folder)
        if match:
            steps[int(match[1])] = folder
    return steps


def rank_dump_by_steps(spark: SparkSession, dump, work_path: str, iterations, cutoff: str, mode: str = "default",
                       block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The main program with its state saved after every step: ``step, title, links, rank``.

    Step 0 is the snapshot at the cutoff, each page with rank 1.  Later steps
    also hold the link targets, with empty links.  State text goes to
    ``<work_path>/<mode>-<cutoff in ms>/step-<k>-<id>`` and final ranks without
    links to ``ranks-<k>-<id>`` beside it.  Calling this again after a stop, or for more
    steps, continues from the last complete step and gives the same rows as an
    unbroken run; the dump is then not read again.
    """
    n, cutoff_ms = parse_iterations(iterations), parse_cutoff(cutoff)
    literal = parse_mode(mode) == "literal"
    run_path = f"{work_path.rstrip('/')}/{'literal' if literal else 'default'}-{cutoff_ms}"
    fresh = lambda name, k: f"{run_path}/{name}-{k:04d}-{uuid.uuid4().hex}"
    steps = complete_steps(spark, run_path)
    if 0 not in steps:
        graph = dump_graph(spark, dump, cutoff_ms, "substring" if literal else "exact", block_lines)
        steps = {0: fresh("step", 0)}
        state_src.write_state(graph.select("title", "links", F.lit(1.0).alias("rank")), steps[0])
    for k in range(1, n + 1):
        if k not in steps:
            steps[k] = fresh("step", k)
            state_src.write_state(state_step(read_written_state(spark, steps[k - 1]), literal), steps[k])
    if not complete_folders(spark, f"{run_path}/ranks-{n:04d}-*"):
        state_src.write_ranks(read_written_state(spark, steps[n]), fresh("ranks", n))
    out = None
    for k in range(n + 1):
        state = read_written_state(spark, steps[k]).select(F.lit(k).alias("step"), "title", "links", "rank")
        out = state if out is None else out.unionByName(state)
    return out
