"""End-to-end jobs: dump to ranks, the snapshot job, rank steps over saved
state, resuming a run and the word count.

Arguments are checked on the driver before any data is read, and every job
refuses to write into a folder that already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as graph_ops
from linkrank.operators import ranking, words
from linkrank.operators.snapshot import latest_revision
from linkrank.plans.arguments import parse_cutoff, parse_iterations, parse_mode
from linkrank.session import checkpointed, path_exists
from linkrank.sources import dump as dump_src
from linkrank.sources import rank_state as state_src
from linkrank.sources import word_counts as counts_src
from linkrank.sources.text import read_text_lines


def _require_new(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def _step_path(folder: str, k: int) -> str:
    return f"{folder.rstrip('/')}/iter-{k:04d}"


def _links_or_none() -> F.Column:
    """A title's links, empty where it has no page of its own."""
    return F.coalesce("links", F.array().cast("array<string>")).alias("links")


def _dump_lines(spark: SparkSession, dump) -> DataFrame:
    """Dump lines from a path of text files or a ``source_file, line_no, line`` frame."""
    return read_text_lines(spark, dump) if isinstance(dump, str) else dump


def dump_graph(spark: SparkSession, dump, cutoff_ms: int, dedup: str = "exact",
               block_lines: int = dump_src.DEFAULT_BLOCK_LINES) -> DataFrame:
    """The cleaned graph at a cutoff, straight from dump text."""
    revs = dump_src.parse_revision_dump(_dump_lines(spark, dump), block_lines)
    return graph_ops.link_graph(latest_revision(revs, cutoff_ms), dedup)


def rank_dump(spark: SparkSession, dump, output_path: str | None, iterations,
              cutoff: str, mode: str = "default",
              block_lines: int = dump_src.DEFAULT_BLOCK_LINES,
              state_path: str | None = None) -> DataFrame:
    """The main program: dump text, cutoff and iteration count in, ranks out.

    ``dump`` is a folder of dump files or a frame of dump lines.  Bad
    iterations or cutoffs raise ``ValueError`` before any data is read; an
    existing output folder raises ``FileExistsError``.  Final ranks are
    written as ``title<TAB><SPACE>rank`` lines.  ``mode='literal'`` uses the
    substring rule and the phantom link.

    With ``state_path``, the state after every checkpointed step ``k`` is
    written to ``state_path/iter-<k>``; ``resume_job`` continues a stopped
    run from the newest of them.
    """
    n = parse_iterations(iterations)
    cutoff_ms = parse_cutoff(cutoff)
    literal = parse_mode(mode) == "literal"
    for path in (output_path, state_path):
        if path is not None:
            _require_new(spark, path)
    g = dump_graph(spark, dump, cutoff_ms, "substring" if literal else "exact", block_lines)
    if state_path is None:
        ranks = ranking.pagerank(g, n, phantom_link=literal)
    else:
        g = checkpointed(g.select("title", "links"))

        def save(k: int, ranks: DataFrame) -> None:
            state = ranks.join(g, "title", "left").select("title", _links_or_none(), "rank")
            state_src.write_state(state, _step_path(state_path, k))

        ranks = ranking.pagerank_runs(ranking.with_run(g), {0: n}, {0: literal},
                                      on_step=save).select("title", "rank")
    if output_path is not None:
        state_src.write_ranks(ranks, output_path)
    return ranks


def snapshot_job(spark: SparkSession, dump, output_path: str | None, cutoff: str,
                 block_lines: int = dump_src.DEFAULT_BLOCK_LINES, mode: str = "default") -> DataFrame:
    """The first job: dump text to initial rank state (links cleaned, rank 1).

    ``mode='literal'`` cleans links by the substring rule.
    """
    cutoff_ms = parse_cutoff(cutoff)
    dedup = "substring" if parse_mode(mode) == "literal" else "exact"
    if output_path is not None:
        _require_new(spark, output_path)
    g = dump_graph(spark, dump, cutoff_ms, dedup, block_lines)
    state = checkpointed(g.select("title", "links", F.lit(1.0).alias("rank")))
    if output_path is not None:
        state_src.write_state(state, output_path)
    return state


def state_step(state: DataFrame, phantom_link: bool = False) -> DataFrame:
    """One rank step over saved state ``title, links, rank``.

    Each page sends ``rank / |links|`` to every link as written; every title
    that has state or receives a share gets ``0.15 + 0.85 * received``,
    with empty links if it had no state of its own.  With ``phantom_link``
    every title also links to ``""``.
    """
    sent = F.concat("links", F.array(F.lit(ranking.PHANTOM_TITLE))) if phantom_link else F.col("links")
    shares = state.select(F.explode(sent).alias("title"),
                          (F.col("rank") / F.nullif(F.size(sent), F.lit(0))).alias("share"))
    received = shares.groupBy("title").agg(F.sum("share").alias("inflow"))
    joined = state.select("title", "links").join(received, "title", "full")
    return joined.select("title", _links_or_none(), ranking.damp(F.col("inflow")).alias("rank"))


def iterate_state_job(spark: SparkSession, state_lines: DataFrame, output_path: str | None,
                      mode: str = "default") -> tuple[DataFrame, int]:
    """The rank job once over saved state text; returns the new state and skipped lines.

    ``state_lines`` has ``line_id, line``; lines without a tab, empty lines
    and unparseable ranks are skipped, and for a repeated title the greatest
    ``line_id`` wins.  The new state is written as state text, and the number
    of skipped lines beside it in ``<output_path>-skipped`` as JSON.
    """
    literal = parse_mode(mode) == "literal"
    if output_path is not None:
        _require_new(spark, output_path)
    lines = checkpointed(state_lines.select("line_id", "line"))
    skipped = state_src.parse_state_lines(lines).where("not valid").count()
    new = checkpointed(state_step(state_src.latest_state(lines), literal))
    if output_path is not None:
        state_src.write_state(new, output_path)
        spark.range(1).select(F.lit(skipped).alias("skipped_lines")).write.json(
            f"{output_path.rstrip('/')}-skipped")
    return new, skipped


def read_written_state(spark: SparkSession, path: str) -> DataFrame:
    """Read back state text written by these jobs (one line per title)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = state_src.parse_state_lines(lines).where("valid")
    return parsed.select("title", "links", "rank")


def resume_job(spark: SparkSession, saved, iterations: int, work_path: str,
               mode: str = "default") -> DataFrame:
    """Finish a stopped run: ``iterations`` more steps from saved state.

    ``saved`` is a folder of state text that these jobs wrote, or a frame of
    ``line_id, line``.  After every step the state is written to
    ``work_path/iter-<k>`` and read back for the next one, so a later stop can
    resume from the newest folder.  Final ranks go to ``work_path/ranks``
    without links.  ``mode`` must be that of the stopped run.
    """
    n = parse_iterations(iterations)
    literal = parse_mode(mode) == "literal"
    _require_new(spark, work_path)
    state = read_written_state(spark, saved) if isinstance(saved, str) else state_src.latest_state(saved)
    for k in range(1, n + 1):
        out = _step_path(work_path, k)
        state_src.write_state(state_step(state, literal), out)
        state = read_written_state(spark, out)
    ranks = state.select("title", "rank")
    state_src.write_ranks(ranks, f"{work_path.rstrip('/')}/ranks")
    return ranks


def word_count_job(spark: SparkSession, lines, output_path: str | None) -> DataFrame:
    """Count space-separated tokens and write ``(word,count)`` lines.

    ``lines`` is a folder of text files or a frame with a ``line`` column.
    """
    if output_path is not None:
        _require_new(spark, output_path)
    frame = spark.read.text(lines).withColumnRenamed("value", "line") \
        if isinstance(lines, str) else lines
    counts = checkpointed(words.word_count(frame))
    if output_path is not None:
        counts_src.write_counts(counts, output_path)
    return counts
