"""Command-line entry for the two classic programs, for ``spark-submit``.

    python -m linkrank pagerank <dump folder> <output folder> <iterations> <cutoff> [--literal]
    python -m linkrank wordcount <text folder> <output folder>

Arguments are checked before any data is read; a bad argument or an
existing output folder exits with status 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkrank")
    sub = parser.add_subparsers(dest="command", required=True)
    pr = sub.add_parser("pagerank", help="rank pages of a revision dump at a cutoff")
    pr.add_argument("input")
    pr.add_argument("output")
    pr.add_argument("iterations")
    pr.add_argument("cutoff")
    pr.add_argument("--literal", action="store_true",
                    help="substring link rule and phantom link, as the original job")
    wc = sub.add_parser("wordcount", help="count space-separated tokens of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrank-{args.command}").getOrCreate()
    try:
        if args.command == "pagerank":
            jobs.rank_dump(spark, args.input, args.output, args.iterations, args.cutoff,
                           mode="literal" if args.literal else "default")
        else:
            jobs.word_count_job(spark, args.input, args.output)
    except (ValueError, FileExistsError) as err:
        print(f"linkrank: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
