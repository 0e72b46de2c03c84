"""The command-line entry runs the dump and word-count jobs on text files."""

from __future__ import annotations

from linkrank.__main__ import main


def test_pagerank_and_wordcount(spark, scratch):
    with open(f"{scratch}/dump.txt", "w") as f:
        f.write("REVISION 1 10 A 2006-01-01T00:00:00Z u 1\nMAIN B\n\n"
                "REVISION 2 11 B 2006-01-02T00:00:00Z u 1\nMAIN A\n")
    assert main(["pagerank", f"{scratch}/dump.txt", f"{scratch}/ranks", "2",
                 "2007-01-01T00:00:00Z"]) == 0
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/ranks").collect())
    assert lines == ["A\t 1.0", "B\t 1.0"]
    assert main(["pagerank", f"{scratch}/dump.txt", f"{scratch}/ranks", "2",
                 "2007-01-01T00:00:00Z"]) == 2
    assert main(["pagerank", f"{scratch}/dump.txt", f"{scratch}/other", "0",
                 "2007-01-01T00:00:00Z"]) == 2
    with open(f"{scratch}/words.txt", "w") as f:
        f.write("a b a\n\n")
    assert main(["wordcount", f"{scratch}/words.txt", f"{scratch}/counts"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{scratch}/counts").collect()) == \
        ["(,1)", "(a,2)", "(b,1)"]
