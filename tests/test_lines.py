"""Plain text files keep every text and their order, wherever files end and are split."""

from __future__ import annotations

import os

from tessera.sources.lines import read_lines, write_lines


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_round_trip_for_any_number_of_files(spark, tmp_path):
    texts = ["  outer space ", "", "a\tb", 'say "hi"', "back\\slash", "two\nlines\r\nhere", "same", "same", "e\u0301", "\u2028 stays", None]
    df = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "id long, text string").repartition(4)
    want = [(i, t.replace("\n", " ").replace("\r", " ")) for i, t in enumerate(texts[:-1])]
    for files in (1, 3, 20):
        path = str(tmp_path / f"files-{files}")
        write_lines(df, path, "id", files=files)
        assert rows(read_lines(spark, path)) == want


def test_order_over_file_names_and_pieces_of_files(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    for name, part in (("b.txt", lines[1000:]), ("a.txt", lines[:1000])):
        with open(os.path.join(tmp_path, name), "w", newline="") as f:
            f.write("\n".join(part) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert rows(read_lines(spark, str(tmp_path))) == list(enumerate(lines))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
