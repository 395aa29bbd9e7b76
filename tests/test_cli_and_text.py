import os

from tidepool import cli
from tidepool.plans import traffic


def test_cli_writes_ranking_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "hot_items")
    cli.main(["hot_items", "--data", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == \
        sorted(map(tuple, traffic.hot_items(spark, small_dir).collect()))


def test_report_text_files_hold_whole_blocks(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    cli.main(["hot_items_report", "--data", small_dir, "--out", out, "--text", "report"])
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    reports = [r["report"] for r in traffic.hot_items_report(spark, small_dir).collect()]
    rule = "=" * 16
    blocks = [b + rule for b in text.split(rule + "\n") if b]
    assert sorted(blocks) == sorted(reports)
    assert all(r.startswith("time: ") and r.count("\n") >= 2 for r in reports)
