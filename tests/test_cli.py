"""The command line runs the jobs end to end."""

import os

from tallyloom.__main__ import main


def test_cli_report(spark, tmp_dir, data_dir, capsys):
    main(["report", "--list"])
    names = capsys.readouterr().out.split()
    assert "word_count" in names and "weather_station_gaps" in names
    out = os.path.join(tmp_dir, "report")
    main(["report", "key_skew_report", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["key", "total", "n_values", "is_hot"]
