"""The reports over raw files, on small files written here."""

from __future__ import annotations

from fourfold.plans.files import run_reports


def test_reports_over_raw_files_replace_old_output(spark, tmp_path):
    # log lines, opinions and sentences made up for the test
    (tmp_path / "site.log").write_text(
        '10.1.1.1 - - [05/May/2032:10:00:00 +0000] "GET /tea HTTP/2.0" 200 10\n'
        '10.1.1.2 - - [05/May/2032:10:00:09 +0000] "GET /tea HTTP/2.0" 200 10 "-" "cli"\n'
        '10.1.1.2 - - [05/May/2032:11:00:00 +0000] "GET /cup HTTP/2.0" 404 0\n\nbroken\n', encoding="utf-8", newline=""
    )
    (tmp_path / "opinions.csv").write_text(
        'product_id,rating,text\nCUP-1,5,"bom, ""top""\nmesmo"\nCUP-1,,\nPOT-2,x,lixo\n', encoding="utf-8", newline=""
    )
    (tmp_path / "notes.txt").write_text("Tea, tea\rand a cup\n\nTEA 4 two\n", encoding="utf-8", newline="")
    paths = [str(tmp_path / name) for name in ("site.log", "opinions.csv", "notes.txt", "results")]
    for _ in range(2):
        totals = run_reports(spark, *paths)
        assert sorted(map(tuple, totals.collect())) == [("products", 2, 3), ("urls", 2, 3), ("words", 5, 7)]
    scored = spark.read.parquet(f"{paths[3]}/reviews/scored_parquet")
    assert sorted((r["text"] or "", r["sentiment"]) for r in scored.collect()) == [
        ("", "neutro"), ('bom, "top"\nmesmo', "positivo"), ("lixo", "negativo")
    ]
