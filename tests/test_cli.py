import pytest

from stayatlas.cli import build_parser, find_jobs, main
from tests.support.tables import doc, write_tables


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in find_jobs().items())


def test_cli_options_are_passed_to_job(spark, tmp_path):
    docs = [doc(1, name="Spa"), doc(2, name="Spa Inn"), doc(3, name="Inn")]
    data_dir = write_tables(tmp_path, hotel_docs=docs)
    output_path = str(tmp_path / "hits")
    main(
        [
            "search_top_hotels",
            data_dir,
            "--text",
            "spa",
            "--offset",
            "1",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).select("rank", "name").collect() == [
        (2, "Spa Inn")
    ]


def test_live_crawl_requires_site_prefix(capsys):
    with pytest.raises(SystemExit):
        main(["crawl_live_site", "tables"])
    assert "--site-prefix" in capsys.readouterr().err
