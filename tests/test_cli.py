"""Tests for the command-line interface."""

import json

import pytest

from tests import builders as make
from toolcrib import cli


@pytest.fixture
def source(spark, make_source, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    items = [
        make.item(item_id, 1, is_valid_candidate=item_id > 1) for item_id in (1, 2, 3)
    ]
    return str(
        make_source(
            pricebook_versions=[make.version(1)],
            catalog_parts=[make.part(1, "4711")],
            pricebook_items=items,
        )
    )


def test_failed_checks_and_missing_input_return_nonzero_exit_code(
    source, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "validate_post_load",
                "--source",
                source,
                "--expected-counts",
                "parts_count=1",
            ]
        )
        == 1
    )
    assert "checks failed" in capsys.readouterr().err
    assert cli.main(["profile_workbooks", "--source", str(tmp_path / "nowhere")]) == 1
    assert "no sheet_rows" in capsys.readouterr().err


def test_every_job_has_a_cli_command():
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        assert parser.parse_args([job_name, "--source", "somewhere"]).job == job_name
